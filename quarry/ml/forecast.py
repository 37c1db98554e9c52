"""Forecasts of daily sums that follow the days of the week.

One linear model serves all series and all days ahead. It looks at a day's own weekday over the last
weeks and at the level of all days, as known one to several weeks before the day in question.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_dir

# Means of the same weekday over so many weeks, and of all days over so many days.
WEEKS, DAYS = (1, 4, 12), (7, 28, 91)
_FEATURES = [f"weeks_{n}" for n in WEEKS] + [f"days_{n}" for n in DAYS]


def with_every_day(sums: DataFrame, key: str, day: str, value: str, first, last) -> DataFrame:
    """``sums`` with a row for each ``key`` and each day from ``first`` to ``last``, 0 where it had none."""
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias(day)
    grid = sums.select(key).distinct().select(key, calendar)
    return grid.join(sums, [key, day], "left").select(key, day, F.coalesce(value, F.lit(0)).cast("double").alias(value))


def forecast(series: DataFrame, key: str, day: str, value: str, last, days: int) -> DataFrame:
    """``value`` of each ``key`` on each of the ``days`` days after ``last``, never below 0.

    ``series`` has a row for each key and day up to ``last``, the last week complete. With no week
    to learn from, the same weekday's mean over four weeks is the forecast.
    """
    so_far = Window.partitionBy(key).orderBy(day)
    weekday = Window.partitionBy(key, "weekday").orderBy(day)
    ahead = [F.struct(F.lit(n).alias("weeks"), F.lead(value, n).over(weekday).alias("label")) for n in range(1, math.ceil(days / 7) + 1)]
    known = (
        series.select("*", *(F.avg(value).over(so_far.rowsBetween(1 - n, 0)).alias(f"days_{n}") for n in DAYS))
        .withColumn("weekday", F.dayofweek(day))
        .select("*", *(F.avg(value).over(weekday.rowsBetween(1 - n, 0)).alias(f"weeks_{n}") for n in WEEKS), F.array(*ahead).alias("ahead"))
        .select(key, day, *_FEATURES, F.inline("ahead"))
    )
    path = scratch_dir(series.sparkSession, "forecast")
    VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(known).write.parquet(path)
    known = series.sparkSession.read.parquet(path)
    # a busy series varies more, so its rows weigh less
    past = known.where("label IS NOT NULL").withColumn("weight", 1 / (1 + F.col("days_91")))
    asked = known.withColumn("target", F.date_add(day, F.col("weeks") * 7)).where(
        (F.col("target") > F.lit(last)) & (F.col("target") <= F.date_add(F.lit(last), days)) & (F.col(day) > F.date_sub(F.lit(last), 7))
    )
    if past.isEmpty():
        found = asked.withColumn("prediction", F.col("weeks_4"))
    else:
        found = LinearRegression(weightCol="weight", fitIntercept=False, solver="normal").fit(past).transform(asked)
    return found.select(key, F.col("target").alias(day), F.greatest(F.round("prediction", 6), F.lit(0.0)).alias(value))
