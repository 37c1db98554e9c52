"""Reports on customers over time: retention by cohort, and distinct buyers for any span of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.session import scratch_dir
from quarry.sources.files import read_dataset


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each month since.

    Purchases shrink to one row for each customer and month before they are shuffled, so neither
    repeated rows nor a customer with very many purchases weigh anything.
    """
    purchases = read_dataset(spark, data_dir, "purchases").where("customer_id IS NOT NULL")
    months = purchases.select("customer_id", F.trunc(utc_date("order_ts"), "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # everyone in a cohort bought in its first month
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size)


CUSTOMER_COHORTS_SQL = """
WITH months AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_ts AT TIME ZONE 'UTC') AS month
  FROM purchases WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS first FROM months GROUP BY customer_id),
sizes AS (SELECT first, count(*) AS cohort_size FROM firsts GROUP BY first)
SELECT CAST(first AS DATE) AS cohort_month, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(cohort_size) AS cohort_size
FROM months JOIN firsts USING (customer_id) JOIN sizes USING (first)
GROUP BY ALL
"""


def store_daily_buyers(purchases: DataFrame, path: str, precision: int = 16) -> None:
    """Store one HyperLogLog sketch of the customers of each UTC day, in a new folder.

    A sketch takes at most about ``2 ** precision`` bytes, however many customers it stands for, and
    is off by about ``1 / 2 ** (precision / 2)``; small numbers are exact.
    """
    buyers = purchases.where("customer_id IS NOT NULL").select(utc_date("order_ts").alias("day"), "customer_id")
    buyers.groupBy("day").agg(F.hll_sketch_agg("customer_id", F.lit(precision)).alias("buyers")).write.parquet(path)


def buyers_in_spans(days: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimated distinct buyers of the ``n`` days up to each stored day, for every ``n`` of ``spans``,
    from the sketches of ``store_daily_buyers`` alone. A day counts in ``n`` spans, so the work
    follows the number of days and not that of purchases."""
    parts = days.withColumn("days", F.explode(F.array(*map(F.lit, spans))))
    parts = parts.withColumn("last_day", F.explode(F.sequence("day", F.expr("date_add(day, days - 1)"))))
    merged = parts.groupBy("last_day", "days").agg(F.hll_union_agg("buyers").alias("buyers"))
    ends = days.select(F.col("day").alias("last_day"))
    return merged.join(ends, "last_day", "left_semi").select("last_day", "days", F.hll_sketch_estimate("buyers").alias("buyers"))


def active_buyers(spark: SparkSession, data_dir: str, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct buyers per day, week and month, estimated from stored daily sketches."""
    path = scratch_dir(spark, "daily-buyers")
    store_daily_buyers(read_dataset(spark, data_dir, "purchases"), path)
    return buyers_in_spans(spark.read.parquet(path), spans)
