"""What follows what, for events of many keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(events: DataFrame, key: str, period: Column, order: Sequence[str], value: str, name: str = "next") -> DataFrame:
    """Add the ``value`` of the key's next event by ``order``, as column ``name``; null for its last one.

    ``period`` is a coarse time, such as the day, that never falls along ``order``. Events are lined up
    within one period of a key, and only the last of each period looks for the first of the key's next
    one. So a key with very many events is spread over its periods, and no task sorts all of them.
    """
    at = F.struct(*order)
    events = events.withColumn("_period", period)
    firsts = events.groupBy(key, "_period").agg(F.min_by(F.struct(value), at).alias("_first"))
    later = firsts.select(key, "_period", F.lead("_first").over(Window.partitionBy(key).orderBy("_period")).alias("_later"))
    line = Window.partitionBy(key, "_period").orderBy(*order)
    found = F.coalesce(F.lead(F.struct(value)).over(line), F.col("_later"))[value]
    return events.join(later.hint("merge"), [key, "_period"]).withColumn(name, found).drop("_period", "_later")
