"""A table kept up to date from a stream of changes.

The table is stored as it was at first, plus one small part for each trigger: what the changes of
that trigger amount to, one row for each key. Parts can be added up in any order, so late and
repeated changes do no harm, and no trigger writes the whole table again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _latest(fields: Sequence[str], time: str, order: str) -> list[Column]:
    """For each field its newest non-null value, as a struct that starts with when it was set."""
    newest = lambda f: F.max(F.when(F.col(f).isNotNull(), F.struct(time, order, f)))
    return [newest(f).alias(f) for f in fields]


def record_changes(
    changes: DataFrame, path: str, key: str, fields: Sequence[str], time: str, order: str, deleted: str, timeout_seconds: float | None = None
) -> None:
    """Add all new changes of a stream to the parts in ``path``, then stop.

    A change has ``key``, when it was made (``time``, and ``order`` among equals), new values of
    ``fields``, null where they stay, and whether the row is ``deleted``. ``path`` should be a folder
    that this query owns; its ``checkpoint`` tells a later run where to go on. A trigger that is
    repeated replaces its own part.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        part = batch.groupBy(key).agg(*_latest(fields, time, order), F.max(time).alias(time), F.max(deleted).alias(deleted))
        part.write.mode("overwrite").parquet(f"{path}/parts/epoch={epoch_id}")

    path = path.rstrip("/")
    query = (
        changes.writeStream.foreachBatch(write_epoch)
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    if query.awaitTermination(timeout_seconds) is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.id} did not finish in {timeout_seconds}s")


def apply_changes(table: DataFrame, path: str, key: str, fields: Sequence[str], time: str, deleted: str) -> DataFrame:
    """``table`` with the changes recorded in ``path``: new values, no deleted rows, and the time of
    each row's last change in ``time``. A deletion is final. Keys that the table lacks are left out."""
    parts = table.sparkSession.read.parquet(f"{path.rstrip('/')}/parts")
    merged = parts.groupBy(key).agg(*(F.max(f).alias(f"_{f}") for f in fields), F.max(time).alias(time), F.max(deleted).alias("_deleted"))
    new = {f: F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}")[f]).otherwise(F.col(f)) for f in fields}
    joined = table.join(merged, key, "left").where("_deleted IS NOT TRUE")
    return joined.select(*(new.get(c, F.col(c)).alias(c) for c in table.columns), time)
