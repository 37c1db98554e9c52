"""Partitioning, profiling, statistics and caching.

Reports use ``spark_partition_id()`` right after the layout step, then aggregate by it, so a
report never pulls rows to the driver: each task counts its own partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_dir


def _with_partition_id(df: DataFrame, name: str = "partition_id") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())


def partition_profile(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows in each partition of ``df`` as it is laid out now.

    Without ``partitions`` only non-empty partitions appear. With the known partition count,
    every id from 0 to ``partitions - 1`` appears, empty ones with 0 rows: the counts are
    joined onto a ``range`` of that many ids, which is tiny and broadcast.
    """
    counts = (
        _with_partition_id(df.select(F.lit(1).alias("_one")))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    if partitions is None:
        return counts
    ids = df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return (
        ids.join(F.broadcast(counts), "partition_id", "left")
        .select("partition_id", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"))
    )


def repartition_even(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over exactly ``n`` partitions, whatever their keys.

    Spark sorts each input partition before dealing rows out, so a retried task sends every
    row to the same place again.
    """
    return df.repartition(n)


def repartition_by_key(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows on ``keys`` into ``n`` partitions; equal keys share a partition."""
    return df.repartition(n, *keys)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """Merge neighbouring partitions down to ``n`` without a shuffle; never raises the count."""
    return df.coalesce(n)


def repartition_by_range(df: DataFrame, n: int, key: str) -> DataFrame:
    """Partition into at most ``n`` ordered, non-overlapping ranges of ``key``.

    Boundaries come from a sample; nulls sort first, so they share the first partition.
    """
    return df.repartitionByRange(n, F.col(key).asc_nulls_first())


def key_partition_report(partitioned: DataFrame, key: str) -> DataFrame:
    """For each key, how many partitions hold its rows and how many rows it has.

    When ``partitioned`` is already hash-partitioned on ``key`` the aggregation needs no
    further exchange.
    """
    return (
        _with_partition_id(partitioned.select(key))
        .groupBy(key, "partition_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("partitions"), F.sum("_rows").alias("rows"))
    )


def range_partition_report(partitioned: DataFrame, key: str) -> DataFrame:
    """Rows and the smallest and largest non-null ``key`` of each non-empty partition."""
    return (
        _with_partition_id(partitioned.select(key))
        .groupBy("partition_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(key).alias(f"min_{key}"),
            F.max(key).alias(f"max_{key}"),
        )
    )


def key_skew_profile(df: DataFrame, key: str, top: int = 20) -> DataFrame:
    """The ``top`` keys by row count with their share of all rows.

    Counting is a partially aggregated group-by; the ranking is a top-k that keeps ``top`` rows
    per task. The total is a scalar subquery evaluated once, so no join is needed.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    ranked = counts.orderBy(F.col("rows").desc(), F.col(key).asc_nulls_last()).limit(top)
    return ranked.select(key, "rows", (F.col("rows") / total).alias("share"))


def materialize_once(
    base: DataFrame,
    consumers: Sequence[Callable[[DataFrame], DataFrame]],
    spark: SparkSession,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    name: str = "materialized",
) -> list[DataFrame]:
    """Compute ``base`` once and feed every consumer from the stored copy.

    ``base`` is persisted in memory, spilling to disk, and each consumer's result is written
    to the scratch folder while the copy is in place. The copy is then released, and the
    written results are returned, so they stay valid after the cache is gone.
    """
    stored = base.persist(level)
    outputs = []
    try:
        for i, consume in enumerate(consumers):
            path = scratch_dir(spark, f"{name}-{i}")
            consume(stored).write.mode("error").parquet(path)
            outputs.append(path)
    finally:
        stored.unpersist()
    return [spark.read.parquet(p) for p in outputs]
