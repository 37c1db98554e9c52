"""Catalog tables: plain and bucketed saves, reads by name, stored statistics.

Tables are external: each save names its storage folder. Replacing an external table drops
only its catalog entry; its files stay where they are. A managed table with the same name is
never replaced, since dropping it would delete its files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _check_replaceable(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; replacing it would delete its files")


def save_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Overwrite catalog table ``name``, stored at ``path``.

    Write to a new ``path``, or to the path this run already wrote: the files there are
    replaced.
    """
    _check_replaceable(df.sparkSession, name)
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)


def save_bucketed(
    df: DataFrame,
    name: str,
    path: str,
    buckets: int,
    bucket_by: Sequence[str],
    sort_by: Sequence[str] | None = None,
    files_per_bucket: int = 4,
) -> None:
    """Overwrite catalog table ``name`` hash-bucketed on ``bucket_by`` and sorted in each bucket.

    Joins and aggregations on the bucket columns between tables with the same bucket count
    then need no shuffle. Rows are dealt out by bucket first, each bucket to ``files_per_bucket``
    tasks at most. So a hot key's bucket is written by several tasks, and there are never more than
    ``buckets * files_per_bucket`` files, however many tasks the input has.
    """
    _check_replaceable(df.sparkSession, name)
    cols = list(bucket_by)
    # the bucket of a row, as Spark's writer works it out, and a share of the bucket by the whole row
    bucket = F.pmod(F.hash(*cols), F.lit(buckets))
    share = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)), F.lit(files_per_bucket))
    df = df.repartition(buckets * files_per_bucket, bucket, share)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    writer = writer.bucketBy(buckets, cols[0], *cols[1:])
    if sort_by:
        sort_cols = list(sort_by)
        writer = writer.sortBy(sort_cols[0], *sort_cols[1:])
    writer.saveAsTable(name)


def register_partitioned(
    spark: SparkSession, name: str, path: str, schema: StructType, partition_by: Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """Register the folders at ``path``, such as ``day=2025-01-01``, as external catalog table
    ``name``. The path must be there, but may have no such folders. An earlier external table is replaced as in ``register_table``.
    """
    _check_replaceable(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} PARTITIONED BY ({parts}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register existing files as external catalog table ``name`` without copying them.

    An earlier external table of that name is replaced (only its catalog entry goes); the
    files at ``path`` are only ever read.
    """
    _check_replaceable(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path=path, source=fmt)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name (its bucketing spec comes with it)."""
    return spark.table(name)


def analyze_table(spark: SparkSession, name: str, columns: Sequence[str]) -> None:
    """Compute and store table statistics and column statistics for ``columns``.

    One scan does both: the column form also stores the table's size and row count. Distinct
    counts are estimates with a standard error of 1%, in place of Spark's default of 5%.
    """
    if not columns:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
        return
    cols = ", ".join(f"`{c}`" for c in columns)
    key = "spark.sql.statistics.ndv.maxError"
    before = spark.conf.get(key)
    spark.conf.set(key, "0.01")
    try:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {cols}")
    finally:
        spark.conf.set(key, before)
