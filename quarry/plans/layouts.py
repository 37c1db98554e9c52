"""Layout and profiling jobs: partition balance, key placement, key skew, stored statistics
and one materialized input feeding two results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quarry.functions.numeric import amount_sum
from quarry.operators import layout as lay
from quarry.operators.relational import count_by_key, filter_compare
from quarry.plans.words import normalized_tokens
from quarry.session import unique_name
from quarry.sources.catalog import analyze_table, register_table
from quarry.sources.files import read_dataset


def purchases_spread_evenly(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Rows per partition after dealing all purchases round-robin into ``n`` partitions; every
    partition id appears, an empty one with 0 rows."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return lay.partition_profile(lay.repartition_even(purchases, n), n)


def customer_partition_report(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """After hash-partitioning purchases on customer_id into ``n`` partitions: for each
    customer, the number of partitions holding its rows (always one) and its row count."""
    purchases = read_dataset(spark, data_dir, "purchases")
    partitioned = lay.repartition_by_key(purchases, n, ["customer_id"])
    return lay.key_partition_report(partitioned, "customer_id")


CUSTOMER_PARTITION_REPORT_SQL = """
SELECT customer_id, CAST(1 AS BIGINT) AS partitions, COUNT(*) AS rows
FROM purchases GROUP BY customer_id
"""


def word_partitions_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized words dealt into 4 partitions, then merged into 2 with no shuffle; rows per
    final partition, both ids always present."""
    words = normalized_tokens(spark, data_dir).select("word")
    merged = lay.coalesce_partitions(lay.repartition_even(words, 4), 2)
    return lay.partition_profile(merged, 2)


def amount_ranges(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Purchases range-partitioned on amount into at most ``n`` partitions: rows and the
    amount range of each non-empty partition."""
    purchases = read_dataset(spark, data_dir, "purchases").select("amount")
    return lay.range_partition_report(lay.repartition_by_range(purchases, n, "amount"), "amount")


def purchase_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partition of purchases as the scan splits them."""
    return lay.partition_profile(read_dataset(spark, data_dir, "purchases"))


def hot_customers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` customers by purchase rows (null is one key) with their share of all rows."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return lay.key_skew_profile(purchases, "customer_id", top)


HOT_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(*) AS rows, COUNT(*) / (SELECT COUNT(*) FROM purchases) AS share
FROM purchases GROUP BY customer_id
ORDER BY rows DESC, customer_id NULLS LAST LIMIT 20
"""

STATISTICS_COLUMNS = ("order_id", "customer_id", "amount")


def _plain_number(text, is_floating: bool):
    """Statistic text as plain decimal digits: exponent forms are written out."""
    if not is_floating:
        return text
    expanded = text.cast("double").cast("decimal(38,10)").cast("string")
    expanded = F.regexp_replace(F.regexp_replace(expanded, "0+$", ""), r"\.$", ".0")
    return F.when(text.rlike("[eE]"), expanded).otherwise(text)


def purchase_column_statistics(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = STATISTICS_COLUMNS,
    table: str = "purchase_statistics",
) -> DataFrame:
    """Store table and column statistics for purchases in the catalog and read them back.

    The purchases files are registered as an external catalog table in place, with no copy,
    and one ``ANALYZE TABLE`` scan computes the statistics. Row and null counts, minimum and
    maximum are exact; the distinct count is Spark's HyperLogLog estimate (5% relative error by
    default). Everything is read from what the catalog stored, through ``DESCRIBE EXTENDED``.
    """
    purchases = register_table(spark, table, f"{data_dir.rstrip('/')}/purchases.parquet")
    analyze_table(spark, table, columns)
    stats_row = spark.sql(f"DESCRIBE EXTENDED {table}").filter(F.col("col_name") == "Statistics")
    row_count = stats_row.select(
        F.regexp_extract("data_type", r"([0-9]+) rows", 1).cast("bigint")
    ).scalar()
    kinds = {f.name: isinstance(f.dataType, (DoubleType, FloatType)) for f in purchases.schema.fields}
    parts = []
    for col in columns:
        described = spark.sql(f"DESCRIBE EXTENDED {table} `{col}`")
        wide = described.groupBy().pivot("info_name", ["min", "max", "num_nulls", "distinct_count"]).agg(
            F.first("info_value")
        )
        parts.append(
            wide.select(
                F.lit(col).alias("column_name"),
                row_count.alias("row_count"),
                F.col("num_nulls").cast("bigint").alias("null_count"),
                _plain_number(F.col("min"), kinds[col]).alias("min_value"),
                _plain_number(F.col("max"), kinds[col]).alias("max_value"),
                F.col("distinct_count").cast("bigint").alias("distinct_count"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def channel_totals_from_cache(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """Purchases above ``threshold`` are materialized once; rows per channel and the exact
    amount per channel are both computed from that copy, which is then released."""
    purchases = read_dataset(spark, data_dir, "purchases").select("channel", "amount")
    base = filter_compare(purchases, "amount", threshold, ">")
    rows, amounts = lay.materialize_once(
        base,
        [
            lambda b: count_by_key(b, "channel", "rows"),
            lambda b: b.groupBy("channel").agg(amount_sum("amount").alias("total_amount")),
        ],
        spark,
        name=unique_name("channel-totals"),
    )
    joined = rows.join(amounts, rows["channel"].eqNullSafe(amounts["channel"]))
    return joined.select(rows["channel"], rows["rows"], amounts["total_amount"])


CHANNEL_TOTALS_FROM_CACHE_SQL = """
SELECT channel, COUNT(*) AS rows,
       CAST(CAST(SUM(CAST(amount AS DECIMAL(28,10))) AS VARCHAR) AS DOUBLE) AS total_amount
FROM purchases WHERE amount > 50.0 GROUP BY channel
"""
