"""Sink and catalog jobs: each writes a table or folder and reads it back, so the result shows
exactly what the storage holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.words import normalized_word_counts, word_counts
from quarry.session import scratch_dir
from quarry.sources.catalog import read_table, save_bucketed, save_table
from quarry.sources.files import (
    foreach_partition_to_files,
    read_columnar,
    read_dataset,
    read_text,
    write_columnar,
    write_parquet,
    write_text,
)


def products_via_catalog(spark: SparkSession, data_dir: str, table: str = "shop_products") -> DataFrame:
    """Save products as catalog table ``table`` (overwriting) and read it back by name."""
    products = read_dataset(spark, data_dir, "products")
    save_table(products, table, scratch_dir(spark, table))
    return read_table(spark, table)


PRODUCTS_VIA_CATALOG_SQL = """
SELECT product_id, category_id, title, price, listed_ts FROM products
"""


def purchases_bucketed_by_customer(
    spark: SparkSession, data_dir: str, buckets: int = 8, table: str = "purchases_bucketed"
) -> DataFrame:
    """Write purchases twice, in overwrite mode, as a catalog table bucketed and sorted on
    customer_id; read it back by name. The second write replaces the first."""
    purchases = read_dataset(spark, data_dir, "purchases")
    path = scratch_dir(spark, table)
    for _ in range(2):
        save_bucketed(purchases, table, path, buckets, ["customer_id"], ["customer_id"])
    return read_table(spark, table)


PURCHASES_BUCKETED_BY_CUSTOMER_SQL = """
SELECT * FROM purchases
"""


def purchases_parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a Parquet folder with purchases twice and read the folder."""
    purchases = read_dataset(spark, data_dir, "purchases")
    path = scratch_dir(spark, "purchases-parquet")
    for _ in range(2):
        write_parquet(purchases, path, mode="overwrite")
    return spark.read.parquet(path)


PURCHASES_PARQUET_ROUND_TRIP_SQL = PURCHASES_BUCKETED_BY_CUSTOMER_SQL


def review_posts_round_trip(
    spark: SparkSession, data_dir: str, fmt: str = "orc", codec: str = "zstd"
) -> DataFrame:
    """Write review posts as ``fmt`` (orc or parquet) with ``codec`` and read them back."""
    reviews = read_dataset(spark, data_dir, "review_posts")
    path = scratch_dir(spark, f"review-posts-{fmt}-{codec}")
    write_columnar(reviews, path, fmt, codec, mode="overwrite")
    return read_columnar(spark, path, fmt)


REVIEW_POSTS_ROUND_TRIP_SQL = """
SELECT * FROM review_posts
"""


def pair_text(word: str = "word", count: str = "count"):
    """The text ``(word,count)`` of a count row."""
    return F.concat(F.lit("("), F.col(word), F.lit(","), F.col(count).cast("string"), F.lit(")"))


def normalized_counts_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized word counts written as ``(word,count)`` text lines and read back."""
    path = scratch_dir(spark, "word-counts-text")
    lines = normalized_word_counts(spark, data_dir).select(pair_text().alias("value"))
    write_text(lines, path)
    return read_text(spark, path)


NORMALIZED_COUNTS_AS_TEXT_SQL = r"""
SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS value FROM (
  SELECT word, COUNT(*) AS count FROM (
    SELECT regexp_replace(lower(token), '[^a-z0-9]', '', 'g') AS word FROM (
      SELECT unnest(string_split_regex(line, '[ \t\n\x0B\f\r]+')) AS token
      FROM word_lines WHERE regexp_matches(line, '[^\x00-\x20]')))
  WHERE word <> '' GROUP BY word)
"""


def _render_pair(row) -> str:
    return f"({row['word']},{row['count']})"


def word_counts_via_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts handed row by row to a callback on the executors, which writes one
    ``(word,count)`` file per partition; the files are read back as lines.

    Words can hold tabs and carriage returns, so the files are read with LF as the only line
    separator.
    """
    path = scratch_dir(spark, "word-counts-callback")
    foreach_partition_to_files(word_counts(spark, data_dir), path, _render_pair)
    return read_text(spark, path, line_sep="\n")


WORD_COUNTS_VIA_CALLBACK_SQL = """
SELECT '(' || token || ',' || CAST(COUNT(*) AS VARCHAR) || ')' AS value FROM (
  SELECT unnest(list_filter(string_split_regex(line, ' +'), lambda x: x <> '')) AS token
  FROM word_lines)
GROUP BY token
"""
