"""Jobs that run user-written Python through Spark's extension points; each gives the same
rows as a built-in counterpart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import udfs
from quarry.plans.joins import PRODUCT_CATEGORIES_SQL
from quarry.plans.orders import (
    PURCHASES_ABOVE_SQL,
    PURCHASES_WITH_TAX_SQL,
    SALARY_STATS_PER_DEPARTMENT_SQL,
)
from quarry.session import unique_name
from quarry.sources.files import read_dataset


def product_title_keys(spark: SparkSession, data_dir: str, function_name: str = "title_key") -> DataFrame:
    """Each product's title turned into a match key by a row function registered for SQL."""
    udfs.register_title_key(spark, function_name)
    view = unique_name("products")
    read_dataset(spark, data_dir, "products").createOrReplaceTempView(view)
    return spark.sql(f"SELECT product_id, {function_name}(title) AS title_key FROM {view}")


PRODUCT_TITLE_KEYS_SQL = """
SELECT product_id, regexp_replace(lower(title), '[^a-z0-9]', '', 'g') AS title_key FROM products
"""


def purchases_taxed_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount times 1.1 for every purchase, computed by a function over column batches."""
    purchases = read_dataset(spark, data_dir, "purchases").select("order_id", "amount")
    return purchases.withColumn("amount_with_tax", udfs.taxed_amount("amount"))


PURCHASES_TAXED_IN_BATCHES_SQL = PURCHASES_WITH_TAX_SQL


def purchases_above_by_partition(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """Purchases with amount above ``threshold``, filtered by a function applied to each
    partition's Arrow batches."""
    purchases = read_dataset(spark, data_dir, "purchases").select("order_id", "amount")
    return udfs.filter_partitions(purchases, "amount", threshold)


PURCHASES_ABOVE_BY_PARTITION_SQL = PURCHASES_ABOVE_SQL


def product_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per whitespace token of each product title, from a user table function."""
    products = read_dataset(spark, data_dir, "products").select("product_id", "title")
    return udfs.flat_map_words(products, "product_id", "title")


PRODUCT_TITLE_WORDS_SQL = r"""
SELECT product_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT product_id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos
  FROM (SELECT product_id,
               list_filter(string_split_regex(title, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS toks
        FROM products))
"""


def department_stats_by_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary statistics per department from a user reduction in pandas."""
    staff = read_dataset(spark, data_dir, "staff_roster").select("dept", "salary")
    return udfs.group_reduce_stats(staff, "dept", "salary", rows_name="staff", count_name="salaries")


DEPARTMENT_STATS_BY_REDUCTION_SQL = SALARY_STATS_PER_DEPARTMENT_SQL


def product_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's category name looked up in a small map shipped with every task."""
    products = read_dataset(spark, data_dir, "products").select("product_id", "category_id")
    categories = read_dataset(spark, data_dir, "categories")
    return udfs.broadcast_lookup(products, categories, "category_id", "id", "name", "category_name")


PRODUCT_CATEGORY_LOOKUP_SQL = PRODUCT_CATEGORIES_SQL
