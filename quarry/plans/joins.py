"""Join jobs: purchase enrichment under three layouts and one job per join strategy.

Layout jobs force a sort-merge join so the layout is what the plan shows; on tables small
enough to broadcast Spark would otherwise broadcast them whatever their layout. Without a
hint Spark chooses from statistics, and adaptive execution splits skewed partitions at run
time, which is what the plain jobs rely on.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import amount_sum
from quarry.operators import joins as jn
from quarry.session import scratch_dir, unique_name
from quarry.sources.catalog import read_table, save_bucketed
from quarry.sources.files import read_dataset

ENRICHED_COLUMNS = ["product_id", "order_id", "quantity", "category_id", "price"]


def _order_product_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    purchases = read_dataset(spark, data_dir, "purchases").select("product_id", "order_id", "quantity")
    products = read_dataset(spark, data_dir, "products").select("product_id", "category_id", "price")
    return purchases, products


def order_product_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with its product's category and price (inner join on product_id)."""
    purchases, products = _order_product_sides(spark, data_dir)
    return jn.join_with_strategy(purchases, products, "product_id").select(*ENRICHED_COLUMNS)


ORDER_PRODUCT_ENRICHMENT_SQL = """
SELECT p.product_id, p.order_id, p.quantity, r.category_id, r.price
FROM purchases p JOIN products r ON p.product_id = r.product_id
"""


def order_product_copartitioned(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """The enrichment with both sides hash-partitioned on product_id into ``partitions``."""
    purchases, products = _order_product_sides(spark, data_dir)
    return jn.join_copartitioned(purchases, products, "product_id", partitions).select(*ENRICHED_COLUMNS)


ORDER_PRODUCT_COPARTITIONED_SQL = ORDER_PRODUCT_ENRICHMENT_SQL


def write_bucketed_pair(
    spark: SparkSession,
    left: DataFrame,
    right: DataFrame,
    key: str,
    buckets: int,
    left_name: str,
    right_name: str,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite two catalog tables bucketed and sorted on ``key`` with the same bucket count,
    each in a new scratch folder, and read them back by name. Integral keys of different
    widths are stored as ``bigint`` on both sides so the buckets line up."""
    left, right = jn.align_key_types(left, right, [key])
    save_bucketed(left, left_name, scratch_dir(spark, left_name), buckets, [key], [key])
    save_bucketed(right, right_name, scratch_dir(spark, right_name), buckets, [key], [key])
    return read_table(spark, left_name), read_table(spark, right_name)


def order_product_bucketed(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """The enrichment through catalog tables bucketed on product_id; the join reads both
    tables back by name and shuffles neither side."""
    purchases, products = _order_product_sides(spark, data_dir)
    left, right = write_bucketed_pair(
        spark, purchases, products, "product_id", buckets, "purchases_by_product", "products_by_product"
    )
    return left.join(right.hint("merge"), "product_id").select(*ENRICHED_COLUMNS)


ORDER_PRODUCT_BUCKETED_SQL = ORDER_PRODUCT_ENRICHMENT_SQL

# -- purchase to shopper ---------------------------------------------------------------------

COUNTRY_COLUMNS = ["customer_id", "order_id", "amount", "country"]


def _purchase_shopper_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    purchases = read_dataset(spark, data_dir, "purchases").select("customer_id", "order_id", "amount")
    shoppers = read_dataset(spark, data_dir, "shoppers").select("customer_id", "country")
    return purchases, shoppers


def purchase_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with its shopper's country; null and unknown customers drop out."""
    purchases, shoppers = _purchase_shopper_sides(spark, data_dir)
    return jn.join_with_strategy(purchases, shoppers, "customer_id").select(*COUNTRY_COLUMNS)


PURCHASE_COUNTRIES_SQL = """
SELECT p.customer_id, p.order_id, p.amount, s.country
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
"""


def purchase_countries_bucketed(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """The purchase-country join through catalog tables bucketed on customer_id."""
    purchases, shoppers = _purchase_shopper_sides(spark, data_dir)
    left, right = write_bucketed_pair(
        spark, purchases, shoppers, "customer_id", buckets, "purchases_by_customer", "shoppers_by_customer"
    )
    return left.join(right.hint("merge"), "customer_id").select(*COUNTRY_COLUMNS)


PURCHASE_COUNTRIES_BUCKETED_SQL = PURCHASE_COUNTRIES_SQL


def purchase_countries_salted(spark: SparkSession, data_dir: str, salts: int = 16) -> DataFrame:
    """The purchase-country join with every customer's purchases spread over ``salts`` salt
    values and each shopper copied once per salt; same rows as the plain join."""
    purchases, shoppers = _purchase_shopper_sides(spark, data_dir)
    return jn.join_salted(purchases, shoppers, "customer_id", salts).select(*COUNTRY_COLUMNS)


PURCHASE_COUNTRIES_SALTED_SQL = PURCHASE_COUNTRIES_SQL


def hot_keys(df: DataFrame, key: str | Sequence[str], min_share: float) -> DataFrame:
    """The non-null keys holding at least ``min_share`` of all rows, as a small local table.

    At most ``1 / min_share`` keys can reach that share, so the result has a proven size bound
    before it is ever collected; it is built from an aggregation and a scalar total.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    bound = math.ceil(1 / min_share)
    total = df.select(F.count(F.lit(1))).scalar()
    keys = [key] if isinstance(key, str) else list(key)
    counts = df.dropna(subset=keys).groupBy(keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.filter(F.col("_rows") >= total * F.lit(min_share)).select(keys)
    rows = hot.limit(bound + 1).collect()
    schema = df.select(keys).schema
    return df.sparkSession.createDataFrame(rows, schema)


def purchase_countries_hot_salted(
    spark: SparkSession, data_dir: str, salts: int = 16, min_share: float = 0.01
) -> DataFrame:
    """The purchase-country join salting only customers that hold at least ``min_share`` of
    the purchase rows; only their shoppers are copied ``salts`` times. Same rows as the plain
    join, with the copied side growing by at most ``salts / min_share`` rows."""
    purchases, shoppers = _purchase_shopper_sides(spark, data_dir)
    hot = hot_keys(purchases, "customer_id", min_share)
    return jn.join_salted(purchases, shoppers, "customer_id", salts, hot_keys=hot).select(*COUNTRY_COLUMNS)


PURCHASE_COUNTRIES_HOT_SALTED_SQL = PURCHASE_COUNTRIES_SQL


def purchase_shopper_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with its shopper's full name, by a sort-merge join."""
    purchases = read_dataset(spark, data_dir, "purchases").select("order_id", "customer_id")
    shoppers = read_dataset(spark, data_dir, "shoppers").select("customer_id", "full_name")
    joined = jn.join_with_strategy(purchases, shoppers, "customer_id", strategy="merge")
    return joined.select("order_id", "customer_id", "full_name")


PURCHASE_SHOPPER_NAMES_SQL = """
SELECT p.order_id, p.customer_id, s.full_name
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
"""


def review_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review with its reviewer's country, by a shuffled hash join built on shoppers."""
    reviews = read_dataset(spark, data_dir, "review_posts").select("review_id", "customer_id")
    shoppers = read_dataset(spark, data_dir, "shoppers").select("customer_id", "country")
    joined = jn.join_with_strategy(reviews, shoppers, "customer_id", strategy="shuffle_hash")
    return joined.select("review_id", "customer_id", "country")


REVIEW_COUNTRIES_SQL = """
SELECT r.review_id, r.customer_id, s.country
FROM review_posts r JOIN shoppers s ON r.customer_id = s.customer_id
"""

# -- products and categories -------------------------------------------------------------------


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its category name by a left join to the broadcast category table."""
    products = read_dataset(spark, data_dir, "products").select("product_id", "category_id")
    categories = read_dataset(spark, data_dir, "categories").select(
        "id", F.col("name").alias("category_name")
    )
    joined = jn.join_broadcast_left(products, categories, "category_id", "id")
    return joined.select("product_id", "category_id", "category_name")


PRODUCT_CATEGORIES_SQL = """
SELECT p.product_id, p.category_id, c.name AS category_name
FROM products p LEFT JOIN categories c ON p.category_id = c.id
"""


def product_categories_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a known category, joined in SQL text with a broadcast hint on categories.

    A category table that is too large to broadcast raises an error.
    """
    products_view, categories_view = unique_name("products"), unique_name("categories")
    products = read_dataset(spark, data_dir, "products")
    categories = jn.checked_broadcast(read_dataset(spark, data_dir, "categories"))
    products.createOrReplaceTempView(products_view)
    categories.createOrReplaceTempView(categories_view)
    return spark.sql(
        f"""
        SELECT /*+ BROADCAST(c) */ p.product_id, p.title, c.name AS category_name
        FROM {products_view} p JOIN {categories_view} c ON p.category_id = c.id
        """
    )


PRODUCT_CATEGORIES_SQL_SQL = """
SELECT p.product_id, p.title, c.name AS category_name
FROM products p JOIN categories c ON p.category_id = c.id
"""

# -- reviews and products ----------------------------------------------------------------------


def review_products_copartitioned(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Reviews joined to their products after hash-partitioning both on product_id."""
    reviews = read_dataset(spark, data_dir, "review_posts").select("review_id", "product_id", "star_rating")
    products = read_dataset(spark, data_dir, "products").select("product_id", "category_id", "price")
    joined = jn.join_copartitioned(reviews, products, "product_id", partitions)
    return joined.select("review_id", "product_id", "star_rating", "category_id", "price")


REVIEW_PRODUCTS_COPARTITIONED_SQL = """
SELECT r.review_id, r.product_id, r.star_rating, p.category_id, p.price
FROM review_posts r JOIN products p ON r.product_id = p.product_id
"""


def well_rated_review_categories(spark: SparkSession, data_dir: str, min_rating: float = 4.0) -> DataFrame:
    """Reviews rated at least ``min_rating`` with their product's category.

    Each side is projected and filtered before the join; the rating filter reaches the scan of
    the reviews.
    """
    reviews = (
        read_dataset(spark, data_dir, "review_posts")
        .select("product_id", "product_title", "star_rating")
        .filter(F.col("star_rating") >= F.lit(min_rating))
    )
    products = read_dataset(spark, data_dir, "products").select("product_id", "category_id")
    return jn.join_with_strategy(reviews, products, "product_id").select(
        "product_id", "product_title", "star_rating", "category_id"
    )


WELL_RATED_REVIEW_CATEGORIES_SQL = """
SELECT r.product_id, r.product_title, r.star_rating, p.category_id
FROM review_posts r JOIN products p ON r.product_id = p.product_id
WHERE r.star_rating >= 4.0
"""


def purchases_with_pair_totals(spark: SparkSession, data_dir: str, salts: int = 16, min_share: float = 0.001) -> DataFrame:
    """Each purchase with the row count and amount of its (customer, product) pair.

    The totals are grouped on both columns and joined back on both. Pairs that hold at least
    ``min_share`` of all purchases, of which there are few, are spread over ``salts`` tasks, each with
    a copy of the pair's one row of totals.
    """
    pair = ["customer_id", "product_id"]
    purchases = read_dataset(spark, data_dir, "purchases").select("order_id", *pair, "amount")
    purchases = purchases.filter(F.col("customer_id").isNotNull())
    totals = purchases.groupBy(*pair).agg(F.count(F.lit(1)).alias("pair_rows"), amount_sum("amount").alias("pair_amount"))
    hot = hot_keys(purchases, pair, min_share)
    joined = jn.join_salted(purchases, totals, pair, salts, hot_keys=hot)
    return joined.select("order_id", *pair, "amount", "pair_rows", "pair_amount")


PURCHASES_WITH_PAIR_TOTALS_SQL = """
SELECT p.order_id, p.customer_id, p.product_id, p.amount, t.pair_rows, t.pair_amount
FROM purchases p JOIN (
  SELECT customer_id, product_id, COUNT(*) AS pair_rows,
         CAST(CAST(SUM(CAST(amount AS DECIMAL(28,10))) AS VARCHAR) AS DOUBLE) AS pair_amount
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id, product_id) t
ON p.customer_id = t.customer_id AND p.product_id = t.product_id
"""

# -- purchases to the log of order changes ---------------------------------------------------


def order_status_at_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the status it had in the log of changes when it was ingested, next to the
    status that was exported; shows exports that ran ahead of the log or behind it."""
    orders = (
        read_dataset(spark, data_dir, "purchases")
        .select("order_id", "ingested_ts", F.col("status").alias("exported_status"))
        .dropDuplicates(["order_id"])
    )
    changes = read_dataset(spark, data_dir, "order_changes").where("status IS NOT NULL")
    changes = changes.select("order_id", "changed_ts", "change_id", "status")
    return jn.latest_before(orders, changes, "order_id", "ingested_ts", "changed_ts", ["change_id"]).select(
        "order_id",
        "ingested_ts",
        "exported_status",
        F.col("latest.status").alias("logged_status"),
        F.col("latest.changed_ts").alias("logged_ts"),
    )


ORDER_STATUS_AT_INGEST_SQL = """
SELECT o.order_id, any_value(ingested_ts) AS ingested_ts, any_value(o.status) AS exported_status,
       max_by(c.status, (changed_ts, change_id)) AS logged_status, max(changed_ts) AS logged_ts
FROM (SELECT DISTINCT order_id, ingested_ts, status FROM purchases) o
LEFT JOIN order_changes c ON c.order_id = o.order_id AND c.status IS NOT NULL AND changed_ts <= ingested_ts
GROUP BY o.order_id
"""
