"""Sales reports over the tree of product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.functions.numeric import amount_sum
from quarry.operators.hierarchy import ancestors
from quarry.plans.sql import exact_sum_sql
from quarry.sources.files import read_dataset


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and their amount per category, with all its subcategories included.

    Purchases are added up by product before any join, so the tree only meets one row for each
    category. A category counts once for a purchase, even if parent links form a loop.
    """
    purchases = read_dataset(spark, data_dir, "purchases")
    categories = read_dataset(spark, data_dir, "categories").select("id", "name", "parent_id")
    products = read_dataset(spark, data_dir, "products").select("product_id", "category_id")
    rows = F.count(F.lit(1)).alias("purchases")
    sold = purchases.groupBy("product_id").agg(rows, amount_sum("amount").alias("total_amount"))
    add_up = (F.sum("purchases").alias("purchases"), F.sum("total_amount").alias("total_amount"))
    own = sold.join(products, "product_id").groupBy("category_id").agg(*add_up)
    above = ancestors(categories).select(F.col("node").alias("category_id"), "ancestor")
    totals = own.join(above, "category_id").groupBy(F.col("ancestor").alias("id")).agg(*add_up)
    return categories.join(totals, "id", "left").select(
        F.col("id").alias("category_id"),
        "name",
        "parent_id",
        F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
    )


CATEGORY_ROLLUP_SQL = f"""
WITH RECURSIVE up(id, above) AS (
  SELECT id, id FROM categories
  UNION
  SELECT up.id, c.parent_id FROM up JOIN categories c ON c.id = up.above JOIN categories p ON p.id = c.parent_id),
sales AS (
  SELECT above AS id, COUNT(*) AS purchases, {exact_sum_sql("amount")} AS total_amount
  FROM purchases JOIN products USING (product_id) JOIN up ON up.id = category_id GROUP BY above)
SELECT c.id AS category_id, name, parent_id, coalesce(purchases, 0) AS purchases, coalesce(total_amount, 0) AS total_amount
FROM categories c LEFT JOIN sales USING (id)
"""


def best_sellers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products of each category and month by units sold, with their rank a month before.

    Orders shrink to one row for each product and month before they meet the products. All products
    of a category are ranked, as last month's rank may be below the top.
    """
    orders = read_dataset(spark, data_dir, "purchases").select("order_id", "order_ts", "product_id", "quantity")
    products = read_dataset(spark, data_dir, "products").select("product_id", "category_id", "title")
    categories = read_dataset(spark, data_dir, "categories").select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    units = (
        orders.dropDuplicates(["order_id"])
        .groupBy(F.trunc(utc_date("order_ts"), "month").alias("month"), "product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )
    sold = units.join(products, "product_id").join(categories, "category_id")
    rank = F.row_number().over(Window.partitionBy("month", "category_id").orderBy(F.desc("units"), "product_id"))
    ranked = sold.withColumn("rank", rank)
    # a product has one row a month, so the one before is last month's or an older one
    months = Window.partitionBy("product_id").orderBy("month")
    before = F.lag("month").over(months) == F.add_months("month", -1)
    return (
        ranked.withColumn("previous_rank", F.when(before, F.lag("rank").over(months)))
        .where(F.col("rank") <= top)
        .select("month", "category_id", "category", "rank", "product_id", "title", "units", "previous_rank")
    )


BEST_SELLERS_SQL = """
WITH sold AS (
  SELECT CAST(date_trunc('month', order_ts AT TIME ZONE 'UTC') AS DATE) AS month, category_id, name AS category,
         product_id, title, CAST(SUM(coalesce(quantity, 0)) AS BIGINT) AS units
  FROM (SELECT DISTINCT order_id, order_ts, product_id, quantity FROM purchases)
  JOIN products USING (product_id) JOIN categories ON id = category_id
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month, category_id ORDER BY units DESC, product_id) AS INTEGER) AS rank
  FROM sold)
SELECT r.month, r.category_id, r.category, r.rank, r.product_id, r.title, r.units, b.rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.product_id = r.product_id AND b.month = r.month - INTERVAL 1 MONTH
WHERE r.rank <= 10
"""
