"""The shop's clean order table, kept in the catalog for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.functions.text import trim_control
from quarry.session import scratch_dir
from quarry.sources.catalog import read_table, register_partitioned
from quarry.sources.files import read_dataset

ORDER_COLUMNS = [
    "order_id", "order_date", "customer_id", "country", "product_id", "category", "quantity", "amount", "status",
]


def clean_orders(purchases: DataFrame, shoppers: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each order once, with its shopper's country, its product's category and ``known``: whether
    both the shopper and the product are on file.

    Copies of an order are dropped first, so the joins see every order once. Customers and products
    with very many orders are left to adaptive execution, which splits them over tasks.
    """
    orders = purchases.select(
        "order_id", "order_ts", "customer_id", "product_id", "quantity", "amount", "status"
    ).dropDuplicates(["order_id"])
    countries = shoppers.select("customer_id", F.upper(trim_control("country")).alias("country"), F.lit(True).alias("_shopper"))
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    kinds = products.select("product_id", "category_id", F.lit(True).alias("_product")).join(names, "category_id", "left")
    known = F.col("_shopper").isNotNull() & F.col("_product").isNotNull()
    joined = orders.join(countries, "customer_id", "left").join(kinds, "product_id", "left")
    return joined.select("*", utc_date("order_ts").alias("order_date"), known.alias("known")).select(
        *ORDER_COLUMNS, "order_ts", "known"
    )


def order_mart(
    spark: SparkSession, data_dir: str, table: str = "order_mart", set_aside: str = "order_mart_set_aside"
) -> DataFrame:
    """Build the order table, divided by day, and a second one of orders set aside because their
    shopper or product is unknown; return the first.

    One job writes both to a new folder. Only then do the two catalog names point there, so readers
    see the last complete run, and a repeated run replaces both. Files of earlier runs stay until
    someone removes them. Days are evened out over the writing tasks: small ones share a task, and a
    day too large for one file gets several. Orders set aside are few, so they aren't divided; their
    ``order_date`` is null, and their time is in ``order_ts``.
    """
    orders = clean_orders(*(read_dataset(spark, data_dir, name) for name in ("purchases", "shoppers", "products", "categories")))
    orders = orders.withColumn("order_date", F.when(F.col("known"), F.col("order_date")))
    path = scratch_dir(spark, table)
    orders.hint("rebalance", "known", "order_date").write.partitionBy("known", "order_date").parquet(path)
    schema = orders.drop("known").schema
    for name, known in ((table, "true"), (set_aside, "false")):
        part = f"{path}/known={known}"
        # without rows, this only makes sure that the folder is there
        spark.createDataFrame([], schema).write.mode("append").partitionBy("order_date").parquet(part)
        register_partitioned(spark, name, part, schema, ["order_date"])
    return read_table(spark, table).select(*ORDER_COLUMNS)


ORDER_MART_SQL = r"""
SELECT DISTINCT order_id, CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date, customer_id,
       upper(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS country,
       product_id, c.name AS category, quantity, amount, status
FROM purchases JOIN shoppers USING (customer_id) JOIN products USING (product_id)
LEFT JOIN categories c ON c.id = category_id
"""
