"""Jobs over purchases, shoppers, receipts and the staff roster: projections, filters,
aggregations, sorts, set operations and the country revenue report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from quarry.functions.dates import utc_year_range
from quarry.functions.numeric import amount_sum
from quarry.operators import relational as rel
from quarry.plans.sql import exact_sum_sql
from quarry.session import unique_name
from quarry.sources.files import read_dataset

# -- aggregations ----------------------------------------------------------------------------


def units_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity sold per product; null quantities are ignored."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return rel.sum_by_key(purchases, "product_id", "quantity", "units")


UNITS_PER_PRODUCT_SQL = """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units
FROM purchases GROUP BY product_id
"""


def purchases_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per order status as stored; null status is one row."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return rel.count_by_key(purchases, "status")


PURCHASES_PER_STATUS_SQL = """
SELECT status, COUNT(*) AS count FROM purchases GROUP BY status
"""


def order_ids_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order id of each customer, repeats kept, in one ascending list."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return rel.collect_by_key(purchases, "customer_id", "order_id", "order_ids", "n_orders")


ORDER_IDS_PER_CUSTOMER_SQL = """
SELECT customer_id, COUNT(*) AS n_orders, list_sort(list(order_id)) AS order_ids
FROM purchases GROUP BY customer_id
"""


def order_ids_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order id with its customer, one row each, the orders of a customer side by side.

    Unlike a list per customer, no row grows with the number of orders.
    """
    purchases = read_dataset(spark, data_dir, "purchases").select("customer_id", "order_id")
    return purchases.orderBy(F.col("customer_id").asc_nulls_last(), "order_id")


ORDER_IDS_BY_CUSTOMER_SQL = """
SELECT customer_id, order_id FROM purchases ORDER BY customer_id NULLS LAST, order_id
"""


def salary_stats_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary count, average, minimum and maximum per department as stored."""
    staff = read_dataset(spark, data_dir, "staff_roster")
    return rel.group_stats(staff, "dept", "salary", rows_name="staff", count_name="salaries")


SALARY_STATS_PER_DEPARTMENT_SQL = """
SELECT dept, COUNT(*) AS staff, COUNT(salary) AS salaries, AVG(salary) AS avg_salary,
       MIN(salary) AS min_salary, MAX(salary) AS max_salary
FROM staff_roster GROUP BY dept
"""


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for all purchases: rows, null amounts and the total amount."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return rel.global_aggregate(purchases, "amount")


PURCHASE_SUMMARY_SQL = f"""
SELECT COUNT(*) AS rows, COUNT(*) - COUNT(amount) AS null_amounts,
       {exact_sum_sql("amount")} AS total_amount
FROM purchases
"""


def customer_status_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (customer, order status) pairs; nulls compare equal."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return rel.distinct_rows(purchases, ["customer_id", "status"])


CUSTOMER_STATUS_PAIRS_SQL = """
SELECT DISTINCT customer_id, status FROM purchases
"""

# -- sorts and limits ------------------------------------------------------------------------


def shoppers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shoppers in ascending customer id order."""
    shoppers = read_dataset(spark, data_dir, "shoppers").select("customer_id", "country")
    return rel.sort_ascending(shoppers, ["customer_id"])


SHOPPERS_BY_ID_SQL = """
SELECT customer_id, country FROM shoppers ORDER BY customer_id
"""


def receipts_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """All receipts, largest amount first, ties by receipt id, null amounts last."""
    receipts = read_dataset(spark, data_dir, "receipts").select("receipt_id", "amount")
    return rel.sort_descending(receipts, "amount", ["receipt_id"])


RECEIPTS_BY_AMOUNT_SQL = """
SELECT receipt_id, amount FROM receipts ORDER BY amount DESC NULLS LAST, receipt_id
"""


def largest_purchases(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` purchase rows with the largest amount, ties by order id."""
    purchases = read_dataset(spark, data_dir, "purchases").select("order_id", "amount")
    return rel.take_n(purchases, "amount", ["order_id"], n)


LARGEST_PURCHASES_SQL = """
SELECT order_id, amount FROM purchases WHERE amount IS NOT NULL
ORDER BY amount DESC, order_id LIMIT 10
"""

# -- set operations --------------------------------------------------------------------------


def placed_and_web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed orders followed by web orders; a placed web order appears twice."""
    purchases = read_dataset(spark, data_dir, "purchases").select("order_id", "status", "channel")
    placed = purchases.filter(F.col("status") == "PLACED")
    web = purchases.filter(F.col("channel") == "web")
    return rel.union_all(placed, web)


PLACED_AND_WEB_ORDERS_SQL = """
SELECT order_id, status, channel FROM purchases WHERE status = 'PLACED'
UNION ALL
SELECT order_id, status, channel FROM purchases WHERE channel = 'web'
"""


def customers_in_both_years(
    spark: SparkSession, data_dir: str, first: int = 2025, second: int = 2026
) -> DataFrame:
    """Customers (null included) with purchases in both UTC years."""
    purchases = read_dataset(spark, data_dir, "purchases")
    a = purchases.filter(utc_year_range("order_ts", first, first)).select("customer_id")
    b = purchases.filter(utc_year_range("order_ts", second, second)).select("customer_id")
    return rel.intersect_rows(a, b)


CUSTOMERS_IN_BOTH_YEARS_SQL = """
SELECT customer_id FROM purchases WHERE year(timezone('UTC', order_ts)) = 2025
INTERSECT
SELECT customer_id FROM purchases WHERE year(timezone('UTC', order_ts)) = 2026
"""

# -- projections and row-wise columns ----------------------------------------------------------


def purchase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order id, customer id and the amount renamed to order_amount."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return rel.project_columns(purchases, ["order_id", "customer_id", ("amount", "order_amount")])


PURCHASE_COLUMNS_SQL = """
SELECT order_id, customer_id, amount AS order_amount FROM purchases
"""


def purchases_with_tax(spark: SparkSession, data_dir: str, factor: float = 1.1) -> DataFrame:
    """Every purchase with amount times ``factor`` as amount_with_tax."""
    purchases = read_dataset(spark, data_dir, "purchases").select("order_id", "amount")
    return rel.derive_column(purchases, "amount_with_tax", "amount", factor)


PURCHASES_WITH_TAX_SQL = """
SELECT order_id, amount, amount * 1.1 AS amount_with_tax FROM purchases
"""


def purchases_above(
    spark: SparkSession, data_dir: str, threshold: float = 50.0, op: str = ">"
) -> DataFrame:
    """Purchases whose amount compares true against ``threshold``; the filter reaches the scan."""
    purchases = read_dataset(spark, data_dir, "purchases").select("order_id", "amount")
    return rel.filter_compare(purchases, "amount", threshold, op)


PURCHASES_ABOVE_SQL = """
SELECT order_id, amount FROM purchases WHERE amount > 50.0
"""


def customer_amount_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases as (key, value) pairs: customer id and amount."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return rel.key_by(purchases, "customer_id", "amount")


CUSTOMER_AMOUNT_PAIRS_SQL = """
SELECT customer_id AS key, amount AS value FROM purchases
"""

# The order record: ids as text, amount as a double.
ORDER_RECORD = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("amount", DoubleType()),
    ]
)


def purchases_as_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases matched by column name to the order record type and cast to it."""
    purchases = read_dataset(spark, data_dir, "purchases")
    return rel.conform_schema(purchases, ORDER_RECORD)


PURCHASES_AS_ORDER_RECORDS_SQL = """
SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(customer_id AS VARCHAR) AS customer_id,
       amount
FROM purchases
"""


def purchase_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase labelled low (< 50), mid (< 200) or high by its amount."""
    purchases = read_dataset(spark, data_dir, "purchases").select("order_id", "amount")
    return rel.band_column(purchases, "band", "amount", (50.0, 200.0), ("low", "mid", "high"))


PURCHASE_PRICE_BANDS_SQL = """
SELECT order_id, amount,
       CASE WHEN amount < 50 THEN 'low' WHEN amount < 200 THEN 'mid'
            WHEN amount >= 200 THEN 'high' END AS band
FROM purchases
"""


def purchase_due_dates(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """The UTC order date of each purchase and that date plus ``days``."""
    purchases = read_dataset(spark, data_dir, "purchases").select("order_id", "order_ts")
    return rel.date_columns(purchases, "order_ts", "order_date", "due_date", days).drop("order_ts")


PURCHASE_DUE_DATES_SQL = """
SELECT order_id, CAST(timezone('UTC', order_ts) AS DATE) AS order_date,
       CAST(CAST(timezone('UTC', order_ts) AS DATE) + INTERVAL 30 DAY AS DATE) AS due_date
FROM purchases
"""

# -- literal rows and SQL ---------------------------------------------------------------------

# Order statuses in display order.
STATUS_DISPLAY_ORDER = [
    ("PLACED", 1),
    ("SHIPPED", 2),
    ("DELIVERED", 3),
    ("CANCELLED", 4),
    ("RETURNED", 5),
]

STATUS_ORDER_SCHEMA = StructType(
    [
        StructField("status", StringType(), False),
        StructField("display_order", IntegerType(), False),
    ]
)


def purchases_per_listed_status(
    spark: SparkSession,
    data_dir: str,
    rows: Sequence[tuple[str, int]] = tuple(STATUS_DISPLAY_ORDER),
) -> DataFrame:
    """Purchase rows per status of a small literal table, with its display order.

    Purchases are counted per status first, so the join that attaches the literal rows meets
    one row per status; the literal table is tiny by construction and is broadcast.
    """
    lookup = spark.createDataFrame(list(rows), STATUS_ORDER_SCHEMA)
    purchases = read_dataset(spark, data_dir, "purchases")
    counts = rel.count_by_key(purchases.filter(F.col("status").isNotNull()), "status", "orders")
    return F.broadcast(lookup).join(counts, "status").select("status", "display_order", "orders")


PURCHASES_PER_LISTED_STATUS_SQL = """
SELECT l.status, l.display_order, COUNT(*) AS orders
FROM (VALUES ('PLACED', 1), ('SHIPPED', 2), ('DELIVERED', 3), ('CANCELLED', 4), ('RETURNED', 5))
     AS l(status, display_order)
JOIN purchases p ON p.status = l.status
GROUP BY l.status, l.display_order
"""


def customer_totals_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and total amount per customer, written in SQL over a temporary view."""
    view = unique_name("purchases")
    read_dataset(spark, data_dir, "purchases").createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT customer_id, COUNT(*) AS orders, SUM(amount) AS total_amount
        FROM {view}
        GROUP BY customer_id
        """
    )


CUSTOMER_TOTALS_SQL_SQL = f"""
SELECT customer_id, COUNT(*) AS orders, {exact_sum_sql("amount")} AS total_amount
FROM purchases GROUP BY customer_id
"""

# -- reports ---------------------------------------------------------------------------------


def revenue_by_group(
    facts: DataFrame,
    dims: DataFrame,
    key: str = "customer_id",
    group: str = "country",
    amount: str = "amount",
    threshold: float = 50.0,
    tax: float = 1.1,
    out: str = "total_amount",
) -> DataFrame:
    """Taxed revenue per dimension group from fact rows above ``threshold``, largest first.

    The filter is strict, applies before tax and reaches the Parquet scan. Facts are summed
    per join key before the join, so the join meets one row per key and a key holding a large
    share of the facts costs no more than any other; the per-group sum then adds the per-key
    sums. Groups are compared as stored; ties order by group, null last.
    """
    kept = rel.filter_compare(facts, amount, threshold, ">").filter(F.col(key).isNotNull())
    per_key = kept.groupBy(key).agg(amount_sum(amount, tax).alias("_key_total"))
    per_group = (
        per_key.join(dims.select(key, group), key)
        .groupBy(group)
        .agg(F.sum("_key_total").alias(out))
    )
    return per_group.orderBy(F.col(out).desc(), F.col(group).asc_nulls_last())


def country_revenue(
    spark: SparkSession, data_dir: str, threshold: float = 50.0, tax: float = 1.1
) -> DataFrame:
    """Revenue per shopper country: purchases above ``threshold``, taxed, joined to their
    shopper, summed per country as stored, largest first."""
    purchases = read_dataset(spark, data_dir, "purchases")
    shoppers = read_dataset(spark, data_dir, "shoppers")
    return revenue_by_group(purchases, shoppers, "customer_id", "country", "amount", threshold, tax)


COUNTRY_REVENUE_SQL = f"""
SELECT s.country, {exact_sum_sql("p.amount", "1.1")} AS total_amount
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
WHERE p.amount > 50.0
GROUP BY s.country
ORDER BY total_amount DESC, s.country NULLS LAST
"""


def category_sales(spark: SparkSession, data_dir: str, region: str = "US") -> DataFrame:
    """Sales total per category for receipts whose region equals ``region`` exactly."""
    receipts = read_dataset(spark, data_dir, "receipts")
    kept = receipts.filter(F.col("region") == F.lit(region))
    return rel.money_by_key(kept, "category", "amount", "total_sales")


CATEGORY_SALES_SQL = f"""
SELECT category, {exact_sum_sql("amount")} AS total_sales
FROM receipts WHERE region = 'US' GROUP BY category
"""
