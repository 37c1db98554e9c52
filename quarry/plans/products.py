"""Reports on products: fair ratings, and which products purchases lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.operators.ranking import link_rank
from quarry.operators.sequence import with_next
from quarry.session import scratch_dir
from quarry.sources.files import read_dataset


def product_ratings(spark: SparkSession, data_dir: str, seconds: int = 120) -> DataFrame:
    """Reviews and average stars of every product, without double submissions, and the same for
    reviews by customers who had bought the product before.

    A review counts as sent twice if the same text came for the same product at most ``seconds``
    before. Purchases shrink to the first one of each customer and product before they are joined.
    """
    reviews = read_dataset(spark, data_dir, "review_posts").select(
        "review_id", "product_id", "customer_id", "star_rating", "posted_ts", F.sha2("body", 256).alias("text"), (F.col("body") == "").alias("blank")
    )
    same = Window.partitionBy("product_id", "text").orderBy("posted_ts", "review_id")
    since = (F.unix_micros("posted_ts") - F.unix_micros(F.lag("posted_ts").over(same))) / 1_000_000
    counted = reviews.withColumn("since", since).where(F.col("blank") | F.col("since").isNull() | (F.col("since") > seconds))
    first = (
        read_dataset(spark, data_dir, "purchases")
        .where("customer_id IS NOT NULL")
        .groupBy("product_id", "customer_id")
        .agg(F.min("order_ts").alias("first_ts"))
    )
    rated = counted.join(first, ["product_id", "customer_id"], "left")
    verified = F.col("first_ts") <= F.col("posted_ts")
    return rated.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("star_rating").alias("rating"),
        F.count_if(verified).alias("verified_reviews"),
        F.avg(F.when(verified, F.col("star_rating"))).alias("verified_rating"),
    )


PRODUCT_RATINGS_SQL = """
WITH counted AS (
  SELECT * FROM review_posts r WHERE body = '' OR NOT EXISTS (
    SELECT 1 FROM review_posts o WHERE o.product_id = r.product_id AND o.body = r.body AND o.review_id <> r.review_id
      AND o.posted_ts >= r.posted_ts - INTERVAL 120 SECOND
      AND (o.posted_ts < r.posted_ts OR o.posted_ts = r.posted_ts AND o.review_id < r.review_id))),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM purchases p WHERE p.product_id = c.product_id AND p.customer_id = c.customer_id
                    AND order_ts <= posted_ts) AS verified
  FROM counted c)
SELECT product_id, COUNT(*) AS reviews, AVG(star_rating) AS rating,
       COUNT(*) FILTER (verified) AS verified_reviews, AVG(star_rating) FILTER (verified) AS verified_rating
FROM marked GROUP BY product_id
"""


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where purchases lead: a product scores high if customers often buy it right after products
    that score high themselves."""
    orders = read_dataset(spark, data_dir, "purchases").select("order_id", "customer_id", "product_id", "order_ts")
    orders = orders.dropDuplicates(["order_id"]).where("customer_id IS NOT NULL")
    followed = with_next(orders, "customer_id", utc_date("order_ts"), ["order_ts", "order_id"], "product_id")
    links = (
        followed.where("next <> product_id")
        .groupBy(F.col("product_id").alias("a"), F.col("next").alias("b"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    path = scratch_dir(spark, "product-links")
    links.write.parquet(path)
    products = read_dataset(spark, data_dir, "purchases").select(F.col("product_id").alias("id")).distinct()
    return link_rank(products, spark.read.parquet(path)).select(F.col("id").alias("product_id"), "score")


def bought_together(purchases: DataFrame, min_customers: int = 3) -> DataFrame:
    """Pairs of products that at least ``min_customers`` customers had in one day's basket.

    A pair that enough customers have is still in a basket of one of them if the largest
    ``min_customers - 1`` customers are left out. So pairs are built without these, and then looked
    up in the days on which these customers bought each product. Their huge baskets are never
    expanded into pairs.
    """
    spark = purchases.sparkSession
    path = scratch_dir(spark, "baskets")
    day = utc_date("order_ts").alias("day")
    purchases.where("customer_id IS NOT NULL").select("customer_id", day, "product_id").distinct().write.parquet(path)
    items = spark.read.parquet(path)
    baskets = items.groupBy("customer_id", "day").agg(F.count("*").cast("double").alias("products"))
    pairs_of = baskets.groupBy("customer_id").agg(F.sum(F.col("products") * F.col("products")).alias("pairs"))
    largest = [r[0] for r in pairs_of.orderBy(F.desc("pairs"), "customer_id").limit(min_customers - 1).collect()]
    is_large = F.col("customer_id").isin(largest)

    one, other = (items.where(~is_large).withColumnRenamed("product_id", c) for c in ("a", "b"))
    counts = (F.count("*").alias("customers"), F.sum("baskets").alias("baskets"))
    pairs = one.join(other, ["customer_id", "day"]).where("a < b").groupBy("a", "b", "customer_id").agg(F.count("*").alias("baskets"))
    path = scratch_dir(spark, "product-pairs")
    pairs.groupBy("a", "b").agg(*counts).write.parquet(path)
    pairs = spark.read.parquet(path)

    days = items.where(is_large).groupBy("customer_id", "product_id").agg(F.collect_list("day").alias("days"))
    side = lambda c: days.select("customer_id", F.col("product_id").alias(c), F.col("days").alias(f"days_{c}"))
    both = F.size(F.array_intersect("days_a", "days_b")).cast("long").alias("baskets")
    large = pairs.select("a", "b").join(side("a"), "a").join(side("b"), ["customer_id", "b"]).select("a", "b", both).where("baskets > 0")
    found = (
        pairs.unionByName(large.groupBy("a", "b").agg(*counts))
        .groupBy("a", "b")
        .agg(F.sum("customers").alias("customers"), F.sum("baskets").alias("baskets"))
        .where(F.col("customers") >= min_customers)
    )

    total = baskets.count()
    held = items.groupBy("product_id").agg(F.count("*").alias("held"))
    ways = F.inline(F.array(*(F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id")) for x, y in ("ab", "ba"))))
    return (
        found.select("customers", "baskets", ways)
        .join(held, "product_id")
        .join(held.select(F.col("product_id").alias("other_product_id"), F.col("held").alias("other_held")), "other_product_id")
        .select(
            "product_id",
            "other_product_id",
            "customers",
            "baskets",
            (F.col("baskets") / F.col("held")).alias("confidence"),
            (F.col("baskets") * F.lit(float(total)) / (F.col("held") * F.col("other_held"))).alias("lift"),
        )
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products customers buy together on one day, and how much more often than by chance."""
    return bought_together(read_dataset(spark, data_dir, "purchases"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT customer_id, CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS day, product_id
  FROM purchases WHERE customer_id IS NOT NULL),
held AS (SELECT product_id, COUNT(*) AS n FROM items GROUP BY ALL),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS baskets
  FROM items a JOIN items b USING (customer_id, day) WHERE a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, other_product_id, customers, baskets, baskets / h.n AS confidence,
       baskets / h.n / (o.n / (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, day FROM items))) AS lift
FROM pairs p JOIN held h ON h.product_id = p.product_id JOIN held o ON o.product_id = other_product_id
WHERE customers >= 3
"""
