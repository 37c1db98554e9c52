"""The physical plans the operators promise: join strategies, exchanges, pushdown, top-k."""

from __future__ import annotations

import pytest

from quarry.operators import joins as jn
from quarry.operators import layout as lay
from quarry.operators import relational as rel
from quarry.plans import joins as join_jobs
from quarry.plans import layouts as layout_jobs
from quarry.plans import words as word_jobs
from quarry.sources.files import read_dataset


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return {
        name: read_dataset(spark, small_dir, name)
        for name in ["purchases", "shoppers", "products", "categories", "review_posts"]
    }


def test_strategy_hints(tables):
    p, s = tables["purchases"], tables["shoppers"]
    merge = jn.join_with_strategy(p, s, "customer_id", strategy="merge")
    assert "SortMergeJoin" in plan_text(merge)
    hashed = jn.join_with_strategy(tables["review_posts"], s, "customer_id", strategy="shuffle_hash")
    text = plan_text(hashed)
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_broadcast_left_join(tables):
    joined = jn.join_broadcast_left(tables["products"], tables["categories"], "category_id", "id")
    text = plan_text(joined)
    assert "BroadcastHashJoin" in text and "LeftOuter" in text


def test_broadcast_check_refuses_large_side(tables):
    assert not jn.fits_broadcast(tables["purchases"], max_rows=10)
    assert jn.fits_broadcast(tables["categories"], max_rows=100)


def test_sql_broadcast_hint(spark, small_dir):
    text = final_plan(join_jobs.product_categories_sql(spark, small_dir))
    assert "BroadcastHashJoin" in text


def test_copartitioned_join_adds_no_exchange(tables):
    joined = jn.join_copartitioned(tables["purchases"], tables["products"], "product_id", 8)
    text = plan_text(joined)
    assert text.count("Exchange hashpartitioning(product_id") == 2
    assert "SortMergeJoin" in text


def test_bucketed_join_shuffles_neither_side(spark, small_dir):
    for job in (join_jobs.order_product_bucketed, join_jobs.purchase_countries_bucketed):
        text = final_plan(job(spark, small_dir))
        assert "SortMergeJoin" in text
        assert "Exchange" not in text


def test_salted_join_joins_on_key_and_salt(spark, small_dir):
    text = plan_text(join_jobs.purchase_countries_salted(spark, small_dir))
    assert "_salt" in text and "SortMergeJoin" in text


def test_rating_filter_reaches_scan(spark, small_dir):
    text = plan_text(join_jobs.well_rated_review_categories(spark, small_dir))
    assert "PushedFilters: [IsNotNull(star_rating), GreaterThanOrEqual(star_rating,4)" in text


def test_amount_filter_reaches_scan(tables):
    text = plan_text(rel.filter_compare(tables["purchases"].select("order_id", "amount"), "amount"))
    assert "GreaterThan(amount,50.0)" in text
    assert "ReadSchema: struct<order_id:bigint,amount:double>" in text


def test_take_n_is_top_k(tables):
    assert "TakeOrderedAndProject" in plan_text(rel.take_n(tables["purchases"], "amount", ["order_id"]))


def test_coalesce_has_no_exchange_after_round_robin(spark, small_dir):
    text = plan_text(layout_jobs.word_partitions_after_merge(spark, small_dir))
    coalesce_at = text.index("Coalesce 2")
    below = text[coalesce_at:]
    first_exchange = below.index("Exchange")
    assert "RoundRobinPartitioning(4)" in below[first_exchange : first_exchange + 60]


def test_key_partition_report_reuses_hash_partitioning(tables):
    partitioned = lay.repartition_by_key(tables["purchases"], 16, ["customer_id"])
    text = plan_text(lay.key_partition_report(partitioned, "customer_id"))
    assert text.count("Exchange") == 1


def test_cache_is_used_then_released(spark, tables):
    seen = []

    def consumer(base):
        seen.append(base.storageLevel.useMemory)
        return base.groupBy("channel").count()

    base = tables["purchases"].filter("amount > 50")
    (out,) = lay.materialize_once(base, [consumer], spark)
    assert seen == [True]
    assert out.count() > 0
    assert not base.storageLevel.useMemory


def test_broadcast_check_bounds_bytes(spark):
    wide = spark.createDataFrame([("x" * 10_000,)] * 20, "t string")
    assert jn.fits_broadcast(wide, max_rows=100)
    assert not jn.fits_broadcast(wide, max_rows=100, max_bytes=100_000)
    with pytest.raises(ValueError, match="too large"):
        jn.checked_broadcast(wide, 100, 100_000)
    assert jn.checked_broadcast(wide, 100) is not wide


def test_oversized_side_refused_without_a_job(spark, tables):
    sc = spark.sparkContext
    sc.setJobGroup("broadcast-check", "size check")
    try:
        assert not jn.fits_broadcast(tables["purchases"], max_bytes=100)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("broadcast-check") == []


@pytest.mark.parametrize(
    "job",
    [
        "orders.country_revenue",
        "orders.customers_in_both_years",
        "words.normalized_word_counts",
        "feed.parsed_feed",
        "joins.purchase_countries_salted",
        "layouts.hot_customers",
    ],
)
def test_core_jobs_stay_in_generated_code(spark, small_dir, job):
    import importlib

    module, name = job.split(".")
    df = getattr(importlib.import_module(f"quarry.plans.{module}"), name)(spark, small_dir)
    text = final_plan(df)
    assert "WholeStageCodegen" in df._jdf.queryExecution().executedPlan().treeString() or "*(" in text
    assert "Python" not in text and "MapInPandas" not in text


def test_copartitioned_join_with_mixed_integer_keys(spark):
    left = spark.createDataFrame([(i, i % 7) for i in range(50)], "id long, k int")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(7)], "k long, v string")
    joined = jn.join_copartitioned(left, right, "k", 4)
    assert plan_text(joined).count("Exchange hashpartitioning") == 2
    assert joined.count() == 50


def test_line_jobs_shuffle_only_to_count(spark, small_dir):
    from quarry.plans import feed, words

    assert "Exchange" not in plan_text(feed.feed_without_header(spark, small_dir))
    assert "Exchange" not in plan_text(words.whitespace_tokens(spark, small_dir))
    assert plan_text(words.word_counts(spark, small_dir)).count("Exchange") == 1
