"""Properties: a layout keeps the rows, a salted join equals the plain join, a stream equals its
batch, user functions equal the built-in expressions they stand in for."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import normalize_word
from quarry.operators import joins as jn
from quarry.operators import layout as lay
from quarry.operators import relational as rel
from quarry.operators import text as txt
from quarry.operators import udfs
from quarry.plans import topic as topic_jobs
from quarry.sources.files import read_dataset
from quarry.streaming import topic as tp


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def purchases(spark, odd_dir):
    return read_dataset(spark, odd_dir, "purchases")


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 7 holds a third of the fact rows, with nulls and exact copies.
    facts = [(i, 7 if i % 3 == 0 else (None if i % 11 == 0 else i % 13), float(i)) for i in range(600)]
    facts += facts[:20]
    dims = [(k, f"c{k}") for k in range(0, 12)] + [(7, "again")]
    return (
        spark.createDataFrame(facts, "id long, k long, v double"),
        spark.createDataFrame(dims, "k long, name string"),
    )


@pytest.mark.parametrize("salts", [1, 2, 7, 16])
def test_salted_join_equals_plain_join(skewed, salts):
    facts, dims = skewed
    plain = jn.join_with_strategy(facts, dims, "k")
    assert bag(jn.join_salted(facts, dims, "k", salts).select(plain.columns)) == bag(plain)
    left = facts.join(dims, "k", "left")
    assert bag(jn.join_salted(facts, dims, "k", salts, how="left").select(left.columns)) == bag(left)


@pytest.mark.parametrize("salts", [1, 5])
def test_hot_key_salting_equals_plain_join(spark, skewed, salts):
    facts, dims = skewed
    hot = spark.createDataFrame([(7,), (3,)], "k long")
    plain = jn.join_with_strategy(facts, dims, "k")
    got = jn.join_salted(facts, dims, "k", salts, hot_keys=hot).select(plain.columns)
    assert bag(got) == bag(plain)
    left = facts.join(dims, "k", "left")
    got_left = jn.join_salted(facts, dims, "k", salts, how="left", hot_keys=hot).select(left.columns)
    assert bag(got_left) == bag(left)


def test_salt_is_deterministic(skewed):
    facts, _ = skewed
    first = bag(jn.salt_column(facts, 8))
    again = bag(jn.salt_column(facts.repartition(5), 8))
    assert first == again


def test_salted_join_spreads_a_hot_key(skewed):
    facts, dims = skewed
    salted = jn.salt_column(facts, 8).filter(F.col("k") == 7)
    assert salted.select("_salt").distinct().count() == 8


@pytest.mark.parametrize(
    "layout",
    [
        lambda df: lay.repartition_even(df, 5),
        lambda df: lay.repartition_by_key(df, 6, ["customer_id"]),
        lambda df: lay.coalesce_partitions(lay.repartition_even(df, 4), 2),
        lambda df: lay.repartition_by_range(df, 8, "amount"),
    ],
)
def test_layouts_keep_rows(purchases, layout):
    assert bag(layout(purchases)) == bag(purchases)


def test_range_partitions_do_not_overlap(purchases):
    report = lay.range_partition_report(lay.repartition_by_range(purchases, 8, "amount"), "amount")
    ranges = sorted((r.partition_id, r.min_amount, r.max_amount) for r in report.collect())
    for (_, _, hi), (_, lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo
    nulls = lay.repartition_by_range(purchases, 8, "amount").withColumn("p", F.spark_partition_id())
    assert {r.p for r in nulls.filter(F.col("amount").isNull()).select("p").collect()} == {0}


def test_each_key_in_one_partition(purchases):
    report = lay.key_partition_report(lay.repartition_by_key(purchases, 16, ["customer_id"]), "customer_id")
    assert {r.partitions for r in report.collect()} == {1}
    assert report.agg(F.sum("rows")).first()[0] == purchases.count()


def test_reports_list_empty_partitions(spark):
    two = spark.createDataFrame([("a",), ("b",)], "w string")
    for _ in range(5):
        merged = lay.coalesce_partitions(lay.repartition_even(two, 4), 2)
        report = sorted(tuple(r) for r in lay.partition_profile(merged, 2).collect())
        assert [pid for pid, _ in report] == [0, 1]
        assert sum(n for _, n in report) == 2


def test_even_spread_is_balanced(purchases):
    report = lay.partition_profile(lay.repartition_even(purchases, 16), 16).collect()
    sizes = [r.rows for r in report]
    assert len(sizes) == 16 and sum(sizes) == purchases.count()
    assert max(sizes) <= 1.1 * (sum(sizes) / 16)


def test_stream_equals_batch(spark, odd_dir):
    streamed = topic_jobs.customer_running_totals(spark, odd_dir)
    batch = tp.running_totals(tp.parse_order_events(read_dataset(spark, odd_dir, "order_topic")))
    assert bag(streamed) == bag(batch.select(streamed.columns))


def test_restart_adds_no_rows(spark, odd_dir):
    appended = topic_jobs.order_events_appended(spark, odd_dir)
    streamed = topic_jobs.order_events_from_stream(spark, odd_dir)
    assert bag(appended) == bag(streamed)
    assert appended.count() == read_dataset(spark, odd_dir, "order_topic").count()


def test_counters_match_rows(spark, odd_dir):
    kept = topic_jobs.priced_events_with_counters(spark, odd_dir)
    records = read_dataset(spark, odd_dir, "order_topic")
    seen_df, seen = udfs.observe_counts(records, "rows_seen")
    seen_df.write.format("noop").mode("overwrite").save()
    assert seen.get["rows_seen"] == records.count()
    assert kept.count() == tp.parse_order_events(records).filter("amount IS NOT NULL").count()


def test_udfs_equal_builtins(spark, odd_dir, purchases):
    products = read_dataset(spark, odd_dir, "products")
    by_udf = products.select("product_id", udfs.title_key("title").alias("k"))
    by_expr = products.select("product_id", normalize_word(F.regexp_replace("title", r"\s", "")).alias("k"))
    assert bag(by_udf) == bag(by_expr)

    udfs.register_title_key(spark, "title_key_test")
    products.createOrReplaceTempView("products_for_udf_test")
    by_sql = spark.sql("SELECT product_id, title_key_test(title) AS k FROM products_for_udf_test")
    assert bag(by_sql) == bag(by_udf)

    p = purchases.select("order_id", "amount")
    assert bag(p.withColumn("t", udfs.taxed_amount("amount"))) == bag(rel.derive_column(p, "t", "amount", 1.1))
    assert bag(udfs.filter_partitions(p, "amount", 50.0)) == bag(rel.filter_compare(p, "amount", 50.0))

    words = udfs.flat_map_words(products, "product_id", "title")
    tokens = txt.tokenize_whitespace(products, ["product_id"], "title", "token")
    assert bag(words) == bag(tokens)

    staff = read_dataset(spark, odd_dir, "staff_roster")
    reduced = udfs.group_reduce_stats(staff, "dept", "salary", rows_name="staff", count_name="salaries")
    builtin = rel.group_stats(staff, "dept", "salary", rows_name="staff", count_name="salaries")
    assert bag(reduced) == bag(builtin)


def test_lookup_equals_left_join(spark, odd_dir):
    products = read_dataset(spark, odd_dir, "products").select("product_id", "category_id")
    categories = read_dataset(spark, odd_dir, "categories")
    by_map = udfs.broadcast_lookup(products, categories, "category_id", "id", "name", "category_name")
    names = categories.selectExpr("id AS category_id", "name AS category_name")
    by_join = products.join(names, "category_id", "left")
    assert bag(by_map) == bag(by_join.select(by_map.columns))
    with pytest.raises(ValueError, match="more than 1 rows"):
        udfs.broadcast_lookup(products, categories, "category_id", "id", "name", "category_name", max_rows=1)
    assert by_map.filter("category_name IS NULL").count() > 0


def test_intersect_equals_spark_intersect(purchases):
    a = purchases.filter("quantity > 2").select("customer_id")
    b = purchases.filter("channel = 'web'").select("customer_id")
    assert bag(rel.intersect_rows(a, b)) == bag(a.intersect(b))


def test_word_count_head_words(spark, odd_dir):
    lines = read_dataset(spark, odd_dir, "word_lines")
    counts = txt.word_count_normalized(lines)
    total = txt.normalized_words(lines).count()
    assert counts.agg(F.sum("count")).first()[0] == total
    freq = txt.words_by_frequency(counts)
    assert freq.agg(F.sum("n_words")).first()[0] == counts.count()


def test_hot_keys_have_their_share(spark, purchases):
    from quarry.plans.joins import hot_keys

    hot = {r[0] for r in hot_keys(purchases, "customer_id", 0.05).collect()}
    total = purchases.count()
    counts = purchases.filter("customer_id IS NOT NULL").groupBy("customer_id").count()
    expected = {r[0] for r in counts.filter(F.col("count") >= total * 0.05).collect()}
    assert hot == expected and len(hot) <= 20


def test_append_sink_takes_new_input_once(spark, odd_dir):
    from quarry.session import scratch_dir

    records = read_dataset(spark, odd_dir, "order_topic")
    first, second = records.randomSplit([0.5, 0.5], seed=3)
    inbox = scratch_dir(spark, "topic-inbox")
    out, checkpoint = scratch_dir(spark, "topic-out"), scratch_dir(spark, "topic-checkpoint")

    def run():
        stream = tp.read_topic_stream(spark, "parquet", inbox)
        tp.append_to_parquet(tp.parse_order_events(stream), out, checkpoint)

    first.write.parquet(inbox)
    run()
    assert spark.read.parquet(out).count() == first.count()
    run()
    assert spark.read.parquet(out).count() == first.count()
    second.write.mode("append").parquet(inbox)
    run()
    expected = tp.parse_order_events(records)
    assert bag(spark.read.parquet(out).select(expected.columns)) == bag(expected)


def test_streaming_totals_leave_session_settings_alone(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    topic_jobs.customer_running_totals(spark, odd_dir, state_partitions=3).count()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_lookup_map_refuses_repeated_keys(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b")], "id int, name string")
    with pytest.raises(ValueError):
        udfs.lookup_map(dim, "id", "name")


def test_stream_state_width_is_recorded_in_the_checkpoint(spark, odd_dir):
    import json
    import os

    from quarry.session import scratch_dir

    events = tp.parse_order_events(tp.read_topic_stream(spark, "parquet", odd_dir, {"pathGlobFilter": "order_topic.parquet"}))
    out, checkpoint = scratch_dir(spark, "width-out"), scratch_dir(spark, "width-checkpoint")
    tp.complete_to_parquet(tp.running_totals(events), out, checkpoint, state_partitions=3)
    local = checkpoint.replace("file:", "")
    with open(os.path.join(local, "offsets", "0")) as fh:
        meta = json.loads(fh.read().splitlines()[1])
    assert meta["conf"]["spark.sql.shuffle.partitions"] == "3"
    assert tp.read_latest_epoch(spark, out).count() == tp.running_totals(
        tp.parse_order_events(read_dataset(spark, odd_dir, "order_topic"))
    ).count()
