"""Small hand-built inputs with hand-worked answers, and the edge cases of each operator."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from quarry.operators import relational as rel
from quarry.operators import text as txt
from quarry.operators.joins import join_copartitioned, join_with_strategy
from quarry.plans.feed import totals_per_customer
from quarry.plans.orders import revenue_by_group
from quarry.session import scratch_dir
from quarry.sources.catalog import read_table, save_bucketed
from quarry.sources.delimited import parse_delimited
from quarry.sources.files import read_csv_inferred, read_csv_strings, read_text, write_text

ORDERS = StructType(
    [
        StructField("order_id", IntegerType(), False),
        StructField("customer_id", IntegerType(), False),
        StructField("amount", DoubleType(), False),
    ]
)
CUSTOMERS = StructType(
    [StructField("customer_id", IntegerType(), False), StructField("country", StringType(), False)]
)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_country_revenue_sample(spark):
    orders = spark.createDataFrame(
        [(1, 101, 50.0), (2, 102, 200.0), (3, 101, 300.0), (4, 103, 20.0),
         (5, 104, 500.0), (6, 102, 150.0), (7, 105, 80.0), (8, 101, 60.0)],
        ORDERS,
    )
    customers = spark.createDataFrame(
        [(101, "US"), (102, "CA"), (103, "US"), (104, "UK"), (105, "IN")], CUSTOMERS
    )
    got = rows(revenue_by_group(orders, customers))
    assert [c for c, _ in got] == ["UK", "US", "CA", "IN"]
    assert [v for _, v in got] == pytest.approx([550.0, 396.0, 385.0, 88.0])


def test_country_revenue_ties_and_null_country(spark):
    orders = spark.createDataFrame([(1, 1, 100.0), (2, 2, 100.0), (3, 3, 100.0)], ORDERS)
    customers = spark.createDataFrame(
        [(1, "b"), (2, None), (3, "a")], "customer_id int, country string"
    )
    assert [c for c, _ in rows(revenue_by_group(orders, customers))] == ["a", "b", None]


def _csv_lines(spark, lines):
    return spark.createDataFrame(
        [("orders.csv", i + 1, line) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, line string",
    )


ORDERS_CSV = ["orderId,customerId,amount", "1,101,50.5", "2,101,20.0", "3,102,75.0", "4,103,10.0", "5,102,5.0"]


def test_customer_totals_routes_agree(spark):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    from quarry.sources.delimited import records_to_table

    # Route 1: text lines parsed by position; ids stay text.
    parsed, rejects = parse_delimited(_csv_lines(spark, ORDERS_CSV))
    assert rejects.count() == 0
    by_lines = rows(totals_per_customer(parsed))
    assert by_lines == [("101", 70.5), ("102", 80.0), ("103", 10.0)]

    # Route 2: the file read as CSV with inferred types; ids are numbers.
    path = scratch_dir(spark, "orders-csv-sample")
    write_text(spark.createDataFrame([(line,) for line in ORDERS_CSV], "value string").coalesce(1), path)
    inferred = read_csv_inferred(spark, path)
    assert dict(inferred.dtypes) == {"orderId": "int", "customerId": "int", "amount": "double"}
    by_csv = rows(totals_per_customer(inferred))
    assert [(str(k), v) for k, v in by_csv] == by_lines

    # Route 3: the inferred table conformed to the order record type, ids as text.
    record = StructType(
        [
            StructField("orderId", StringType()),
            StructField("customerId", StringType()),
            StructField("amount", DoubleType()),
        ]
    )
    assert rows(totals_per_customer(rel.conform_schema(inferred, record))) == by_lines

    # Route 4: parsed records held in a struct column, turned into a table in a chosen order.
    nested = parsed.select(F.struct("amount", "customerId", "orderId").alias("rec"))
    table = records_to_table(nested, ["orderId", "customerId", "amount"], struct="rec")
    assert table.columns == ["orderId", "customerId", "amount"]
    assert rows(totals_per_customer(table)) == by_lines


def test_text_keys_sort_as_text_and_numbers_as_numbers(spark):
    parsed, _ = parse_delimited(_csv_lines(spark, ["1,9,1.0", "2,10,2.0"]), header=None)
    assert [k for k, _ in rows(totals_per_customer(parsed))] == ["10", "9"]
    numeric = parsed.withColumn("customerId", F.col("customerId").cast("int"))
    assert [k for k, _ in rows(totals_per_customer(numeric))] == [9, 10]


def test_word_samples(spark):
    lines = spark.createDataFrame([("hello spark spark java big data big spark",)], "line string")
    expected = {"spark": 3, "big": 2, "data": 1, "hello": 1, "java": 1}
    assert dict(rows(txt.word_count(lines))) == expected
    counts = txt.word_count_normalized(lines)
    assert dict(rows(counts)) == expected
    freq = sorted(rows(txt.words_by_frequency(counts)))
    assert freq == [(1, 3, ["data", "hello", "java"]), (2, 1, ["big"]), (3, 1, ["spark"])]


def test_partition_counts_sample(spark):
    words = spark.createDataFrame([(w,) for w in "hello spark spark java big data big spark".split()], "w string")
    four = words.repartition(4)
    assert four.rdd.getNumPartitions() == 4
    assert four.coalesce(2).rdd.getNumPartitions() == 2
    assert four.coalesce(8).rdd.getNumPartitions() == 4


PRODUCT_ORDERS = [(1, 101, 2), (2, 102, 1), (3, 101, 5), (4, 103, 3), (5, 104, 4)]
PRODUCTS = [(101, 10, 19.99), (102, 20, 5.49), (103, 10, 7.99), (104, 30, 49.99), (105, 40, 99.99)]
ENRICHED = sorted(
    [(101, 1, 2, 10, 19.99), (101, 3, 5, 10, 19.99), (102, 2, 1, 20, 5.49), (103, 4, 3, 10, 7.99), (104, 5, 4, 30, 49.99)]
)


def test_enrichment_same_rows_under_three_layouts(spark):
    orders = spark.createDataFrame(PRODUCT_ORDERS, "order_id int, product_id int, quantity int")
    products = spark.createDataFrame(PRODUCTS, "product_id int, category_id int, price double")
    cols = ["product_id", "order_id", "quantity", "category_id", "price"]
    plain = join_with_strategy(orders, products, "product_id").select(*cols)
    copart = join_copartitioned(orders, products, "product_id", 8).select(*cols)
    save_bucketed(orders, "sample_orders_b", scratch_dir(spark, "sample-orders"), 8, ["product_id"], ["product_id"])
    save_bucketed(products, "sample_products_b", scratch_dir(spark, "sample-products"), 8, ["product_id"], ["product_id"])
    bucketed = read_table(spark, "sample_orders_b").join(
        read_table(spark, "sample_products_b").hint("merge"), "product_id"
    ).select(*cols)
    for df in (plain, copart, bucketed):
        assert sorted(rows(df)) == ENRICHED


def test_employees_csv_without_options(spark):
    path = scratch_dir(spark, "employees-csv")
    text = ["dept,name,salary", "HR,John,60000", "Tech,Alice,90000", "Tech,Bob,85000", "Sales,Eve,70000"]
    write_text(spark.createDataFrame([(t,) for t in text], "value string").coalesce(1), path)
    raw = read_csv_strings(spark, path)
    assert raw.columns == ["_c0", "_c1", "_c2"]
    assert raw.count() == 5
    typed = read_csv_strings(spark, path, header=True).withColumn("salary", F.col("salary").cast("int"))
    stats = {r[0]: r[3] for r in rows(rel.group_stats(typed, "dept", "salary"))}
    assert stats == {"HR": 60000.0, "Sales": 70000.0, "Tech": 87500.0}


def test_region_sales_sample(spark):
    from quarry.operators.relational import money_by_key

    sales = spark.createDataFrame(
        [("US", "a", 1.0), ("US", "a", 2.0), ("US", "b", 4.0), ("CA", "a", 8.0)],
        "region string, category string, amount double",
    )
    got = sorted(rows(money_by_key(sales.filter(F.col("region") == "US"), "category", "amount", "total_sales")))
    assert got == [("a", 3.0), ("b", 4.0)]


# -- edge cases ---------------------------------------------------------------------------------


def _one_line(spark, line):
    return spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")


def _tokens(df, col="token"):
    return [r[col] for r in df.orderBy("pos").collect()]


def test_space_and_whitespace_tokenizers_differ_on_tabs(spark):
    df = _one_line(spark, "a\tb c")
    keys = ["file_name", "line_no"]
    assert _tokens(txt.tokenize_spaces(df, keys)) == ["a\tb", "c"]
    assert _tokens(txt.tokenize_whitespace(df, keys)) == ["a", "b", "c"]


@pytest.mark.parametrize(
    "line, expected", [("", [""]), ("   ", []), (" a b  ", ["", "a", "b"]), ("a", ["a"])]
)
def test_keep_empty_follows_java_split(spark, line, expected):
    df = _one_line(spark, line)
    assert _tokens(txt.tokenize_spaces(df, ["file_name", "line_no"], keep_empty=True)) == expected


def test_default_drops_empty_tokens_and_counts_positions(spark):
    df = _one_line(spark, "  x  y ")
    got = txt.tokenize_spaces(df, ["file_name", "line_no"]).orderBy("pos").collect()
    assert [(r.pos, r.token) for r in got] == [(1, "x"), (2, "y")]


def test_blank_lines_dropped(spark):
    df = spark.createDataFrame(
        [("f", i, line) for i, line in enumerate(["\t", "", "   ", "\r", " x ", "\x01", "é"])],
        "file_name string, line_no bigint, line string",
    )
    assert [r.line for r in txt.drop_blank(df).orderBy("line_no").collect()] == [" x ", "é"]


@pytest.mark.parametrize(
    "token, word", [("Spark,", "spark"), ("it's", "its"), ("Été", "t"), ("--", None), ("KK9", "kk9")]
)
def test_normalize(spark, token, word):
    got = _tokens(txt.normalize_tokens(_one_line(spark, token), ["file_name", "line_no"]), "word")
    assert got == ([] if word is None else [word])


def test_header_dropped_everywhere_but_variants_stay(spark):
    lines = ["orderId,customerId,amount", "1,2,3.0", "orderId,customerId,amount", "orderId,customerId,amount\r", "OrderId,customerId,amount"]
    df = _csv_lines(spark, lines)
    kept = [r.line for r in txt.drop_header(df, "orderId,customerId,amount").orderBy("line_no").collect()]
    assert kept == ["1,2,3.0", "orderId,customerId,amount\r", "OrderId,customerId,amount"]


def test_parse_trims_control_chars_and_ignores_extra_fields(spark):
    # Made-up export lines with padding, control characters and extra fields.
    lines = [" 1 , 101 , 2.5 ,x", "\t7,8,12.3e0\r", "9,,1d", "4,5,12,5"]
    parsed, rejects = parse_delimited(_csv_lines(spark, lines), header=None)
    got = [tuple(r)[2:] for r in parsed.orderBy("line_no").collect()]
    assert got == [("1", "101", 2.5), ("7", "8", 12.3), ("9", "", 1.0), ("4", "5", 12.0)]
    assert rejects.count() == 0


@pytest.mark.parametrize("bad", ["1,101", "1,101,abc", "1,101,N/A", "1,101,", "1,101,  ", "1,101,inf", "1,101,1.2.3"])
def test_malformed_lines(spark, bad):
    # The bad lines are made up for the test: short rows and amounts that are not numbers.
    df = _csv_lines(spark, ["1,2,3.0", bad])
    records, rejects = parse_delimited(df, header=None, mode="permissive")
    assert records.count() == 1
    assert [r.line for r in rejects.collect()] == [bad]
    strict, _ = parse_delimited(df, header=None, mode="failfast")
    with pytest.raises(Exception, match="malformed line"):
        strict.collect()


def test_java_double_forms(spark):
    from quarry.functions.numeric import parse_java_double

    texts = ["12", "-1.5", "+.5", "5.", "1e3", "1E-2", "2.5f", "NaN", "-Infinity", "0x1p3", "1_0", "e5", ".", "1e", "inf", "nan",
             "0 ", " NaN ", "\tInfinity", " inf"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_java_double("t").alias("v")).collect()}
    assert got["12"] == 12.0 and got["-1.5"] == -1.5 and got["+.5"] == 0.5 and got["5."] == 5.0
    assert got["1e3"] == 1000.0 and got["1E-2"] == 0.01 and got["2.5f"] == 2.5 and got["0x1p3"] == 8.0
    assert got["NaN"] != got["NaN"] and got["-Infinity"] == float("-inf")
    assert got["0 "] == 0.0 and got[" NaN "] != got[" NaN "] and got["\tInfinity"] == float("inf")
    for t in ["1_0", "e5", ".", "1e", "inf", "nan", " inf"]:
        assert got[t] is None


def test_joins_drop_null_and_unmatched_and_multiply_duplicates(spark):
    from quarry.operators.joins import join_broadcast_left, join_salted

    fact = spark.createDataFrame([(1, 1), (2, 1), (3, None), (4, 9)], "id int, k int")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    inner = sorted(rows(join_with_strategy(fact, dim, "k").select("id", "v")))
    assert inner == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    left = sorted(rows(join_broadcast_left(fact, dim.withColumnRenamed("k", "dk"), "k", "dk").select("id", "v")), key=str)
    assert sorted(left, key=str) == sorted([(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, None), (4, None)], key=str)
    salted = sorted(rows(join_salted(fact, dim, "k", 4).select("id", "v")))
    assert salted == inner


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], "order_id bigint, customer_id bigint, amount double")
    assert rel.count_by_key(empty, "customer_id").count() == 0
    summary = rel.global_aggregate(empty, "amount").collect()
    assert [tuple(r) for r in summary] == [(0, 0, None)]
    assert rel.take_n(empty, "amount", ["order_id"]).columns == empty.columns
    assert rel.take_n(empty, "amount", ["order_id"]).count() == 0


def test_read_text_strips_final_cr_only_by_default(spark):
    path = scratch_dir(spark, "cr-text")
    write_text(spark.createDataFrame([("abc\r",), ("x",), ("",)], "value string").coalesce(1), path)
    assert sorted(r.value for r in read_text(spark, path).collect()) == ["", "abc", "x"]
    assert sorted(r.value for r in read_text(spark, path, line_sep="\n").collect()) == ["", "abc\r", "x"]


def test_missing_record_column_fails(spark):
    from quarry.plans.orders import ORDER_RECORD

    df = spark.createDataFrame([(1, 2.0)], "order_id bigint, amount double")
    with pytest.raises(ValueError):
        rel.conform_schema(df, ORDER_RECORD)
    ok = spark.createDataFrame([(5, -3, 1.0, "x")], "order_id bigint, customer_id bigint, amount double, other string")
    assert rows(rel.conform_schema(ok, ORDER_RECORD)) == [("5", "-3", 1.0)]


def test_bands_and_dates(spark):
    df = spark.createDataFrame([(1, -5.0), (2, 50.0), (3, 199.99), (4, 200.0), (5, None)], "order_id int, amount double")
    bands = dict(rows(rel.band_column(df, "band", "amount").select("order_id", "band")))
    assert bands == {1: "low", 2: "mid", 3: "mid", 4: "high", 5: None}


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt

    from quarry.functions.dates import utc_date

    ts = dt.datetime(2025, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2025, 12, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sum_keeps_small_and_special_amounts(spark):
    from quarry.functions.numeric import amount_sum

    total = lambda values: spark.createDataFrame([(v,) for v in values], "v double").agg(amount_sum("v")).first()[0]
    assert abs(total([4e-11] * 10) - 4e-10) < 1e-24
    assert total([1.0, float("inf")]) == float("inf")
    assert total([None]) is None


def test_row_forms_of_lists(spark, tmp_path):
    from quarry.plans import feed, orders, words

    rows = [(2, 9), (None, 1), (2, 3), (2, 3), (1, 5)]
    spark.createDataFrame(rows, "customer_id long, order_id long").write.parquet(f"{tmp_path}/purchases.parquet")
    found = [tuple(r) for r in orders.order_ids_by_customer(spark, str(tmp_path)).collect()]
    assert found == [(1, 5), (2, 3), (2, 3), (2, 9), (None, 1)]
    lines = [("b", 1, "x,y"), ("a", 2, "B b!"), ("a", 1, "h"), ("b", 2, "h"), ("b", 3, "H c")]
    for table in ("word_lines", "feed_lines"):
        spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/{table}.parquet")
    found = [tuple(r) for r in words.words_with_frequency(spark, str(tmp_path)).collect()]
    assert found == [(1, "c"), (1, "xy"), (2, "b"), (3, "h")]
    found = {(r.file_name, r.line_no) for r in feed.feed_without_first_line(spark, str(tmp_path)).collect()}
    assert found == {("b", 1), ("a", 2), ("b", 3)}


def test_streams_read_a_table_of_several_files(spark, small_dir, tmp_path):
    from quarry.plans import topic

    spark.read.parquet(f"{small_dir}/order_topic.parquet").repartition(4).write.parquet(f"{tmp_path}/order_topic.parquet")
    for job in (topic.order_events_from_stream, topic.order_events_appended, topic.customer_running_totals):
        one, many = (sorted(job(spark, d).drop("total_amount").collect(), key=str) for d in (small_dir, str(tmp_path)))
        assert one == many and one


def test_first_line_copies_dropped(spark):
    # Made-up export lines in two files; the first file's first line is the header.
    df = spark.createDataFrame(
        [("b.csv", 1, "orderId,customerId,amount"), ("a.csv", 2, "1,2,3.0"), ("a.csv", 1, "orderId,customerId,amount"),
         ("b.csv", 2, "4,5,6.0"), ("a.csv", 3, "orderId,customerId,amount ")],
        "file_name string, line_no bigint, line string",
    )
    kept = sorted(r.line for r in txt.drop_first_line_copies(df).collect())
    assert kept == ["1,2,3.0", "4,5,6.0", "orderId,customerId,amount "]


def test_topic_value_parsing_rules(spark):
    import datetime as dt

    from quarry.streaming.topic import parse_order_events

    # Made-up topic values: good, wrongly typed, truncated and empty.
    values = [
        '{"order_id":1,"customer_id":2,"product_id":3,"quantity":4,"amount":5.5,"currency":"USD","status":"paid","event_ts":"2025-01-01T04:06:41Z"}',
        '{"order_id":"1","quantity":"three","amount":"12.5","status":5,"currency":true,"event_ts":1700000000}',
        '{"order_id":7,"quantity":2.0,"amount":3,"status":{"a":1},"currency":"U\\"S\\u00e9"}',
        '{"order_id":8,"amount":12',
        "",
    ]
    records = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value string")
    got = {r.offset: r for r in parse_order_events(records).collect()}
    assert len(got) == 5
    good = got[0]
    assert (good.order_id, good.customer_id, good.product_id, good.quantity, good.amount) == (1, 2, 3, 4, 5.5)
    assert (good.currency, good.status) == ("USD", "paid")
    assert good.event_ts.astimezone(dt.timezone.utc) == dt.datetime(2025, 1, 1, 4, 6, 41, tzinfo=dt.timezone.utc)
    typed = got[1]
    assert all(getattr(typed, c) is None for c in ["order_id", "quantity", "amount", "status", "currency", "event_ts"])
    mixed = got[2]
    assert (mixed.order_id, mixed.quantity, mixed.amount, mixed.status, mixed.currency) == (7, None, 3.0, None, 'U"Sé')
    for broken in (got[3], got[4]):
        assert all(v is None for k, v in broken.asDict().items() if k not in ("partition", "offset"))
