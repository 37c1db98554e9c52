"""Reports with rows worked out by hand, and what must hold for any input."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from quarry.operators.hierarchy import ancestors
from quarry.operators.joins import latest_before
from quarry.operators.text import word_weights
from quarry.plans import categories, customers
from quarry.session import scratch_dir
from tests.oracle import duckdb_rows

UTC = dt.timezone.utc


def at(month, day, hour=12):
    return dt.datetime(2025, month, day, hour, tzinfo=UTC)


def shop(spark, purchases, products=(), tree=()):
    """A made-up shop; purchases have an order, a customer, a product, a quantity, an amount and a time."""
    folder = scratch_dir(spark, "shop")
    tables = {
        "purchases": (purchases, "order_id long, customer_id long, product_id long, quantity int, amount double, order_ts timestamp"),
        "products": (products, "product_id long, category_id int, title string"),
        "categories": (tree, "id int, name string, parent_id int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_ancestors_of_odd_trees(spark):
    chain = [(i, i + 1) for i in range(30)] + [(30, None)]
    loop = [(101, 102), (102, 103), (103, 101), (104, 101)]
    lost = [(200, 999), (201, 201), (None, 200), (202, None), (202, None)]
    pairs = {(r.node, r.ancestor) for r in ancestors(spark.createDataFrame(chain + loop + lost, "id int, parent_id int")).collect()}
    ring = {101, 102, 103}
    want = {(i, j) for i in range(31) for j in range(i, 31)} | {(a, b) for a in ring for b in ring}
    assert pairs == want | {(104, x) for x in ring | {104}} | {(200, 200), (201, 201), (202, 202)}
    assert ancestors(spark.createDataFrame([], "id int, parent_id int")).count() == 0


def test_category_rollup(spark):
    tree = [(1, "All", None), (2, "Home", 1), (3, "Beds", 2), (4, "Lost", 77), (5, "Ring", 6), (6, "Gnir", 5)]
    products = [(10, 3, "bed"), (11, 2, "lamp"), (12, 5, "ring"), (13, None, "?"), (14, 999, "?")]
    sold = [(10, 5.0), (10, 5.0), (11, -2.0), (11, None), (12, 1.5), (13, 9.0), (14, 9.0), (88, 9.0)]
    folder = shop(spark, [(i, 1, p, 1, a, at(1, 1)) for i, (p, a) in enumerate(sold)], products, tree)
    got = {r.category_id: (r.parent_id, r.purchases, r.total_amount) for r in categories.category_rollup(spark, folder).collect()}
    assert got == {1: (None, 4, 8.0), 2: (1, 4, 8.0), 3: (2, 2, 10.0), 4: (77, 0, 0.0), 5: (6, 1, 1.5), 6: (5, 1, 1.5)}


def test_best_sellers(spark):
    products = [(1, 7, "a"), (2, 7, "b"), (3, 7, "c"), (4, None, "d")]
    sold = [(1, 1, 5, at(1, 31)), (2, 2, 9, at(1, 31)), (3, 3, 1, at(1, 1)), (4, 1, 3, at(2, 1)), (5, 2, None, at(2, 2)), (6, 3, 3, at(2, 3)), (7, 1, 1, at(4, 1)), (8, 4, 99, at(4, 1))]
    folder = shop(spark, [(i, 1, p, q, 1.0, t) for i, p, q, t in sold + sold[:2]], products, [(7, "Toys", None)])
    got = [(r.month.month, r["rank"], r.product_id, r.units, r.previous_rank) for r in categories.best_sellers(spark, folder, top=2).collect()]
    assert sorted(got) == [(1, 1, 2, 9, None), (1, 2, 1, 5, None), (2, 1, 1, 3, 2), (2, 2, 3, 3, 3), (4, 1, 1, 1, None)]


def test_cohorts(spark):
    bought = [(1, at(1, 31, 23)), (1, at(1, 2)), (1, at(3, 1)), (2, at(1, 5)), (3, at(3, 9)), (None, at(1, 1))]
    folder = shop(spark, [(i, c, 1, 1, 1.0, t) for i, (c, t) in enumerate(bought + bought)])
    got = sorted((r.cohort_month.month, r.months_since, r.customers, r.cohort_size) for r in customers.customer_cohorts(spark, folder).collect())
    assert got == [(1, 0, 2, 2), (1, 2, 1, 2), (3, 0, 1, 1)]


def test_word_weights(spark):
    lines = [("a", "The the, cat"), ("a", "cat's"), ("b", "THE dog\tcat"), ("c", "the"), ("d", " -- "), ("d", None)]
    got = {(r.file, r.word): (r["count"], r.files, r.weight) for r in word_weights(spark.createDataFrame(lines, "file string, line string"), "file").collect()}
    assert got[("a", "the")] == (2, 3, pytest.approx(2 * math.log(5 / 4)))
    assert got[("a", "cat")] == (1, 2, pytest.approx(math.log(5 / 3)))
    assert got[("b", "dog")] == (1, 1, pytest.approx(math.log(5 / 2)))
    assert len(got) == 7
    everywhere = spark.createDataFrame([("a", "x"), ("b", "X!")], "file string, line string")
    assert {r.weight for r in word_weights(everywhere, "file").collect()} == {0.0}


def test_latest_before(spark):
    left = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (None, 10)], "k int, t int")
    events = [(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 11, 3, "c"), (1, 9, 9, "d"), (2, 11, 1, "e"), (4, 1, 1, "f"), (None, 1, 1, "g")]
    right = spark.createDataFrame(events + events[:2], "k int, at int, n int, v string")
    got = {r.k: r.latest and r.latest.v for r in latest_before(left, right, "k", "t", "at", ["n"]).collect()}
    assert got == {1: "b", 2: None, 3: None, None: None}


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_buyers_of_any_span(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {(r.last_day, r.days): r.buyers for r in customers.active_buyers(spark, folder, [1, 3, 30, 400]).collect()}
    _, rows = duckdb_rows(folder, """
        WITH d AS (SELECT DISTINCT CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS day, customer_id FROM purchases WHERE customer_id IS NOT NULL)
        SELECT e.day, n, count(DISTINCT d.customer_id) FROM (SELECT DISTINCT day FROM d) e, (VALUES (1), (3), (30), (400)) s(n), d
        WHERE d.day <= e.day AND d.day > e.day - n GROUP BY ALL""")
    assert set(got) == {(day, n) for day, n, _ in rows}
    assert all(abs(got[day, n] - exact) <= max(1, 0.03 * exact) for day, n, exact in rows)


def test_stored_days_answer_without_purchases(spark, small_dir):
    path = scratch_dir(spark, "days")
    customers.store_daily_buyers(spark.read.parquet(os.path.join(small_dir, "purchases.parquet")), path)
    year = customers.buyers_in_spans(spark.read.parquet(path), [365])
    assert "purchases" not in year._jdf.queryExecution().toString() and year.count() > 300
