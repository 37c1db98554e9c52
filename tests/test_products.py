"""Product reports and the order table kept from changes, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quarry.operators.ranking import link_rank
from quarry.operators.sequence import with_next
from quarry.plans.products import bought_together, product_rank, product_ratings
from quarry.plans.topic import current_orders
from quarry.session import scratch_dir
from tests.oracle import assert_same_rows, duckdb_rows

NOON = dt.datetime(2025, 4, 1, 12, tzinfo=dt.timezone.utc)


def solved(n, links):
    """Scores by solving the equations."""
    m = np.zeros((n, n))
    for a, b, w in links:
        m[b, a] += w
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.where(out > 0, out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))


def test_link_rank_solves_the_equations(spark):
    links = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 5), (3, 2, 1), (5, 4, 1)]
    nodes = spark.range(7).select("id")
    got = {r.id: r.score for r in link_rank(nodes, spark.createDataFrame(links, "a long, b long, weight long")).collect()}
    assert [got[i] for i in range(7)] == pytest.approx(solved(7, links), rel=1e-7)
    assert link_rank(nodes.limit(0), spark.createDataFrame([], "a long, b long, weight long")).count() == 0


def test_link_rank_broadcasts_no_nodes(spark, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def written(self, path, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", written)
    link_rank(spark.range(3).select("id"), spark.createDataFrame([(0, 1, 1), (1, 0, 1)], "a long, b long, weight long"), tolerance=0.5)
    assert len(plans) > 2 and not any("Broadcast" in p for p in plans)


def test_next_event(spark):
    hours = [(1, 0, "a"), (1, 1, "b"), (1, 1, "c"), (1, 30, "d"), (1, 99, None), (1, 200, "f"), (2, 5, "g")]
    df = spark.createDataFrame([(k, i, h, v) for i, (k, h, v) in enumerate(hours)], "k int, i int, h int, v string")
    rows = with_next(df, "k", F.expr("h div 24"), ["h", "i"], "v").orderBy("i").collect()
    assert [r.next for r in rows] == ["b", "c", "d", None, "f", None, None]


def test_shop_rank(spark, odd_dir):
    got = {r.product_id: r.score for r in product_rank(spark, odd_dir).collect()}
    _, rows = duckdb_rows(odd_dir, "SELECT DISTINCT order_id, customer_id, product_id, order_ts FROM purchases")
    place = {p: i for i, p in enumerate(sorted({r[2] for r in rows}))}
    orders = sorted((r[1], r[3], r[0], place[r[2]]) for r in rows if r[1] is not None)
    links = [(x[3], y[3], 1) for x, y in itertools.pairwise(orders) if x[0] == y[0] and x[3] != y[3]]
    assert got.keys() == place.keys() and sum(got.values()) == pytest.approx(1)
    assert [got[p] for p in place] == pytest.approx(solved(len(place), links), rel=1e-6)


def test_ratings(spark):
    folder = scratch_dir(spark, "shop")
    posts = [  # made-up reviews: product, customer, stars, text, seconds after noon
        (1, 7, 5, "fine", 0), (1, 7, 5, "fine", 60), (1, 7, 5, "fine", 170), (1, 8, 1, "", 0), (1, 8, None, "", 0),
        (1, 9, 2, "fine", 500), (2, 7, 4, "fine", 0), (2, 7, 3, "fine", 0),
    ]
    rows = [(i, p, c, s, t, NOON + dt.timedelta(seconds=x)) for i, (p, c, s, t, x) in enumerate(posts)]
    schema = "review_id long, product_id long, customer_id long, star_rating int, body string, posted_ts timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/review_posts.parquet")
    bought = [(1, 8, NOON), (1, 9, NOON + dt.timedelta(hours=1)), (2, 7, NOON - dt.timedelta(days=9)), (2, 7, NOON)]
    spark.createDataFrame(bought, "product_id long, customer_id long, order_ts timestamp").write.parquet(f"{folder}/purchases.parquet")
    got = sorted(map(tuple, product_ratings(spark, folder).collect()))
    assert got == [(1, 4, pytest.approx(8 / 3), 2, 1.0), (2, 1, 4.0, 1, 4.0)]


def test_changes_in_parts_and_any_order(spark, odd_dir):
    from quarry.plans.topic import CURRENT_ORDERS_SQL

    folder, out = scratch_dir(spark, "shop"), scratch_dir(spark, "current")
    spark.read.parquet(os.path.join(odd_dir, "purchases.parquet")).write.parquet(f"{folder}/purchases.parquet")
    changes = spark.read.parquet(os.path.join(odd_dir, "order_changes.parquet"))
    for part in changes.randomSplit([0.6, 0.3, 0.1], seed=5)[::-1]:
        part.repartition(3).write.mode("append").parquet(f"{folder}/order_changes.parquet")
        got = current_orders(spark, folder, {"maxFilesPerTrigger": "2"}, out)
    assert assert_same_rows(got, odd_dir, CURRENT_ORDERS_SQL) > 100


@pytest.mark.parametrize("least", [1, 3])
def test_bought_together_equals_a_count_of_all_pairs(spark, least):
    rng = np.random.default_rng(6)
    rows = [(int(c), int(d), int(p)) for c, d, p in zip(rng.integers(0, 12, 400), rng.integers(0, 3, 400), rng.integers(0, 15, 400))]
    rows += [(c, d, p) for c in (50, 51, 52) for d in (0, 1) for p in range(c - 50, 25)]  # these buy nearly everything
    rows += rows[:40] + [(None, 0, p) for p in range(15)] + [(60, 1, 3)]
    orders = [(c, NOON + dt.timedelta(days=d), p) for c, d, p in rows]
    got = bought_together(spark.createDataFrame(orders, "customer_id long, order_ts timestamp, product_id long"), least).collect()

    baskets = {}
    for c, d, p in rows:
        if c is not None:
            baskets.setdefault((c, d), set()).add(p)
    true = {}
    for key, basket in baskets.items():
        for pair in itertools.permutations(basket, 2):
            true.setdefault(pair, []).append(key)
    true = {pair: keys for pair, keys in true.items() if len({c for c, _ in keys}) >= least}
    held = lambda p: sum(p in basket for basket in baskets.values())
    assert len(got) == len(true)
    for r in got:
        keys = true[r.product_id, r.other_product_id]
        assert (r.customers, r.baskets) == (len({c for c, _ in keys}), len(keys))
        assert r.confidence == pytest.approx(len(keys) / held(r.product_id))
        assert r.lift == pytest.approx(r.confidence / (held(r.other_product_id) / len(baskets)))
