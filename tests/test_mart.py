"""The order table: every order in exactly one of two tables, and repeated runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quarry.plans import mart
from quarry.session import scratch_dir, unique_name
from tests.oracle import duckdb_rows

UTC = dt.timezone.utc


def write_shop(spark, folder, orders):
    """A made-up shop of two customers and two products."""
    tables = {
        "shoppers": ([(1, " us"), (2, None)], "customer_id long, country string"),
        "products": ([(10, 5), (11, 999)], "product_id long, category_id int"),
        "categories": ([(5, "Books", None)], "id int, name string, parent_id int"),
        "purchases": (orders, "order_id long, customer_id long, product_id long, quantity int, amount double, status string, order_ts timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_orders_by_hand_and_a_second_run(spark):
    names = unique_name("mart"), unique_name("aside")
    folder = scratch_dir(spark, "shop")
    late = dt.datetime(2025, 5, 1, 23, 30, tzinfo=UTC)
    orders = [
        (1, 1, 10, 2, 9.5, "PLACED", late), (1, 1, 10, 2, 9.5, "PLACED", late),
        (2, 2, 11, 0, None, None, late + dt.timedelta(hours=1)),
        (3, None, 10, 1, 1.0, "PLACED", late), (4, 7, 10, 1, 1.0, "PLACED", late), (5, 1, 77, 1, -1.0, "PLACED", late),
    ]
    write_shop(spark, folder, orders)
    want = [
        (1, dt.date(2025, 5, 1), 1, "US", 10, "Books", 2, 9.5, "PLACED"),
        (2, dt.date(2025, 5, 2), 2, None, 11, None, 0, None, None),
    ]
    for _ in range(2):
        got = mart.order_mart(spark, folder, *names)
        assert sorted(map(tuple, got.collect())) == want
        assert sorted(r.order_id for r in spark.table(names[1]).collect()) == [3, 4, 5]
    write_shop(spark, folder, orders[:1])
    assert [r.order_id for r in mart.order_mart(spark, folder, *names).collect()] == [1]
    assert spark.table(names[1]).count() == 0


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_every_order_is_in_one_table(spark, request, scale):
    folder = request.getfixturevalue(scale)
    names = unique_name("mart"), unique_name("aside")
    kept = [r.order_id for r in mart.order_mart(spark, folder, *names).collect()]
    aside = [r.order_id for r in spark.table(names[1]).collect()]
    _, rows = duckdb_rows(folder, "SELECT DISTINCT order_id FROM purchases ORDER BY 1")
    assert sorted(kept + aside) == [i for i, in rows] and aside


def test_a_day_is_read_alone(spark, small_dir):
    names = unique_name("mart"), unique_name("aside")
    day = mart.order_mart(spark, small_dir, *names).where("order_date = DATE'2025-06-01'")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan
