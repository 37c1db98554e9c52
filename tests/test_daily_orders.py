"""Daily order totals from a topic: retries, late and unreadable events, restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quarry.plans import topic
from quarry.session import scratch_dir
from quarry.streaming.topic import TOPIC_SCHEMA, parse_order_events
from tests.oracle import assert_same_rows, duckdb_rows

# Made-up topic values.
PAID = '{"status":"paid","amount":10.5,"event_ts":"2025-03-01T23:59:59Z"}'
VALUES = [
    (0, [PAID, '{"status":"paid","amount":"7","event_ts":"2025-03-01T00:00:00Z"}', ""]),
    (1, [PAID, '{"amount":-2,"event_ts":"2025-03-02T01:00:00+02:00"}', '{"status":"paid","amount":1', ""]),
    (2, [PAID, '{"status":"paid","amount":4.5,"event_ts":"2025-03-02T08:00:00"}', '{"event_ts":"12:30"}', '{"event_ts":"2025-03-02"}']),
]
DAYS = [
    (dt.date(2025, 3, 1), None, 1, -2.0),
    (dt.date(2025, 3, 1), "paid", 2, 10.5),
    (dt.date(2025, 3, 2), "paid", 1, 4.5),
]


def test_each_run_adds_what_is_new(spark):
    folder, out = scratch_dir(spark, "shop"), scratch_dir(spark, "daily")
    for part, values in VALUES:
        rows = [(str(i), v, "t", part, i, dt.datetime(2025, 3, 5), 0) for i, v in enumerate(values)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(f"{folder}/order_topic.parquet")
        got = topic.daily_orders(spark, folder, out=out)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(DAYS, key=str)
    assert sorted(map(tuple, topic.daily_orders(spark, folder, out=out).collect()), key=str) == sorted(DAYS, key=str)
    unreadable = [r.value for r in spark.read.parquet(f"{out}/unreadable").collect()]
    assert sorted(unreadable) == sorted(["", '{"status":"paid","amount":1', '{"event_ts":"12:30"}', '{"event_ts":"2025-03-02"}'])


def test_any_order_of_arrival(spark, odd_dir):
    folder = scratch_dir(spark, "shuffled-shop")
    records = spark.read.parquet(os.path.join(odd_dir, "order_topic.parquet"))
    records.repartition(5, "offset").sortWithinPartitions("value").write.parquet(f"{folder}/order_topic.parquet")
    got = topic.daily_orders(spark, folder, options={"maxFilesPerTrigger": "2"})
    assert assert_same_rows(got, odd_dir, topic.DAILY_ORDERS_SQL) > 100


def test_set_aside_and_counted_events_make_up_the_topic(spark, small_dir):
    out = scratch_dir(spark, "daily")
    counted = topic.daily_orders(spark, small_dir, out=out).groupBy().sum("events").first()[0]
    _, [(distinct,)] = duckdb_rows(small_dir, "SELECT count(DISTINCT value) FROM order_topic")
    assert counted + spark.read.parquet(f"{out}/unreadable").count() == distinct


@pytest.mark.parametrize("text", ["NaN", "Infinity", "-Infinity", "1"])
def test_text_is_no_amount(spark, text):
    records = spark.createDataFrame([(0, 1, f'{{"order_id":3,"amount":"{text}"}}')], "partition int, offset long, value string")
    row = parse_order_events(records).first()
    assert (row.order_id, row.amount) == (3, None)
