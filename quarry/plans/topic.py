"""Jobs over streams of orders: parsing, an exactly-once append sink, running totals per customer,
daily totals by event time, side counters on a batch read, and an order table kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.udfs import observe_counts
from quarry.session import scratch_dir
from quarry.sources.files import read_dataset
from quarry.streaming import topic as tp
from quarry.streaming.changes import apply_changes, record_changes

TOPIC_TABLE = "order_topic"
EVENT_COLUMNS = [
    "partition", "offset", "order_id", "customer_id", "product_id", "quantity", "amount",
    "currency", "status", "event_ts",
]


def _topic_stream(spark: SparkSession, data_dir: str, fmt: str, options: dict[str, str] | None) -> DataFrame:
    if fmt == "kafka":
        return tp.read_topic_stream(spark, "kafka", None, options)
    # a stream takes a single file only as a pattern; this one matches the exact name
    return tp.read_topic_stream(spark, fmt, f"{data_dir.rstrip('/')}/[{TOPIC_TABLE[0]}]{TOPIC_TABLE[1:]}.{fmt}", options)


def order_events_from_stream(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Every topic record read as a stream, with its JSON value parsed under the declared
    schema; the final result of the stream once all present input is processed."""
    events = tp.parse_order_events(_topic_stream(spark, data_dir, fmt, options))
    out = scratch_dir(spark, "order-events")
    tp.append_to_parquet(events, out, scratch_dir(spark, "order-events-checkpoint"))
    return spark.read.parquet(out).select(*EVENT_COLUMNS)


def order_events_appended(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Parsed topic records appended once to a Parquet folder by a stream that is stopped and
    started again on the same checkpoint; the restart finds nothing new and adds no rows."""
    out = scratch_dir(spark, "order-events-appended")
    checkpoint = scratch_dir(spark, "order-events-appended-checkpoint")
    for _ in range(2):
        events = tp.parse_order_events(_topic_stream(spark, data_dir, fmt, options))
        tp.append_to_parquet(events, out, checkpoint)
    return spark.read.parquet(out).select(*EVENT_COLUMNS)


def _cores(spark: SparkSession) -> int | None:
    """Parallel tasks of the application, where the session tells."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


_FIELD = "json_extract(j, '$.{0}')"
_TYPE = "json_type(j, '$.{0}')"


def _json_field(name: str, sql_type: str, accepted: tuple[str, ...]) -> str:
    kinds = ", ".join(f"'{k}'" for k in accepted)
    return f"CASE WHEN {_TYPE.format(name)} IN ({kinds}) THEN TRY_CAST({_FIELD.format(name)} AS {sql_type}) END AS {name}"


def _json_text(name: str) -> str:
    return f"CASE WHEN {_TYPE.format(name)} = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END AS {name}"


_EVENT_FIELDS_SQL = f"""
       {_json_field("order_id", "BIGINT", ("BIGINT", "UBIGINT"))},
       {_json_field("customer_id", "BIGINT", ("BIGINT", "UBIGINT"))},
       {_json_field("product_id", "BIGINT", ("BIGINT", "UBIGINT"))},
       {_json_field("quantity", "INTEGER", ("BIGINT", "UBIGINT"))},
       {_json_field("amount", "DOUBLE", ("BIGINT", "UBIGINT", "DOUBLE"))},
       {_json_text("currency")},
       {_json_text("status")},
       CASE WHEN {_TYPE.format("event_ts")} = 'VARCHAR'
            THEN TRY_CAST(json_extract_string(j, '$.event_ts') AS TIMESTAMPTZ) END AS event_ts
"""

ORDER_EVENTS_FROM_STREAM_SQL = f"""
SELECT partition, "offset", {_EVENT_FIELDS_SQL}
FROM (SELECT partition, "offset",
             CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
      FROM order_topic)
"""

ORDER_EVENTS_APPENDED_SQL = ORDER_EVENTS_FROM_STREAM_SQL


def customer_running_totals(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Records and exact amount total per parsed customer id over the topic stream, in
    complete mode: every trigger rewrites the full totals. Equals the batch aggregate.

    The state is split over ``state_partitions`` parts, by default one per core of the
    application, which keeps per-trigger state commits proportional to the cluster.
    """
    events = tp.parse_order_events(_topic_stream(spark, data_dir, fmt, options))
    totals = tp.running_totals(events, "customer_id", "amount")
    out = scratch_dir(spark, "customer-running-totals")
    tp.complete_to_parquet(
        totals, out, scratch_dir(spark, "customer-running-totals-checkpoint"),
        state_partitions=state_partitions or _cores(spark),
    )
    return tp.read_latest_epoch(spark, out).select("customer_id", "records", "total_amount")


CUSTOMER_RUNNING_TOTALS_SQL = f"""
SELECT customer_id, COUNT(*) AS records,
       CAST(CAST(SUM(CAST(amount AS DECIMAL(28,10))) AS VARCHAR) AS DOUBLE) AS total_amount
FROM ({ORDER_EVENTS_FROM_STREAM_SQL})
GROUP BY customer_id
"""


def daily_orders(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    out: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Events and amount per UTC day and status over the order topic stream, by event time.

    Copies of an event that its producer sent again count once, and a late event counts on its own
    day. Events without a readable time are set aside in ``<out>/unreadable``. With ``out`` given, a
    further call goes on from the state saved there and adds only what the topic got since.
    """
    out = (out or scratch_dir(spark, "daily-orders")).rstrip("/")
    records = _topic_stream(spark, data_dir, fmt, options)
    tp.add_up_daily_totals(records, out, f"{out}/checkpoint", state_partitions=state_partitions or _cores(spark))
    return tp.read_daily_totals(spark, out)


DAILY_ORDERS_SQL = f"""
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, status, COUNT(*) AS events,
       CAST(CAST(SUM(CAST(amount AS DECIMAL(28,10))) AS VARCHAR) AS DOUBLE) AS total_amount
FROM (SELECT {_EVENT_FIELDS_SQL}
      FROM (SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
            FROM (SELECT DISTINCT value FROM order_topic)))
WHERE event_ts IS NOT NULL
GROUP BY ALL
"""


def priced_events_with_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records whose parsed amount is usable, with rows seen and rows kept counted as
    observed metrics of the same run.

    The kept rows are written to a scratch folder; the single write is the action that fills
    both counters, which are then stored beside it in ``<folder>-metrics`` as one JSON row.
    """
    records = read_dataset(spark, data_dir, TOPIC_TABLE)
    seen_df, seen = observe_counts(records, "rows_seen")
    parsed = tp.parse_order_events(seen_df)
    kept = parsed.filter(F.col("amount").isNotNull()).select("partition", "offset", "order_id", "amount")
    kept_df, kept_obs = observe_counts(kept, "rows_kept")
    out = scratch_dir(spark, "priced-events")
    kept_df.write.mode("overwrite").parquet(out)
    metrics = {**seen.get, **kept_obs.get}
    spark.createDataFrame([metrics], "rows_seen bigint, rows_kept bigint").write.mode("overwrite").json(
        f"{out}-metrics"
    )
    return spark.read.parquet(out)


PRICED_EVENTS_WITH_COUNTERS_SQL = f"""
SELECT partition, "offset", order_id, amount FROM ({ORDER_EVENTS_FROM_STREAM_SQL})
WHERE amount IS NOT NULL
"""


CHANGED = ["status", "amount"]


def current_orders(
    spark: SparkSession, data_dir: str, options: dict[str, str] | None = None, out: str | None = None
) -> DataFrame:
    """The orders with their newest status and amount, from the stream of order changes; deleted ones
    are gone.

    With ``out`` given, a further call goes on from the state saved there and reads only new changes.
    """
    out = out or scratch_dir(spark, "current-orders")
    schema = "change_id bigint, order_id bigint, status string, amount double, deleted boolean, changed_ts timestamp"
    changes = spark.readStream.schema(schema).options(**(options or {})).parquet(f"{data_dir.rstrip('/')}/[o]rder_changes.parquet")
    record_changes(changes, out, "order_id", CHANGED, "changed_ts", "change_id", "deleted")
    orders = read_dataset(spark, data_dir, "purchases").select("order_id", "customer_id", "product_id", *CHANGED)
    orders = orders.dropDuplicates(["order_id"])
    return apply_changes(orders, out, "order_id", CHANGED, "changed_ts", "deleted").withColumnRenamed("changed_ts", "last_change_ts")


CURRENT_ORDERS_SQL = """
WITH changes AS (
  SELECT order_id, max(changed_ts) AS last_change_ts, bool_or(deleted) AS gone,
         max_by(status, (changed_ts, change_id)) FILTER (status IS NOT NULL) AS new_status,
         max_by(amount, (changed_ts, change_id)) FILTER (amount IS NOT NULL) AS new_amount
  FROM order_changes GROUP BY order_id)
SELECT order_id, customer_id, product_id, coalesce(new_status, status) AS status, coalesce(new_amount, amount) AS amount,
       last_change_ts
FROM (SELECT DISTINCT order_id, customer_id, product_id, status, amount FROM purchases) LEFT JOIN changes USING (order_id)
WHERE gone IS NOT TRUE
"""
