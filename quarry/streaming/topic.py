"""Order events from a message topic.

A topic is read with ``readStream``. In production the format is ``kafka``; any file format
holding the same columns (key, value, topic, partition, offset, timestamp, timestamp_type)
works the same way, which is how the jobs run against exported topic files. Values are JSON
parsed under a declared schema with ``from_json``: a field that is missing or of another JSON
type comes out null while the other fields keep their values, and an unparsable value gives
all fields null without dropping the record.

Queries run with an ``availableNow`` trigger: they process everything present, then stop. The
checkpoint folder records which input has been processed, so a restart on the same checkpoint
picks up only new input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from quarry.functions.dates import utc_date
from quarry.functions.numeric import amount_sum

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Column layout of a Kafka read, with key and value as text.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)

# Declared schema of an order event's JSON value.
ORDER_EVENT_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("status", StringType()),
        StructField("event_ts", TimestampType()),
    ]
)


DAILY_TOTALS = "event_date date, status string, events bigint, total_amount double"


def read_topic_stream(
    spark: SparkSession,
    fmt: str,
    path: str | None = None,
    options: dict[str, str] | None = None,
    schema: StructType | None = TOPIC_SCHEMA,
) -> DataFrame:
    """An unbounded DataFrame over a topic.

    For ``kafka`` pass the connection options (``kafka.bootstrap.servers``, ``subscribe``)
    and no path or schema. For a file format pass the folder, and options such as
    ``pathGlobFilter`` to pick the files; the schema is then required.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None and fmt != "kafka":
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def decode_topic(records: DataFrame) -> DataFrame:
    """Key and value as text; a Kafka source delivers them as bytes."""
    out = records
    for c in ("key", "value"):
        if c in records.columns and isinstance(records.schema[c].dataType, BinaryType):
            out = out.withColumn(c, F.col(c).cast("string"))
    return out


def _json_text_field(value: Column) -> Column:
    """A JSON value kept only when it is a string (its decoded text), else null."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


# A date with a time, and an offset if there is one.
ISO_TIME = r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d:?\d\d)?$"


def parse_iso_time(text: Column) -> Column:
    """The timestamp of ISO-8601 text, in UTC where it names no offset. Times without a date, and
    dates without a time, are null."""
    time, offset = F.regexp_extract(text, ISO_TIME, 1), F.regexp_extract(text, ISO_TIME, 4)
    return F.concat(time, F.when(offset == "", "Z").otherwise(offset)).try_cast("timestamp")


def parse_order_events(
    records: DataFrame, schema: StructType = ORDER_EVENT_SCHEMA, keep: Sequence[str] = ("partition", "offset")
) -> DataFrame:
    """The columns ``keep`` and the JSON fields of each record's value, one row per record.

    One ``from_json`` pass parses every value. Numeric fields are read as their declared type,
    which already gives null for strings, words and other JSON types. Text and timestamp fields
    are read as variants first and kept only when the JSON value is a string: Spark would
    otherwise render a number or object into a text field as its JSON text, and read a number
    into a timestamp as epoch seconds. Texts such as ``"NaN"`` are no numbers.
    """
    textual = {f.name for f in schema.fields if isinstance(f.dataType, (StringType, TimestampType))}
    parse_schema = StructType(
        [StructField(f.name, VariantType()) if f.name in textual else f for f in schema.fields]
    )
    parsed = F.from_json(F.col("value"), parse_schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    fields = []
    for f in schema.fields:
        c = F.col(f"e.{f.name}")
        if f.name in textual:
            c = _json_text_field(c)
            if isinstance(f.dataType, TimestampType):
                c = parse_iso_time(c)
        fields.append(c.alias(f.name))
    keys = list(keep)
    return decode_topic(records).select(*keys, parsed.alias("e")).select(*keys, *fields)


def running_totals(events: DataFrame, key: str = "customer_id", value: str = "amount") -> DataFrame:
    """Records and exact amount total per key; a null key is one group."""
    return events.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"), amount_sum(value).alias(f"total_{value}")
    )


def append_to_parquet(
    stream: DataFrame, path: str, checkpoint: str, timeout_seconds: float | None = None
) -> None:
    """Append every new row of ``stream`` to a Parquet folder once, then stop.

    The file sink commits each micro-batch in its own log inside ``path``, and the checkpoint
    records the input consumed; together they give each row exactly once across stops,
    restarts and retried batches. Readers of ``path`` see only committed files.
    """
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query, timeout_seconds)


@contextmanager
def stream_settings(spark: SparkSession, state_partitions: int | None, state_on_disk: bool = False) -> Iterator[None]:
    """Settings of a query that starts within the block; the session's own come back afterwards.

    ``state_on_disk`` keeps the state in RocksDB, so that it can outgrow the executors' memory.
    """
    settings = {}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if state_on_disk:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def complete_to_parquet(
    aggregate: DataFrame,
    path: str,
    checkpoint: str,
    timeout_seconds: float | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming aggregate in complete mode; each trigger writes the full totals to
    ``<path>/epoch=<id>``.

    Every epoch lands in its own folder, so readers never see a half-written result and no
    earlier output is deleted; ``read_latest_epoch`` returns the newest totals. A retried
    epoch rewrites only its own folder. ``path`` should be a folder this query owns.

    The aggregation state is split into ``state_partitions`` parts (default: the session's
    shuffle partition count). A stream copies the session settings when it starts and its
    checkpoint keeps the count from then on, so the setting is changed only around the start.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")

    with stream_settings(aggregate.sparkSession, state_partitions):
        query = (
            aggregate.writeStream.outputMode("complete")
            .foreachBatch(write_epoch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    _finish(query, timeout_seconds)


def read_latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest epoch folder written by ``complete_to_parquet``."""
    epochs = spark.read.parquet(path)
    latest = epochs.select(F.max("epoch")).scalar()
    return epochs.filter(F.col("epoch") == latest).drop("epoch")


def distinct_events(records: DataFrame) -> DataFrame:
    """One record for each distinct value text, however often and wherever it was sent.

    In a stream, the digests of all values seen are kept as state, as a copy may arrive at any time.
    """
    digest = F.unhex(F.sha2(F.col("value").cast("binary"), 256))
    return decode_topic(records).select("value").withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")


def daily_totals(events: DataFrame) -> DataFrame:
    """Events and their amount total for each UTC date of the event time and each status."""
    return events.groupBy(utc_date("event_ts").alias("event_date"), "status").agg(
        F.count(F.lit(1)).alias("events"), amount_sum("amount").alias("total_amount")
    )


def add_up_daily_totals(
    records: DataFrame, path: str, checkpoint: str, timeout_seconds: float | None = None, state_partitions: int | None = None
) -> None:
    """Add all new records of a topic stream to the daily totals in ``path``, then stop.

    Each trigger writes two things, in folders of its own that a repeated trigger replaces: the
    totals of the events that it saw first (``totals/epoch=<id>``), and those whose event time can't
    be read (``unreadable/epoch=<id>``, one row each with their ``value``). ``read_daily_totals``
    adds the triggers up. So a late event costs one more row, and no total is written again.
    ``path`` should be a folder that this query owns.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            readable = batch.where("event_ts IS NOT NULL")
            daily_totals(readable).write.mode("overwrite").parquet(f"{path}/totals/epoch={epoch_id}")
            unreadable = batch.where("event_ts IS NULL").select("value")
            unreadable.write.mode("overwrite").parquet(f"{path}/unreadable/epoch={epoch_id}")
        finally:
            batch.unpersist()

    path = path.rstrip("/")
    fields = StructType([f for f in ORDER_EVENT_SCHEMA if f.name in ("status", "amount", "event_ts")])
    events = distinct_events(records)
    parsed = parse_order_events(events, fields, keep=["value"])
    with stream_settings(records.sparkSession, state_partitions, state_on_disk=True):
        query = (
            parsed.writeStream.outputMode("append")
            .foreachBatch(write_epoch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    _finish(query, timeout_seconds)


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals that ``add_up_daily_totals`` has gathered in ``path`` so far."""
    parts = spark.read.schema(DAILY_TOTALS).parquet(f"{path.rstrip('/')}/totals")
    return parts.groupBy("event_date", "status").agg(F.sum("events").alias("events"), F.sum("total_amount").alias("total_amount"))


def _finish(query, timeout_seconds: float | None) -> None:
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.id} did not finish in {timeout_seconds}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
