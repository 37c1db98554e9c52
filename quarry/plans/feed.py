"""Jobs over partner CSV export lines: header removal, parsing with rejects, customer totals
and the whole ingest into a Parquet folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.functions.numeric import amount_sum
from quarry.operators.relational import conform_schema, sort_ascending
from quarry.operators.text import drop_first_line_copies, drop_header
from quarry.session import scratch_dir
from quarry.sources.delimited import ORDER_HEADER, RECORD_FIELDS, parse_delimited, records_to_table, store_parsed
from quarry.sources.files import read_dataset

FEED_KEYS = ("file_name", "line_no")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "feed_lines")


def feed_without_header(spark: SparkSession, data_dir: str, header: str = ORDER_HEADER) -> DataFrame:
    """Export lines with every exact copy of the header removed."""
    return drop_header(_feed(spark, data_dir), header, "line")


FEED_WITHOUT_HEADER_SQL = """
SELECT file_name, line_no, line FROM feed_lines WHERE line <> 'orderId,customerId,amount'
"""


def feed_without_first_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines without a header that is not known in advance: the first line of the first
    file, and every line equal to it."""
    lines = read_dataset(spark, data_dir, "feed_lines").select(*FEED_KEYS, "line")
    return drop_first_line_copies(lines, "line", FEED_KEYS)


FEED_WITHOUT_FIRST_LINE_SQL = """
SELECT file_name, line_no, line FROM feed_lines
WHERE line <> (SELECT line FROM feed_lines ORDER BY file_name, line_no LIMIT 1)
"""


def parsed_feed(spark: SparkSession, data_dir: str, mode: str = "permissive") -> DataFrame:
    """Valid export lines parsed by position into (orderId, customerId, amount) records.

    In the default permissive mode malformed lines are left out here; ``feed_rejects`` and
    ``ingest_feed`` return or store them.
    """
    records, _ = parse_delimited(_feed(spark, data_dir), ORDER_HEADER, "line", FEED_KEYS, mode=mode)
    return records


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed export lines with their file name and line number."""
    _, rejects = parse_delimited(_feed(spark, data_dir), ORDER_HEADER, "line", FEED_KEYS, mode="permissive")
    return rejects


_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_JAVA_DECIMAL = r"'[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))'"

PARSED_FEED_SQL = rf"""
SELECT file_name, line_no, o AS orderId, c AS customerId,
       TRY_CAST(regexp_replace(a, '[fFdD]$', '') AS DOUBLE) AS amount
FROM (
  SELECT file_name, line_no, len(parts) AS n,
         regexp_replace(parts[1], {_TRIM}, '', 'g') AS o,
         regexp_replace(parts[2], {_TRIM}, '', 'g') AS c,
         regexp_replace(parts[3], {_TRIM}, '', 'g') AS a
  FROM (SELECT file_name, line_no, string_split(line, ',') AS parts FROM feed_lines
        WHERE line <> 'orderId,customerId,amount' AND regexp_matches(line, '[^\x00-\x20]')))
WHERE n >= 3 AND regexp_full_match(a, {_JAVA_DECIMAL})
"""

FEED_REJECTS_SQL = rf"""
SELECT file_name, line_no, line FROM (
  SELECT file_name, line_no, line, len(parts) AS n,
         regexp_replace(parts[3], {_TRIM}, '', 'g') AS a
  FROM (SELECT file_name, line_no, line, string_split(line, ',') AS parts FROM feed_lines
        WHERE line <> 'orderId,customerId,amount' AND regexp_matches(line, '[^\x00-\x20]')))
WHERE NOT (n >= 3 AND coalesce(regexp_full_match(a, {_JAVA_DECIMAL}), false))
"""


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed export records as a table with columns orderId, customerId, amount."""
    return records_to_table(parsed_feed(spark, data_dir), list(RECORD_FIELDS))


FEED_RECORDS_SQL = f"""
SELECT orderId, customerId, amount FROM ({PARSED_FEED_SQL})
"""


def totals_per_customer(
    records: DataFrame, key: str = "customerId", amount: str = "amount", out: str = "totalAmount"
) -> DataFrame:
    """Amount total per customer key, sorted ascending by key (code point order for
    text keys, numeric order for number keys)."""
    totals = records.groupBy(key).agg(amount_sum(amount).alias(out))
    return sort_ascending(totals, [key])


def customer_totals_from_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Order total per customer id text from the valid export lines, sorted by id.

    The parsed lines are stored in ``out`` (a new scratch folder by default; a folder passed in must
    not exist yet), malformed ones apart, and the totals come from there. Customer ids stay text, so
    ``'9'`` sorts after ``'10'``.
    """
    records, _ = store_parsed(_feed(spark, data_dir), out or scratch_dir(spark, "feed"))
    return totals_per_customer(records)


CUSTOMER_TOTALS_FROM_FEED_SQL = f"""
SELECT customerId,
       CAST(CAST(SUM(CAST(amount AS DECIMAL(28,10))) AS VARCHAR) AS DOUBLE) AS totalAmount
FROM ({PARSED_FEED_SQL})
GROUP BY customerId ORDER BY customerId
"""


def ingest_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse the export into a Parquet folder: valid records in ``<out>/valid=true``, malformed lines
    in ``<out>/valid=false``.

    Header copies are dropped without being rejected. Returns the records as read back. By default
    each run writes a new folder under the scratch folder, so running again over the same input gives
    the same rows and never touches earlier output. A folder passed in must not exist yet.
    """
    records, _ = store_parsed(_feed(spark, data_dir), out or scratch_dir(spark, "feed"))
    return records


INGEST_FEED_SQL = PARSED_FEED_SQL


# The record type of an order: ids as text.
ORDER_RECORD = StructType(
    [StructField("orderId", StringType()), StructField("customerId", StringType()), StructField("amount", DoubleType())]
)


def customer_totals_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order total per customer by two routes side by side: over the table conformed to the order
    record type, and over the table made from the parsed records. Both must agree."""
    records, _ = store_parsed(_feed(spark, data_dir), scratch_dir(spark, "feed"))
    typed = totals_per_customer(conform_schema(records, ORDER_RECORD), out="typed_total")
    made = totals_per_customer(records_to_table(records, list(RECORD_FIELDS)), out="record_total")
    return sort_ascending(typed.join(made, "customerId", "full"), ["customerId"])


CUSTOMER_TOTALS_COMPARED_SQL = f"""
SELECT customerId, totalAmount AS typed_total, totalAmount AS record_total FROM ({CUSTOMER_TOTALS_FROM_FEED_SQL})
ORDER BY customerId
"""
