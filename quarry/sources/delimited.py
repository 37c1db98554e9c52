"""Parsing comma-delimited lines by position into typed records.

The parser works on lines as a text read returns them: no quoting, fields split at every
comma, fields beyond those declared ignored, each field trimmed of characters up to U+0020.
It is a single narrow projection in generated code; valid records and rejects come from the
same parsed columns, so they never disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import parse_java_double
from quarry.functions.text import has_visible_char, trim_control
from quarry.operators.text import drop_header

RECORD_FIELDS = ("orderId", "customerId", "amount")
ORDER_HEADER = "orderId,customerId,amount"


def _parse(lines: DataFrame, column: str, keys: Sequence[str], names: Sequence[str], amount_field: str) -> DataFrame:
    # Each step is its own projection, so the split, the trims and the number check run once
    # per line; Spark does not merge projections when that would repeat such expressions.
    split = lines.select(*keys, column, F.split(F.col(column), ",", -1).alias("_parts"))
    fields = split.select(
        *keys,
        column,
        F.size("_parts").alias("_n"),
        *[trim_control(F.get(F.col("_parts"), i)).alias(n) for i, n in enumerate(names)],
    )
    typed = fields.withColumn(amount_field, parse_java_double(amount_field))
    return typed.withColumn(
        "_valid", (F.col("_n") >= len(names)) & F.col(amount_field).isNotNull()
    )


def parse_delimited(
    lines: DataFrame,
    header: str | None = ORDER_HEADER,
    column: str = "line",
    keys: Sequence[str] = ("file_name", "line_no"),
    names: Sequence[str] = RECORD_FIELDS,
    amount_field: str = "amount",
    mode: str = "failfast",
) -> tuple[DataFrame, DataFrame]:
    """Split lines into records ``keys + names``; the last-named number field is a double.

    Header copies (exact matches of ``header``) and blank lines are dropped before parsing.
    A line with fewer fields than ``names`` or whose amount is not a Java double is
    malformed. In ``failfast`` mode the records fail the job when they meet one; in
    ``permissive`` mode malformed lines are left out of the records. The second result holds
    the malformed lines as ``keys + [column]``.
    """
    if mode not in ("failfast", "permissive"):
        raise ValueError("mode must be 'failfast' or 'permissive'")
    kept = lines
    if header is not None:
        kept = drop_header(kept, header, column)
    kept = kept.filter(has_visible_char(column))
    parsed = _parse(kept, column, list(keys), names, amount_field)
    ordered = [n for n in names if n != amount_field] + [amount_field]
    rejects = parsed.filter(~F.col("_valid")).select(*keys, column)
    if mode == "permissive":
        good = parsed.filter(F.col("_valid"))
    else:
        failure = F.raise_error(F.concat(F.lit("malformed line: "), F.col(column)))
        good = parsed.filter(F.when(F.col("_valid"), F.lit(True)).otherwise(failure.cast("boolean")))
    records = good.select(*keys, *ordered)
    return records, rejects


def store_parsed(
    lines: DataFrame,
    path: str,
    header: str | None = ORDER_HEADER,
    column: str = "line",
    keys: Sequence[str] = ("file_name", "line_no"),
    names: Sequence[str] = RECORD_FIELDS,
    amount_field: str = "amount",
) -> tuple[DataFrame, DataFrame]:
    """Parse lines as ``parse_delimited`` does, but once for both results: they are written
    together to the new folder ``path``, records to ``valid=true`` and malformed lines to
    ``valid=false``, and read back from there."""
    kept = lines if header is None else drop_header(lines, header, column)
    parsed = _parse(kept.filter(has_visible_char(column)), column, list(keys), names, amount_field)
    valid = F.col("_valid")
    fields = [F.when(valid, F.col(n)).alias(n) for n in names]
    both = parsed.select(*keys, *fields, F.when(~valid, F.col(column)).alias(column), valid.alias("valid"))
    both.write.partitionBy("valid").parquet(path)
    stored = lines.sparkSession.read.schema(both.schema).parquet(path)
    return stored.where("valid").select(*keys, *names), stored.where("NOT valid").select(*keys, column)


def records_to_table(records: DataFrame, order: Sequence[str], struct: str | None = None) -> DataFrame:
    """Turn records into a table with the chosen column order.

    ``records`` holds the record fields either as top-level columns or inside the struct
    column ``struct``; the result has exactly ``order`` as its columns.
    """
    if struct is not None:
        return records.select(*[F.col(f"{struct}.{n}").alias(n) for n in order])
    return records.select(*order)
