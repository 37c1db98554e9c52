"""User extension points: row and batch functions, per-partition and per-group functions,
table functions, shared lookup maps and side counters.

Built-in expressions are faster than any of these and the library's own operators use them.
These exist for logic a user must write in Python. Every Python function here exchanges data
with the JVM in Arrow batches, never a row at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udf, udtf
from pyspark.sql.types import DoubleType, StringType

from quarry.operators.joins import fits_broadcast

# Most entries a lookup map literal may carry; larger tables are joined instead.
LOOKUP_MAX_ENTRIES = 10_000

_NOT_WORD = re.compile(r"[^a-z0-9]")
_ASCII_WS = re.compile(r"[ \t\n\x0b\x0c\r]+")


def match_key(text: str | None) -> str | None:
    """Lower-case with Unicode rules, then keep only a-z and 0-9 (spaces go too)."""
    if text is None:
        return None
    return _NOT_WORD.sub("", text.lower())


# Row function: called once per value, batched to Python through Arrow.
title_key = udf(match_key, StringType(), useArrow=True)


def register_title_key(spark: SparkSession, name: str = "title_key") -> None:
    """Register the match-key function under ``name`` so SQL text can call it."""
    spark.udf.register(name, title_key)


@pandas_udf(DoubleType())
def taxed_amount(amount: pd.Series) -> pd.Series:
    """Amount times 1.1 over a whole batch of values; nulls stay null."""
    return amount * 1.1


def scaled_by(factor: float):
    """A batch function multiplying by ``factor``, for factors other than the default."""

    @pandas_udf(DoubleType())
    def scaled(amount: pd.Series) -> pd.Series:
        return amount * factor

    return scaled


def filter_partitions(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Keep rows with ``column > threshold`` by a function over each partition's Arrow batches.

    Nulls never pass. The function sees one record batch at a time, so memory stays bounded
    however large the partition is.
    """
    import pyarrow.compute as pc

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pc.fill_null(pc.greater(batch.column(column), threshold), False)
            yield batch.filter(mask)

    return df.mapInArrow(keep, df.schema)


@udtf(returnType="pos: int, token: string", useArrow=True)
class SplitWords:
    """Table function: one row per token of a text split at runs of ASCII whitespace."""

    def eval(self, text: str | None):
        if text is None:
            return
        pos = 0
        for token in _ASCII_WS.split(text):
            if token:
                pos += 1
                yield pos, token


def register_split_words(spark: SparkSession, name: str = "split_words") -> None:
    """Register the word-splitting table function for SQL ``LATERAL`` calls."""
    spark.udtf.register(name, SplitWords)


def flat_map_words(df: DataFrame, key: str, column: str) -> DataFrame:
    """``key, pos, token`` for every whitespace token of ``column``, through the table function."""
    return df.lateralJoin(
        SplitWords(F.col(column).outer()).alias("w"),
    ).select(F.col(key), F.col("w.pos"), F.col("w.token"))


# -- per-group reduction -----------------------------------------------------------------------

def group_reduce_stats(
    df: DataFrame,
    key: str,
    value: str,
    rows_name: str = "rows",
    count_name: str | None = None,
    stat_suffix: str | None = None,
) -> DataFrame:
    """Per-key row count and count, average, minimum and maximum of an integer ``value``,
    computed by user code in pandas; the same columns as ``relational.group_stats``.

    A user reduction in two phases, like Spark's own partial aggregation: each partition first
    reduces its rows to one partial row per key, then the partial rows of each key (at most one
    per input partition) are combined. No task ever holds a whole key's rows, so a hot key is
    as cheap as a cold one. Keys are compared as text; a null key is one group.
    """
    count_name = count_name or f"{value}_count"
    suffix = stat_suffix or value
    partial_schema = f"`{key}` string, n long, c long, total long, lo int, hi int"
    final_schema = (
        f"`{key}` string, `{rows_name}` long, `{count_name}` long, `avg_{suffix}` double, "
        f"`min_{suffix}` int, `max_{suffix}` int"
    )

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for pdf in frames:
            g = pdf.groupby(key, dropna=False, sort=False)[value]
            parts.append(
                pd.DataFrame(
                    {
                        "n": g.size(),
                        "c": g.count(),
                        "total": g.sum(min_count=1),
                        "lo": g.min(),
                        "hi": g.max(),
                    }
                ).reset_index()
            )
        if not parts:
            return
        merged = pd.concat(parts, ignore_index=True)
        g = merged.groupby(key, dropna=False, sort=False)
        out = pd.DataFrame(
            {
                "n": g["n"].sum(),
                "c": g["c"].sum(),
                "total": g["total"].sum(min_count=1),
                "lo": g["lo"].min(),
                "hi": g["hi"].max(),
            }
        ).reset_index()
        yield out.astype({"n": "int64", "c": "int64", "total": "Int64", "lo": "Int32", "hi": "Int32"})

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        count = int(pdf["c"].sum())
        total = pdf["total"].sum(min_count=1)
        return pd.DataFrame(
            {
                key: [pdf[key].iloc[0]],
                rows_name: [int(pdf["n"].sum())],
                count_name: [count],
                f"avg_{suffix}": [float(total) / count if count else None],
                f"min_{suffix}": pd.array([pdf["lo"].min() if count else None], dtype="Int32"),
                f"max_{suffix}": pd.array([pdf["hi"].max() if count else None], dtype="Int32"),
            }
        )

    partials = df.select(F.col(key).cast("string").alias(key), F.col(value).cast("int").alias(value))
    reduced = partials.mapInPandas(partial, partial_schema)
    return reduced.groupBy(key).applyInPandas(combine, final_schema)


# -- shared lookup map -------------------------------------------------------------------------


def lookup_map(dim: DataFrame, key: str, value: str, max_rows: int = LOOKUP_MAX_ENTRIES) -> Column:
    """A map literal ``key -> value`` built from a small table, shipped with every task.

    The table's size is checked first; a larger table raises, and the caller should join.
    Keys must be unique: a map holds one value per key, where a join would repeat rows.
    """
    if not fits_broadcast(dim, max_rows):
        raise ValueError(f"lookup table has more than {max_rows} rows; join it instead")
    pairs = dim.select(key, value).filter(F.col(key).isNotNull()).collect()
    if len({k for k, _ in pairs}) != len(pairs):
        raise ValueError(f"lookup keys in {key!r} are not unique; join the table instead")
    if not pairs:
        key_type = dim.schema[key].dataType.simpleString()
        value_type = dim.schema[value].dataType.simpleString()
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    args = []
    for k, v in pairs:
        args.extend([F.lit(k), F.lit(v)])
    return F.create_map(*args)


def broadcast_lookup(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    dim_value: str,
    name: str,
    max_rows: int = LOOKUP_MAX_ENTRIES,
) -> DataFrame:
    """Add ``name`` = the dimension value of each row's ``key``, null when absent or null.

    The lookup is a map carried in the plan, so there is no join and no shuffle. A larger table,
    or one with repeated keys, raises ``ValueError``.
    """
    mapping = lookup_map(dim, dim_key, dim_value, max_rows)
    return df.withColumn(name, F.try_element_at(mapping, F.col(key)))


# -- side counters -----------------------------------------------------------------------------


def observe_counts(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter to ``df`` that fills in when an action runs over it.

    Observed metrics are merged from successful task attempts only, so a retried task does not
    count twice.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs
