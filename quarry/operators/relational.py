"""Projections, filters, aggregations, sorts and set operations."""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.dates import utc_date
from quarry.functions.numeric import amount_sum

# -- projections and filters -----------------------------------------------------------------


def project_columns(df: DataFrame, columns: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Choose, order and rename columns; ``(name, alias)`` pairs rename."""
    cols = [F.col(c[0]).alias(c[1]) if isinstance(c, tuple) else F.col(c) for c in columns]
    return df.select(*cols)


def derive_column(df: DataFrame, name: str, source: str, factor: float = 1.1) -> DataFrame:
    """Add ``name = source * factor`` in double arithmetic; null stays null."""
    return df.withColumn(name, F.col(source) * F.lit(float(factor)))


_COMPARISONS = {
    ">": lambda c, x: c > x,
    ">=": lambda c, x: c >= x,
    "=": lambda c, x: c == x,
}


def filter_compare(df: DataFrame, column: str, threshold: float = 50.0, op: str = ">") -> DataFrame:
    """Keep rows where ``column op threshold`` holds; nulls never pass.

    The predicate stays a plain comparison so Spark pushes it into the Parquet scan.
    """
    if op not in _COMPARISONS:
        raise ValueError(f"comparison must be one of {sorted(_COMPARISONS)}, not {op!r}")
    return df.filter(_COMPARISONS[op](F.col(column), F.lit(threshold)))


def key_by(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """Reshape to two columns, ``key`` and ``value``."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(k.alias("key"), v.alias("value"))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to a record type by name and cast them to it.

    ``DataFrame.to`` reorders by name, drops other columns and casts where the types are
    compatible (numbers and text to text, numbers to wider numbers; never text to numbers). It
    would fill a missing nullable column with nulls, so missing record columns are refused
    first.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the record type: {missing}")
    return df.to(schema)


def band_column(
    df: DataFrame,
    name: str,
    source: str,
    bounds: Sequence[float] = (50.0, 200.0),
    labels: Sequence[str] = ("low", "mid", "high"),
) -> DataFrame:
    """Label each row by the half-open band ``[bounds[i-1], bounds[i])`` its value falls in.

    Values below the first bound get the first label, values at or above the last bound the
    last label, and null values a null label.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    c = F.col(source)
    expr = F.when(c < F.lit(bounds[0]), F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(bound), F.lit(label))
    expr = expr.when(c >= F.lit(bounds[-1]), F.lit(labels[-1]))
    return df.withColumn(name, expr)


def date_columns(
    df: DataFrame, ts: str, date_name: str, due_name: str, days: int = 30
) -> DataFrame:
    """Add the UTC calendar date of ``ts`` and that date plus ``days``."""
    return df.withColumn(date_name, utc_date(ts)).withColumn(
        due_name, F.date_add(F.col(date_name), days)
    )


# -- aggregations ----------------------------------------------------------------------------


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, alias: str) -> DataFrame:
    """Sum of ``value`` per key; partial sums are combined before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).alias(alias))


def money_by_key(
    df: DataFrame, key: str | Sequence[str], value: str, alias: str, factor: float | None = None
) -> DataFrame:
    """Sum of an amount column per key (see ``amount_sum``)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(amount_sum(value, factor).alias(alias))


def count_by_key(df: DataFrame, key: str | Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key, repeats included; a null key is one group."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def collect_by_key(
    df: DataFrame, key: str, value: str, list_name: str, size_name: str
) -> DataFrame:
    """Every value of each key, duplicates kept, in one ascending list, with its length.

    ``collect_list`` aggregates partially on the map side, so each task ships one list per key
    rather than single rows. The result keeps the whole group in one row by design.
    """
    return (
        df.groupBy(key)
        .agg(F.sort_array(F.collect_list(value)).alias(list_name))
        .select(key, F.size(list_name).cast("bigint").alias(size_name), list_name)
    )


def group_stats(
    df: DataFrame,
    key: str,
    value: str,
    rows_name: str = "rows",
    count_name: str | None = None,
    stat_suffix: str | None = None,
) -> DataFrame:
    """Rows, non-null count, average, minimum and maximum of ``value`` per key.

    Output columns: ``key, rows_name, count_name, avg_<suffix>, min_<suffix>, max_<suffix>``;
    ``count_name`` defaults to ``<value>_count`` and the suffix to ``value``.
    """
    v = F.col(value)
    suffix = stat_suffix or value
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.count(v).alias(count_name or f"{value}_count"),
        F.avg(v).alias(f"avg_{suffix}"),
        F.min(v).alias(f"min_{suffix}"),
        F.max(v).alias(f"max_{suffix}"),
    )


def global_aggregate(df: DataFrame, value: str) -> DataFrame:
    """One row for the whole table: rows, null values and the total."""
    v = F.col(value)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias(f"null_{value}s"),
        amount_sum(value).alias(f"total_{value}"),
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``; nulls compare equal."""
    return df.select(*columns).distinct()


# -- sorts and limits ------------------------------------------------------------------------


def sort_ascending(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort; Spark range-partitions the rows, then sorts each range."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def sort_descending(df: DataFrame, measure: str, tie_break: Sequence[str]) -> DataFrame:
    """Global sort by ``measure`` descending with nulls last, ties by ``tie_break`` ascending."""
    return df.orderBy(
        F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in tie_break]
    )


def take_n(df: DataFrame, measure: str, tie_break: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest non-null ``measure``.

    ``orderBy`` followed by ``limit`` plans as a top-k: every task keeps only its best ``n``
    rows, so no full sort or shuffle of the table happens.
    """
    return sort_descending(df.filter(F.col(measure).isNotNull()), measure, tie_break).limit(n)


# -- set operations --------------------------------------------------------------------------


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Concatenate two tables by column name, keeping duplicates."""
    return first.unionByName(second)


def intersect_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Distinct rows found in both tables; nulls compare equal.

    Both inputs are tagged and aggregated together, so the work is one shuffle of partially
    aggregated rows instead of two distincts and a join.
    """
    cols = first.columns
    tagged = first.select(*cols, F.lit(1).alias("_side")).unionByName(
        second.select(*cols, F.lit(2).alias("_side"))
    )
    return (
        tagged.groupBy(*cols)
        .agg(F.min("_side").alias("_lo"), F.max("_side").alias("_hi"))
        .filter((F.col("_lo") == 1) & (F.col("_hi") == 2))
        .select(*cols)
    )
