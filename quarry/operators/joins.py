"""Equi-joins with an explicit choice of strategy and data layout.

Spark picks a join strategy from table statistics: a side smaller than
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, otherwise both sides are shuffled on the
key and joined by sort-merge. Adaptive execution re-plans at run time and splits skewed shuffle
partitions. These operators let a caller state the strategy (as a hint) or the layout
(co-partitioned, bucketed, salted) when they know more than the statistics do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)

# Largest number of rows and estimated bytes a side may have to be broadcast on our say-so.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

STRATEGY_HINTS = {
    "broadcast": "broadcast",
    "merge": "merge",
    "sort_merge": "merge",
    "shuffle_hash": "shuffle_hash",
}


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _row_bytes(df: DataFrame):
    """An estimate of each row's in-memory size: text and binary by length, nested values by
    the length of their JSON form, everything else 8 bytes, plus 8 bytes per field."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType
        if isinstance(kind, (StringType, BinaryType)):
            size = F.octet_length(c)
        elif isinstance(kind, (ArrayType, MapType, StructType)):
            size = F.octet_length(F.to_json(c))
        else:
            size = F.lit(8)
        parts.append(F.coalesce(size, F.lit(0)) + F.lit(8))
    total = F.lit(16)
    for part in parts:
        total = total + part
    return total


def estimated_bytes(df: DataFrame) -> int | None:
    """Spark's own size estimate of ``df``'s optimized plan, the figure its broadcast decision
    uses; ``None`` where Spark has no estimate (it then reports ``spark.sql.defaultSizeInBytes``,
    as for rows built on the driver)."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
    unknown = int(df.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1)))
    return None if size >= unknown else size


def fits_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> bool:
    """True when ``df`` has at most ``max_rows`` rows whose estimated size is within
    ``max_bytes``.

    A side whose plan Spark already estimates at more than ten times ``max_bytes`` is refused
    without running anything. Otherwise one small job counts at most ``max_rows + 1`` rows and
    sums their sizes, so the decision rests on the data rather than on the estimate.
    """
    estimate = estimated_bytes(df)
    if estimate is not None and estimate > 10 * max_bytes:
        return False
    probe = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")
    ).first()
    return probe["rows"] <= max_rows and (probe["bytes"] or 0) <= max_bytes


def checked_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Mark ``df`` for broadcast; a table that fails the size check raises ``ValueError``."""
    if not fits_broadcast(df, max_rows, max_bytes):
        raise ValueError(f"the table is too large to broadcast: over {max_rows} rows or {max_bytes} bytes")
    return F.broadcast(df)


def join_with_strategy(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Equi-join on shared column names; the key columns appear once, first.

    ``strategy`` is ``None`` (Spark decides), ``"broadcast"``, ``"merge"`` or
    ``"shuffle_hash"``; it becomes a hint on the right side, which is the side that is
    broadcast or built into the hash table.
    """
    if strategy is not None:
        if strategy not in STRATEGY_HINTS:
            raise ValueError(f"unknown join strategy {strategy!r}")
        right = right.hint(STRATEGY_HINTS[strategy])
    return left.join(right, _keys(key), how)


def align_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Give integral key columns of both sides the same type (``bigint``) where they differ.

    Hash partitioning and bucketing hash a value by its type, so an ``int`` key and a
    ``bigint`` key with equal values land in different partitions, and the join would have to
    shuffle again. Equal types keep the layouts compatible.
    """
    for k in keys:
        lt, rt = left.schema[k].dataType, right.schema[k].dataType
        if lt != rt and isinstance(lt, _INTEGRAL) and isinstance(rt, _INTEGRAL):
            left = left.withColumn(k, F.col(k).cast("bigint"))
            right = right.withColumn(k, F.col(k).cast("bigint"))
    return left, right


def join_copartitioned(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    partitions: int,
    how: str = "inner",
) -> DataFrame:
    """Hash-partition both sides on the key into the same count, then join.

    Both inputs then already satisfy the join's required distribution, so the sort-merge join
    adds no exchange of its own. Integral keys of different widths are first widened to
    ``bigint`` on both sides, since the hash of an ``int`` differs from that of a ``bigint``.
    """
    keys = _keys(key)
    left, right = align_key_types(left, right, keys)
    lp = left.repartition(partitions, *keys)
    rp = right.repartition(partitions, *keys)
    return lp.join(rp.hint("merge"), keys, how)


def join_broadcast_left(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left outer join of a fact table to a small dimension whose key has another name.

    The dimension is broadcast when its size check passes; unmatched and null keys keep their
    fact row with nulls. The dimension's key column is not returned.
    """
    small = checked_broadcast(dim, max_rows)
    joined = fact.join(small, fact[fact_key] == small[dim_key], "left")
    return joined.drop(small[dim_key])


def join_composite_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on several columns at once; null in any key column never matches."""
    return left.join(right, list(keys), how)


def salt_column(df: DataFrame, salts: int, name: str = "_salt") -> DataFrame:
    """Add a salt in ``[0, salts)`` computed from the whole row.

    The salt depends only on the row's values, so a retried task gives every row the same salt
    again and the join result cannot change. Exact copies share a salt, which keeps them
    together but never changes counts.
    """
    return df.withColumn(name, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts)))


def join_salted(
    big: DataFrame,
    small: DataFrame,
    key: str | Sequence[str],
    salts: int = 16,
    how: str = "inner",
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Equi-join that spreads keys of ``big`` over ``salts`` shuffle partitions.

    Rows of ``big`` get a deterministic salt; each row of ``small`` is copied once per salt
    value, and the join runs on ``(key, salt)``. A key holding a third of ``big`` then lands in
    ``salts`` partitions instead of one. Valid for inner joins and for left joins that keep
    ``big``; the rows equal the plain join's.

    By default every key is salted, which grows ``small`` ``salts`` times. Given ``hot_keys``
    (a table of the keys worth spreading, such as the top of ``key_skew_profile``),
    only those keys are salted and copied; all other rows keep salt 0 and their ``small`` rows
    are not copied. ``hot_keys`` is broadcast, so it must stay small.
    """
    if how not in ("inner", "left"):
        raise ValueError("a salted join keeps the salted side whole: use 'inner' or 'left'")
    if hot_keys is not None and not fits_broadcast(hot_keys, max_rows=100_000):
        raise ValueError("hot_keys must be a small table of keys (at most 100,000 rows)")
    keys = _keys(key)
    salted = salt_column(big, salts)
    spread = F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")
    if hot_keys is None:
        copies = small.withColumn("_salt", F.explode(spread))
    else:
        hot = F.broadcast(hot_keys.toDF(*keys).distinct().withColumn("_hot", F.lit(True)))
        salted = (
            salted.join(hot, keys, "left")
            .withColumn("_salt", F.when(F.col("_hot"), F.col("_salt")).otherwise(F.lit(0).cast("bigint")))
            .drop("_hot")
        )
        single = F.array(F.lit(0).cast("bigint"))
        copies = (
            small.join(hot, keys, "left")
            .withColumn("_salt", F.explode(F.when(F.col("_hot"), spread).otherwise(single)))
            .drop("_hot")
        )
    joined = salted.join(copies.hint("merge"), [*keys, "_salt"], how)
    return joined.drop("_salt")


def latest_before(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, order: Sequence[str] = (), value: str = "latest"
) -> DataFrame:
    """Add to each row of ``left`` the latest row of ``right`` that isn't after it, as struct ``value``.

    ``key`` must be unique in ``left``. Rows of ``right`` with the same time are told apart by the
    columns ``order``, the highest counting. The struct is null where there is no such row. One task
    reads all rows of a key, but keeps only the latest.
    """
    by = F.struct(right_time, *order, *(c for c in right.columns if c not in (key, right_time, *order)))
    events = right.select(F.col(key), by.alias("_event"))
    found = (
        left.select(key, left_time)
        .join(events, key)
        .where(F.col(f"_event.{right_time}") <= F.col(left_time))
        .groupBy(key)
        .agg(F.max("_event").alias(value))
    )
    return left.join(found, key, "left")
