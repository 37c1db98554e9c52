"""Removal of repeated passages, exact to the byte, by fingerprints of half and whole passages.

A passage repeats if its ``length`` bytes also start in a document with a smaller id. Positions are
grouped by the fingerprint of a half-passage in them, those whose half no other document shares
drop out, and the rest are grouped by the fingerprint of the whole passage. Fingerprints are taken
from the text and serve as ranks. Spark sorts them; two things keep the sorts small:

- In the first sort one row stands for a run of neighbouring positions whose passages contain the
  same least half-passage (about every 13th position). Where a run's whole text also occurs in an
  earlier document, all its passages repeat, and it needs no second sort.
- The second sort takes positions only from the first document of each distinct run text, and only
  where different texts share a half-passage: at the ends of copied passages and around edits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import rolling, tables

# A run's first byte and number of passages in one number, as hundreds of millions of runs are
# sorted: place = start * _MOST + passages - 1.
_MOST = 1 << 12
# The half-passage's rank has 48 bits and comes last, so that its empty bytes and the next row's head
# are compressed together. Halves that share a rank by chance only add rows to the second sort.
_RUNS = "doc_id long, place long, whole long, half long"


def _half_ranks(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, stop, data, bounds in rolling.slices(batch.column("text")):
                ranges = rolling.Ranges(rolling.byte_codes(data))
                start, count, half, whole = rolling.grouped_windows(ranges, bounds, length, _MOST)
                row = np.searchsorted(bounds, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(x)
                        for x in (ids[first + row], (start - bounds[row]) * _MOST + count - 1, whole.view(np.int64), (half >> np.uint64(16)).view(np.int64))
                    ],
                    ["doc_id", "place", "whole", "half"],
                )

    return run


def _pair_ranks(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ranks of all passages of the listed runs, each run's in one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            runs = batch.column("runs")
            for first, stop, data, bounds in rolling.slices(batch.column("text")):
                row, start, count, half = rolling.list_rows(runs, first, stop, "start", "passages", "half")
                ranks = rolling.Ranges(rolling.byte_codes(data)).windows(length)
                begin = bounds[row] + start
                fits = begin + count + length - 1 <= bounds[row + 1]
                row, start, count, half, begin = (x[fits] for x in (row, start, count, half, begin))
                ends = np.concatenate([[0], np.cumsum(count)])
                at = np.repeat(begin - ends[:-1], count) + np.arange(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first + row]),
                        pa.array(start),
                        pa.array(half),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ranks[at].view(np.int64))),
                    ],
                    ["doc_id", "start", "half", "ranks"],
                )

    return run


def repeated_runs(docs: DataFrame, length: int = 50) -> DataFrame:
    """Runs of passages that also start in a document with a smaller id.

    Each row is ``doc_id``, ``start`` (byte of the first passage), ``passages`` (how many start
    there, one byte apart) and ``whole`` (fingerprint of the bytes they cover). Documents without
    an id, without text or with fewer bytes than ``length`` have none.
    """
    texts = tables.identified_texts(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")
    same_half, same_text = Window.partitionBy("half"), Window.partitionBy("half", "whole")
    ranked = tables.stored(
        texts.mapInArrow(_half_ranks(length), _RUNS)
        .withColumn("repeats", F.col("doc_id") > F.min("doc_id").over(same_text))
        .withColumn("shared", F.min("doc_id").over(same_half) < F.max("doc_id").over(same_half))
        .withColumn("texts_differ", F.min("whole").over(same_half) < F.max("whole").over(same_half))
        .where("shared AND (repeats OR texts_differ)")
        .select(
            "doc_id",
            F.floor(F.col("place") / _MOST).alias("start"),
            (F.col("place") % _MOST + 1).alias("passages"),
            F.expr("if(repeats, null, half)").alias("half"),
            F.expr("if(repeats, whole, null)").alias("whole"),
        ),
        "half-ranks",
    )
    unsure = tables.stored(
        ranked.where("half IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "passages", "half")).alias("runs")),
        "unsure-runs",
    )
    passage = Window.partitionBy("half", "rank")
    # given away whole: a name for it here would keep its shuffles on disk
    single = tables.stored(
        texts.join(unsure, "doc_id")
        .mapInArrow(_pair_ranks(length), "doc_id long, start long, half long, ranks array<long>")
        .repartition("half")
        .select("doc_id", "start", "half", F.posexplode("ranks").alias("at", "rank"))
        .withColumn("first", F.min("doc_id").over(passage))
        .where("doc_id > first")
        .select("doc_id", (F.col("start") + F.col("at")).alias("start"), F.lit(1).cast("long").alias("passages"), F.col("rank").alias("whole")),
        "pair-ranks",
    )
    return ranked.where("half IS NULL").select("doc_id", "start", "passages", "whole").unionByName(single)


def _cut(length: int, as_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            for first, stop, data, bounds in rolling.slices(rows.field("text")):
                row, start, count, whole = rolling.list_rows(batch.column("runs"), first, stop, "start", "passages", "whole")
                begin = bounds[row] + start
                end = begin + count + length - 1
                fits = end <= bounds[row + 1]
                begin, end, whole = begin[fits], end[fits], whole[fits]
                gone = np.zeros(len(data), bool)
                if len(begin):
                    # rows that share an id get each other's runs: keep those whose bytes are there
                    true = rolling.Ranges(rolling.byte_codes(data)).of(begin, end).view(np.int64) == whole
                    gone = rolling.cover(begin[true], end[true], len(data))
                rises = np.zeros(len(data) + 1, np.int64)
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                heads = bounds[:-1][bounds[:-1] < bounds[1:]]
                opens[heads] = gone[heads]
                np.cumsum(opens, out=rises[1:])
                left = np.concatenate([[0], np.cumsum(~gone)])
                kept = data[~gone].tobytes()
                at = left[bounds]
                kept = [kept[a:b] for a, b in zip(at[:-1], at[1:])]
                if as_text:
                    kept = [x.decode(errors="ignore") for x in kept]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.slice(first, stop - first),
                        pa.array(np.diff(bounds)),
                        pa.array(np.diff(bounds) - np.diff(at)),
                        pa.array(np.diff(rises[bounds])),
                        pa.array(kept, pa.string() if as_text else pa.binary()),
                    ],
                    ["row", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def remove_repeats(docs: DataFrame, length: int = 50, as_text: bool = False) -> DataFrame:
    """Cut every byte covered by a passage that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``; any other columns may follow. Returns one row per input
    row: ``row`` (the input row), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes; with ``as_text`` a string, without characters that a cut went
    through). Passages are judged on the
    input, not on what is left. A null text is empty. Rows without an id lose nothing and take
    nothing from others; rows that share an id do not count against each other. An empty table
    gives an empty result.
    """
    whole_rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("id"))
    # stored, so that the shuffles that found the runs leave the disk before the whole texts are shuffled
    runs = tables.stored(
        repeated_runs(docs, length).groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "passages", "whole")).alias("runs")),
        "repeated-runs",
    )
    kind = whole_rows.schema["row"].dataType.simpleString()
    return (
        whole_rows.join(runs, "id", "left")
        .select("row", "runs")
        .mapInArrow(
            _cut(length, as_text),
            f"row {kind}, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}",
        )
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat 50-byte passages of earlier documents, and the
    SHA-256 of what remains."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
