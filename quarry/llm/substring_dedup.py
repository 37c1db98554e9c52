"""Removal of long word sequences that earlier documents hold, by level-wise doubling.

A window of ``window`` words repeats if its word sequence also starts in a document with a smaller
id. The first level compares half-length windows: those that no other document has are done. Only
around the rest are windows of twice that length, the full one, compared. Both levels count with
partial aggregation, so a passage that very many documents share is one row for each task, and
the joins back to the documents can be split where one key is hot.

On the first level one row stands for a run of neighbouring windows that contain the same least
half-length window (see ``rolling.grouped_windows``). If an earlier document has the run's whole
text, all its windows repeat and need no second level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import rolling, tables

_RUNS = "doc_id long, start long, windows long, half long, whole long"
_KEY = ["half", "whole"]


def _word_ranges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, rolling.Ranges]:
    start, stop, rows = rolling.words(data, bounds, rolling.SPACES)
    return start, stop, rows, rolling.Ranges(rolling.word_codes(data, start, stop))


def _first_level(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, _, data, bounds in rolling.slices(batch.column("text")):
                _, _, rows, ranges = _word_ranges(data, bounds)
                start, count, half, whole = rolling.grouped_windows(ranges, rows, window)
                row = np.searchsorted(rows, start, side="right") - 1
                columns = (ids[first + row], start - rows[row], count, half.view(np.int64), whole.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "windows", "half", "whole"])

    return run


def _second_level(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every full-length window of the listed runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, stop, data, bounds in rolling.slices(batch.column("text")):
                _, _, rows, ranges = _word_ranges(data, bounds)
                row, start, count, half = rolling.list_rows(batch.column("runs"), first, stop, "start", "windows", "half")
                begin = rows[row] + start
                fits = begin + count + window - 1 <= rows[row + 1]  # not so for a run of another row with this id
                row, count, half, begin = row[fits], count[fits], half[fits], begin[fits]
                ends = np.cumsum(count)
                at = np.repeat(begin - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
                row = np.repeat(row, count)
                columns = (
                    ids[first + row],
                    at - rows[row],
                    np.ones(len(at), np.int64),
                    np.repeat(half, count),
                    ranges.of(at, at + window).view(np.int64),
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "windows", "half", "whole"])

    return run


def _with_first(runs: DataFrame) -> DataFrame:
    """Add the first document that has each run's text, and whether the texts that share its
    half-length window differ; runs whose half no other document has are left out."""
    half = Window.partitionBy("half")
    found = (
        runs.groupBy(*_KEY)
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .withColumn("differ", F.min("whole").over(half) < F.max("whole").over(half))
        .withColumn("shared", F.min("first").over(half) < F.max("last").over(half))
        .where("shared AND (differ OR first < last)")
        .drop("last", "shared")
    )
    return runs.join(found, _KEY)


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id.

    Each row is ``doc_id``, ``start`` (number of the first window's first word), ``windows`` (how
    many start there, one word apart) and ``whole`` (fingerprint of the words they cover).
    """
    texts = tables.identified_texts(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")
    level = tables.stored(_with_first(texts.mapInArrow(_first_level(window), _RUNS)), "half-windows")
    extend = (
        level.where("doc_id = first AND differ")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows", "half")).alias("runs"))
    )
    full = tables.stored(texts.join(extend, "doc_id").mapInArrow(_second_level(window), _RUNS), "full-windows")
    columns = ["doc_id", "start", "windows", "whole"]
    firsts = full.groupBy(*_KEY).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return level.where("doc_id > first").select(columns).unionByName(
        full.join(firsts, _KEY).where("doc_id > first").select(columns)
    )


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            for first, stop, data, bounds in rolling.slices(rows.field("text")):
                start, end, of_row, ranges = _word_ranges(data, bounds)
                row, at, count, whole = rolling.list_rows(batch.column("runs"), first, stop, "start", "windows", "whole")
                begin = of_row[row] + at
                last = begin + count + window - 1
                fits = last <= of_row[row + 1]
                begin, last, whole = begin[fits], last[fits], whole[fits]
                true = ranges.of(begin, last).view(np.int64) == whole if len(begin) else np.zeros(0, bool)
                gone = rolling.cover(begin[true], last[true], len(start))
                # every kept word with the byte after it, which becomes a space
                size = end[~gone] - start[~gone] + 1
                ends = np.concatenate([[0], np.cumsum(size)])
                take = np.repeat(start[~gone] - ends[:-1], size) + np.arange(ends[-1])
                text = np.append(data, 0)[take].astype(np.uint8)
                text[ends[1:] - 1] = 0x20
                text = text.tobytes()
                kept = np.concatenate([[0], np.cumsum(~gone)])[of_row]
                at = ends[kept]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.slice(first, stop - first),
                        pa.array(np.diff(of_row).astype(np.int64)),
                        pa.array(np.diff(of_row) - np.diff(kept)),
                        pa.array([text[a : max(a, b - 1)].decode() for a, b in zip(at[:-1], at[1:])], pa.string()),
                    ],
                    ["row", "n_words", "n_removed", "kept"],
                )

    return run


def remove_repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word covered by a window whose words also start in a document with a smaller id.

    Words are separated by spaces and the controls from tab to carriage return, and compared as
    they are. Returns one row per input row: ``row`` (the input row, with any extra columns),
    ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined by single spaces). Windows
    are judged on the input, not on what is left. A null text has no words. Rows without an id lose
    nothing and take nothing from others; rows that share an id do not count against each other.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("id"))
    runs = (
        repeated_windows(docs, window)
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_list(F.struct("start", "windows", "whole")).alias("runs"))
    )
    kind = rows.schema["row"].dataType.simpleString()
    return (
        rows.join(runs, "id", "left")
        .select("row", "runs")
        .mapInArrow(_cut(window), f"row {kind}, n_words long, n_removed long, kept string")
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in 50-word windows of earlier documents, and the
    SHA-256 of the words that remain."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_windows(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
