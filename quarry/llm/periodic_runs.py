"""Stretches of text in which the same words come round again and again.

A run is a stretch of words that repeats with some period. Periods can be anything from one word to
a quarter of the text, so each octave of periods is searched apart, over tiles whose length follows
the octave. For periods from ``p`` to ``2p``, word blocks of length ``p`` are compared with what
follows one period later; fingerprints of all blocks make that one array operation. A run of four
periods always holds two such blocks in a row. Where a chain of equal blocks ends, Z-functions of
the words on both sides give the exact place at which the repetition ends.

Tiles don't look at each other. A run that crosses several of them comes out in pieces, which are
brought together by document and period and stitched. Only documents with a chain of blocks are
shuffled; all others pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import rolling, tables

TILE = 64  # blocks in a tile
_PIECE = "struct<period: long, start: long, stop: long>"
_RUN = "struct<start: long, length: long, period: long>"


def z_function(x: Sequence[int]) -> list[int]:
    """For each place in ``x``, how many symbols from there on equal those at the beginning."""
    n = len(x)
    z = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and x[k] == x[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _ahead(x: np.ndarray, at: int, stop: int, octave: int) -> list[int]:
    """By period: how many words from ``at`` on, up to a block, equal those one period later."""
    return z_function(x[at : min(at + 3 * octave, stop)].tolist())


def _behind(x: np.ndarray, at: int, first: int, stop: int, octave: int) -> list[int]:
    """By period: how many words before ``at`` equal those one period later."""
    before = x[max(at - octave, first) : at][::-1].tolist()
    around = x[max(at - octave, first) : min(at + 2 * octave, stop)][::-1].tolist()
    ends = z_function([*before, -1, *around])[len(before) + 1 :]
    # the last word before ``at`` is ``len(before)`` from the end, the one a period later further left
    return [0, *reversed(ends[: len(around) - len(before)])]


def _chains(ranges: rolling.Ranges, bounds: np.ndarray, octave: int) -> tuple[np.ndarray, ...]:
    """Chains of blocks that are repeated one period later, cut at tile borders.

    Returns the period, the first block, the block after the last, and whether the chain begins and
    ends there and not only the tile.
    """
    prints = ranges.windows(octave)
    blocks = len(prints) // octave
    after = np.zeros(blocks * octave, np.uint64)
    after[: len(prints) - octave] = prints[octave : (blocks + 1) * octave]
    block, offset = np.nonzero(after.reshape(blocks, octave) == prints[: blocks * octave : octave, None])
    period = offset + octave
    end = block * octave + period + octave
    row = np.searchsorted(bounds, block * octave, side="right")
    inside = end <= bounds[np.minimum(row, len(bounds) - 1)]
    key = np.sort(period[inside] * (blocks + 2) + block[inside])
    starts, ends = np.ones(len(key), bool), np.ones(len(key), bool)
    starts[1:] = ends[:-1] = np.diff(key) != 1
    pair = ~(starts & ends)
    key, starts, ends = key[pair], starts[pair], ends[pair]
    period, block = np.divmod(key, blocks + 2)
    first = np.flatnonzero(starts | (block % TILE == 0))
    last = np.flatnonzero(ends | (block % TILE == TILE - 1))
    return period[first], block[first], block[last] + 1, starts[first], ends[last]


def _pieces(codes: np.ndarray, bounds: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """Row, period, start and stop of stretches that equal what follows one period later."""
    ranges = rolling.Ranges(codes)
    # small numbers for words make the comparisons of single words cheap
    words = np.unique(codes, return_inverse=True)[1]
    found, whole = [], {}
    octave = 1
    while repeats * octave <= np.diff(bounds).max(initial=0):
        ahead: dict[int, list[int]] = {}
        behind: dict[int, list[int]] = {}
        for period, block, after, begins, ends in zip(*(c.tolist() for c in _chains(ranges, bounds, octave))):
            start, stop = block * octave, after * octave
            row = int(np.searchsorted(bounds, start, side="right")) - 1
            if begins:
                if start not in behind:
                    behind[start] = _behind(words, start, bounds[row], bounds[row + 1], octave)
                start -= behind[start][period]
            if ends:
                if stop not in ahead:
                    ahead[stop] = _ahead(words, stop, bounds[row + 1], octave)
                stop += ahead[stop][period] if period < len(ahead[stop]) else 0
            if not (begins and ends):
                found.append((row, period, start - bounds[row], stop - bounds[row]))
            elif stop - start >= max(shortest - period, (repeats - 1) * period):
                # periods come in rising order, and a larger one of the same stretch is a multiple
                whole.setdefault((row, start - bounds[row], stop + period), (row, period, start - bounds[row], stop - bounds[row]))
        octave *= 2
    found = np.array([*found, *whole.values()], np.int64).reshape(-1, 4)
    return found[np.argsort(found[:, 0], kind="stable")]


def _word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return rolling.words(data, bounds, rolling.SPACES)


def _search(shortest: int, repeats: int, repeating: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the rows that have pieces of runs, with these, or else only the rows without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row")
            for first, stop, data, bounds in rolling.slices(batch.column("text")):
                start, end, of_row = _word_bounds(data, bounds)
                pieces = _pieces(rolling.word_codes(data, start, end), of_row, shortest, repeats)
                count = np.bincount(pieces[:, 0], minlength=stop - first)
                keep = np.flatnonzero((count > 0) == repeating)
                items = pa.StructArray.from_arrays([pa.array(c) for c in pieces[:, 1:].T], ["period", "start", "stop"])
                offsets = np.append(0, np.cumsum(count[keep] if repeating else 0 * keep)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), items)
                yield pa.RecordBatch.from_arrays([rows.take(pa.array(first + keep)), lists], ["row", "pieces"])

    return run


def _stitched(pieces: DataFrame, shortest: int, repeats: int) -> DataFrame:
    """Whole runs of each ``key``, from ``pieces`` with a period, a start and a stop."""
    line = Window.partitionBy("key", "period").orderBy("start", "stop")
    gap = F.coalesce(F.col("start") > F.max("stop").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (
        pieces.withColumn("gap", gap.cast("int"))
        .withColumn("stretch", F.sum("gap").over(line))
        .groupBy("key", "period", "stretch")
        .agg(F.min("start").alias("start"), (F.max("stop") + F.col("period")).alias("stop"))
        .groupBy("key", "start", "stop")
        .agg(F.min("period").alias("period"))
        .withColumn("length", F.col("stop") - F.col("start"))
        .where((F.col("length") >= shortest) & (F.col("length") >= repeats * F.col("period")))
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    )


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, runs = batch.column("row"), batch.column("runs")
        for first, stop, data, bounds in rolling.slices(batch.column("text")):
            start, end, of_row = _word_bounds(data, bounds)
            row, at, length, period = rolling.list_rows(runs, first, stop, "start", "length", "period")
            begin = of_row[row] + at
            kept = rolling.joined_words(data, start, end, of_row, ~rolling.cover(begin + period, begin + length, len(start)))
            columns = [rows.slice(first, stop - first), runs.slice(first, stop - first), pa.array(np.diff(of_row)), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "runs", "n_words", "kept"])


def collapse_runs(docs: DataFrame, text: str = "text", shortest: int = 6, repeats: int = 4) -> DataFrame:
    """Find the periodic runs of every text, and cut each down to its first period.

    Words are separated by spaces and the controls from tab to carriage return, and compared as they
    are. A run has a smallest period, at least ``repeats`` times that length (4 or more) and at least
    ``shortest`` words, and can't be extended. Returns one row per input row: ``row`` (the input row,
    with any extra columns), ``runs`` (start, length and period in words, by start and then period),
    ``n_words`` and ``kept`` (the remaining words, joined by single spaces). Runs may overlap; a word
    goes if any run has it after its first period. A null text has no words. Rows are taken one by
    one, so repeated rows and ids, or null ids, change nothing.
    """
    if repeats < 4:
        raise ValueError("runs of under four periods can slip between the compared blocks")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    search = lambda repeating: rows.mapInArrow(_search(shortest, repeats, repeating), f"row {kind}, pieces array<{_PIECE}>")
    some = tables.stored(search(True).withColumn("key", F.monotonically_increasing_id()), "repeating-texts")
    runs = _stitched(some.select("key", F.inline("pieces")), shortest, repeats)
    none = F.lit(None).cast(f"array<{_RUN}>")
    every = some.join(runs, "key", "left").select("row", "runs").unionAll(search(False).select("row", none))
    return every.select("row", F.coalesce("runs", F.array().cast(f"array<{_RUN}>")).alias("runs"), F.col(f"row.`{text}`").cast("string").alias("text")).mapInArrow(
        _collapse, f"row {kind}, runs array<{_RUN}>, n_words long, kept string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest run, and digests of all runs and of the
    text without their repetitions."""
    # the longest run; of equally long ones the first, and then the one of the smaller period
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return (
        collapse_runs(docs)
        .select("row.doc_id", "runs", "kept", best.alias("best"))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("best.start")).alias("start"),
            "best.length",
            (-F.col("best.period")).alias("period"),
            F.floor(F.expr("1000 * best.length div -best.period")).alias("exponent_milli"),
            digest(F.array_join(lines, "")).alias("runs_sha256"),
            digest(F.col("kept")).alias("collapsed_sha256"),
        )
    )
