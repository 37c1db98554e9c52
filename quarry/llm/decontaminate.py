"""Benchmark decontamination with suffix arrays over the training documents.

Documents are searched where they lie, with no shuffle. Each task sorts the suffixes of its
documents' word sequences, a shard at a time, and looks up every suffix of every benchmark item in
that order by binary search. Suffixes that start with two words which no item has side by side
can't match and are left out of the sort. Runs of matching windows join to the longest verbatim
matches, which are reported with their places.

The benchmark is read in blocks of bounded size, each broadcast with one pass over the documents;
passes follow each other within the same tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import rolling, tables

_MATCHES = "array<struct<item:string,start:bigint,words:bigint>>"
_MATCH = pa.struct([("item", pa.string()), ("start", pa.int64()), ("words", pa.int64())])


def _codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the lower-cased words, and each row's bounds among them."""
    data = rolling.lower_ascii(data)
    start, stop, rows = rolling.words(data, bounds, rolling.SYMBOLS)
    return rolling.word_codes(data, start, stop), rows


def _suffixes(codes: np.ndarray, end: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The first ``depth`` words of the suffixes at ``at`` as byte strings, which sort word by
    word; ``end`` is where each suffix's text ends."""
    place = at[:, None] + np.arange(depth)
    inside = place < end[:, None]
    keys = np.where(inside, codes[np.minimum(place, len(codes) - 1)], 0).astype(">u8")
    return np.ascontiguousarray(keys).view(f"S{8 * depth}").ravel()


def _pairs(codes: np.ndarray) -> np.ndarray:
    return rolling.mix(codes[:-1] * np.uint64(3) + codes[1:])


class _Block:
    """The windows of some benchmark items, ready for lookup."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        column = pa.array([text for _, text in items], pa.string())
        self.names = np.array([name for name, _ in items], object)
        self.window = window
        keys, item, offset, size, starts, singles = [], [], [], [], [], []
        for first, _, data, bounds in rolling.slices(column):
            codes, rows = _codes(data, bounds)
            for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
                if a == b:
                    continue
                at = np.arange(a, max(a + 1, b - window + 1))
                keys.append(_suffixes(codes, np.full(len(at), b), at, window))
                item.append(np.full(len(at), first + i))
                offset.append(at - a)
                size.append(np.full(len(at), min(window, b - a)))
                if b - a == 1:
                    singles.append(codes[a])
                else:
                    starts.append(_pairs(codes[a:b]))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.keys, self.item, self.offset, self.size = join(keys, f"S{8 * window}"), join(item, np.int64), join(offset, np.int64), join(size, np.int64)
        self.pairs, self.singles = np.unique(join(starts, np.uint64)), np.unique(np.array(singles, np.uint64))
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.pairs >> np.uint64(44)] = True

    def matches(self, codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest matches as item, first word and number of words, in the order of first words."""
        none = (np.zeros(0, np.int64),) * 3
        if not len(codes) or not len(self.keys):
            return none
        pairs = _pairs(codes)
        at = np.flatnonzero(self.likely[pairs >> np.uint64(44)])
        at = at[np.isin(pairs[at], self.pairs)]
        if len(self.singles):
            at = np.union1d(at, np.flatnonzero(np.isin(codes, self.singles)))
        if not len(at):
            return none
        end = rows[np.searchsorted(rows, at, side="right")]
        suffixes = _suffixes(codes, end, at, self.window)
        order = np.argsort(suffixes, kind="stable")
        suffixes, at, end = suffixes[order], at[order], end[order]
        low = np.searchsorted(suffixes, self.keys)
        high = np.searchsorted(suffixes, self.keys, side="right")
        for i in np.flatnonzero(self.size < self.window):  # a short item is a prefix of suffixes
            high[i] = np.searchsorted(suffixes, self.keys[i].ljust(8 * self.window, b"\xff"), side="right")
        count = high - low
        if not count.any():
            return none
        which = np.repeat(np.arange(len(count)), count)
        place = at[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        item, diagonal, size = self.item[which], place - self.offset[which], self.size[which]
        order = np.lexsort((place, diagonal, item))
        item, diagonal, place, size = item[order], diagonal[order], place[order], size[order]
        new = np.append(True, (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (place[1:] != place[:-1] + 1))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(item)) - 1
        words = place[last] + size[last] - place[first]
        order = np.argsort(place[first], kind="stable")
        return item[first][order], place[first][order], words[order]


def _search(block: _Block) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, before = batch.column("row"), batch.column("matches")
            for first, stop, data, bounds in rolling.slices(rows.field("text"), 2 << 20):
                codes, of_row = _codes(data, bounds)
                item, start, words = block.matches(codes, of_row)
                row = np.searchsorted(of_row, start, side="right") - 1
                hit = rolling.cover(start, start + words, len(codes)) if len(start) else np.zeros(len(codes), bool)
                found = pa.StructArray.from_arrays(
                    [pa.array(block.names[item], pa.string()), pa.array(start - of_row[row]), pa.array(words)], fields=list(_MATCH)
                )
                ends = np.searchsorted(row, np.arange(stop - first + 1))
                found = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found)
                old = before.slice(first, stop - first)
                if len(old.flatten()):  # matches of an earlier block of items
                    found = pa.array([a + b for a, b in zip(old.to_pylist(), found.to_pylist())], pa.list_(_MATCH))
                    hit = np.zeros(len(codes), bool)
                    row, start, words = rolling.list_rows(found, 0, len(found), "start", "words")
                    hit = rolling.cover(of_row[row] + start, of_row[row] + start + words, len(codes))
                total = np.concatenate([[0], np.cumsum(hit)])[of_row]
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(first, stop - first), found, pa.array(np.diff(of_row).astype(np.int64)), pa.array(np.diff(total))],
                    ["row", "matches", "n_words", "n_hit"],
                )

    return run


def find_benchmark(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """Find verbatim runs of ``window`` or more benchmark words in documents.

    Words are runs of letters and digits, A-Z lower-cased. An item with fewer words, but not none,
    has to occur whole. ``items`` needs ``item_id`` and ``text``; they are read in blocks of about
    ``block_bytes``. Returns one row per document: ``row`` (the input row, with any extra columns),
    ``matches`` (item, first word and number of words of each longest match), ``n_words`` and
    ``n_hit`` (words inside a match). Null texts have no words; a match with an item that has no id
    counts like any other, and its item is null.
    """
    items = items.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.expr(f"cast(array() as {_MATCHES})").alias("matches")
    )
    kind = found.schema["row"].dataType.simpleString()
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        found = found.select("row", "matches").mapInArrow(
            _search(_Block([(r.item_id, r.text) for r in part], window)),
            f"row {kind}, matches {_MATCHES}, n_words long, n_hit long",
        )
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat 10 or more consecutive benchmark words, and from which
    items; the item ids, sorted and joined by commas, are given as SHA-256. Items without an id count
    as words only."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, tables.read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_compact(F.array_distinct("matches.item")))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
