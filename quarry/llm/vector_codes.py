"""Compression of vectors to one byte for two parts, by product quantization.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest of 16
codebook entries. The codebooks are fitted by k-means over all vectors, in whole numbers, so that a
result doesn't depend on how the rows are spread over tasks.

Looking for the nearest entry, each task lays a grid over the space of a part. The first part that
falls into a cell finds out which entries can be nearest anywhere in that cell: those whose least
distance to the cell is not above another entry's greatest distance to it. That list is remembered,
so later parts in the cell are compared with those few entries only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import tables

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Components from this size on would overflow a sum of squares.
TOO_LARGE = 1 << 15
_CELL_BITS = 10
_CELLS_KEPT = 1 << 16
_BLOCK = 20_000


class Grid:
    """The entries of one codebook that can be nearest to a part, by grid cell."""

    def __init__(self, entries: np.ndarray, cell_bits: int = _CELL_BITS):
        self.entries, self.bits = entries, cell_bits
        self.seen: dict[bytes, int] = {}
        self.open = np.zeros((0, len(entries)), bool)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """Which entries no other entry beats everywhere in the cell."""
        low = (cells << self.bits)[:, None, :]
        high = low + (1 << self.bits) - 1
        below, above = low - self.entries, self.entries - high
        least = np.maximum(np.maximum(below, above), 0)
        most = np.maximum(np.abs(below), np.abs(above))
        return (least**2).sum(axis=2) <= (most**2).sum(axis=2).min(axis=1, keepdims=True)

    def _rows(self, cells: np.ndarray) -> np.ndarray:
        """The number of each cell in ``open``, after adding those that are new."""
        keys = [cell.tobytes() for cell in cells]
        if len(self.seen) > _CELLS_KEPT:
            self.seen, self.open = {}, self.open[:0]
        new = [i for i, key in enumerate(keys) if key not in self.seen]
        if new:
            self.seen.update((keys[i], len(self.open) + n) for n, i in enumerate(new))
            self.open = np.concatenate([self.open, self._candidates(cells[new])])
        return np.array([self.seen[key] for key in keys], np.int64)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equally near ones, and its squared distance."""
        cells = parts >> self.bits
        whole = np.ascontiguousarray(cells).view(f"V{cells.itemsize * cells.shape[1]}").ravel()
        _, first, cell = np.unique(whole, return_index=True, return_inverse=True)
        rows = self._rows(cells[first])
        row, entry = np.nonzero(self.open[rows[cell]])
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, starts)
        hit = np.flatnonzero(distance == least[row])
        return entry[hit[np.searchsorted(row[hit], np.arange(len(parts)))]], least


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with their vectors as an array of rows, parts and components."""
    for batch in batches:
        for at in range(0, len(batch), _BLOCK):
            some = batch.slice(at, _BLOCK)
            values = some.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            yield some, values.reshape(len(some), parts, -1)


def _sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part and entry, how many vectors are nearest to it, and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(book) for book in books]
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for _, x in _blocks(batches, len(books)):
            for part, grid in enumerate(grids):
                code, _ = grid.nearest(x[:, part])
                np.add.at(totals[part, :, 1:], code, x[:, part])
                totals[part, :, 0] += np.bincount(code, minlength=len(grid.entries))
        part, entry, place = np.nonzero(totals)
        columns = (part, entry, place, totals[part, entry, place])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "place", "total"])

    return run


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vectors``, as an array of parts, entries and components.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers of one length. The codebooks start from
    the vectors with the smallest ids; in each round every entry moves to the mean, rounded down, of
    the parts nearest to it. Entries without parts stay. One scan for each round; what comes back to
    the driver is one row for each component of the codebooks.
    """
    first = vectors.orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    size = len(first[0].vector) // parts if first else 1
    books = np.array([r.vector for r in first], np.int64).reshape(-1, parts, size).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        found = vectors.mapInArrow(_sums(books), "part long, entry long, place long, total long")
        # sums of all rows can pass 64 bits
        found = found.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        totals: dict[tuple[int, int], dict[int, Decimal]] = {}
        for part, entry, place, total in found.collect():
            totals.setdefault((part, entry), {})[place] = total
        for (part, entry), total in totals.items():
            books[part, entry] = [int(total.get(i + 1, 0)) // int(total[0]) for i in range(books.shape[2])]
    return books


def _encode(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(book) for book in books]
        for batch, x in _blocks(batches, len(books)):
            found = [grid.nearest(x[:, part]) for part, grid in enumerate(grids)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            columns = [batch.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "code", "error"])

    return run


def compress(
    vectors: DataFrame,
    vector: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Replace every vector by one byte for each of its parts.

    Components are multiplied by ``scale`` and rounded down first. Returns a DataFrame with ``row``
    (the input row, with any extra columns), ``code`` (entry numbers, one byte for each part) and
    ``error`` (squared distance between the vector and what its code stands for), and the codebooks.

    Left out are null and empty vectors, those with null or non-finite components, and those with a
    component of ``TOO_LARGE`` or more. So are vectors that differ in length from the one with the
    smallest id, as they can't share its codebooks. Of rows with one id, those with the smaller
    vector come first. The length must be a multiple of ``parts``; ``entries`` is 256 at most.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte can tell apart 1 to 256 entries")
    x = F.col(f"`{vector}`")
    fits = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < TOO_LARGE)) & (F.size(x) > 0)
    kept = vectors.where(x.isNotNull() & fits).select(
        F.struct(*(F.col(f"`{c}`") for c in vectors.columns)).alias("row"),
        F.col("vec_id").cast("long"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("vector"),
    )
    kept = tables.stored(kept, "whole-number-vectors")
    first = kept.orderBy("vec_id", "vector").select(F.size("vector")).first()
    length = first[0] if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size("vector") == length)
    books = fit(kept.select("vec_id", "vector"), parts, entries, rounds)
    kind = kept.schema["row"].dataType.simpleString()
    return kept.select("row", "vector").mapInArrow(_encode(books), f"row {kind}, code binary, error long"), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of all with its label, and a digest of the
    codebooks."""
    vectors = tables.read(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, books = compress(vectors)
    coded = tables.stored(coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, books.ravel()))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256")
    )
