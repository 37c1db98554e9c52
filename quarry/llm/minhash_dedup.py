"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's set is its distinct shingles, runs of a given number of words. Documents with equal sets
form a class, and only one of each class goes on. Its sketch has 128 places, filled in rounds: a round throws each shingle
into one hashed place, and a place keeps the least value of the first round that reached it. From
round 128 on, round i puts all shingles into place i - 128, so that no place stays empty. Two sets
agree in a place with a probability of their similarity, with the concentration of independent
hashes. Sets that agree in all 4 places of one of 32 bands share a bucket; at a similarity of 0.8
all bands fail together for one pair in 20 million.

Large buckets are not expanded into pairs. Every bucket has a leader, its most connected member. A
document is first compared on full sets with at most two of its buckets' leaders, if the sketches
are alike. Where members are still apart from the rest of their bucket, sketches are compared within
tasks and join the documents that may be linked into groups. Each group is then compared on full sets,
again within tasks. A task returns at most one row for each document it has, not one for each pair;
a group that is too large for a task is dealt out so that any two blocks of it meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import rolling, tables
from quarry.llm.components import components

PLACES, BANDS = 128, 32
# Places that must agree before two members of a bucket are compared in full. Pairs of similarity
# 0.8 agree in 102 on average, and in fewer than 70 once in over 10**10 cases.
_LEAST_PLACES = 70
_PAIRS = "a long, b long, places long"
# Documents of a group, and shingles in them, that make up a block. A task holds two blocks at a time.
_BLOCK_DOCS, _BLOCK_SHINGLES = 1000, 1 << 20
_SALTS = np.random.default_rng(9).integers(0, 1 << 63, 2 * PLACES, dtype=np.uint64)


def shingles(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``length``-word shingles of each text, sorted within it, and each text's bounds among
    them."""
    data = rolling.lower_ascii(data)
    start, stop, rows = rolling.words(data, bounds, rolling.SPACES)
    ranges = rolling.Ranges(rolling.word_codes(data, start, stop))
    all_windows = ranges.windows(length)
    sets = []
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= length:
            x = np.sort(all_windows[a : b - length + 1])
            sets.append(x[np.append(True, x[1:] != x[:-1])])
        else:
            sets.append(ranges.of(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def sketch(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``PLACES`` numbers for each set; an empty set has zeros."""
    n = len(bounds) - 1
    out = np.zeros(n * PLACES, np.uint64)
    row = np.repeat(np.arange(n), np.diff(bounds))
    for i in range(2 * PLACES):
        if not len(values):
            break
        h = rolling.mix(values ^ _SALTS[i])
        place = (h & np.uint64(PLACES - 1)).astype(np.int64) if i < PLACES else i - PLACES
        at = row * PLACES + place
        fresh = out[at] == 0
        at, h = at[fresh], h[fresh] | np.uint64(1)
        order = np.argsort(at, kind="stable")
        at, h = at[order], h[order]
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else at
        if len(first):
            out[at[first]] = np.minimum.reduceat(h, first)
        unfilled = (out.reshape(n, PLACES) == 0).any(axis=1)
        if not unfilled.all():
            left = unfilled[row]
            row, values = row[left], values[left]
    return out.reshape(n, PLACES)


def _sketched(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop, data, bounds in rolling.slices(batch.column("text")):
                values, ends = shingles(data, bounds, shingle)
                places = sketch(values, ends)
                bands = places.reshape(-1, BANDS, PLACES // BANDS)
                keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(bands.shape[2]):
                    keys = rolling.mix(keys * np.uint64(31) ^ bands[:, :, i])
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(rolling.mix(values ^ salt))]) for salt in _SALTS[:2]]
                marks = [np.diff(s[ends]).view(np.int64) for s in sums]
                coarse = (places >> np.uint64(20)).astype(np.uint8)
                n = stop - first
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, n),
                        pa.array(np.diff(ends)),
                        *map(pa.array, marks),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
                        pa.array([x.tobytes() for x in coarse], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "mark1", "mark2", "bands", "sketch"],
                )

    return run


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches agree in enough places, and in how many."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PLACES) for c in ("sketch_a", "sketch_b"))
        places = (x == y).sum(axis=1)
        pairs = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(places)], ["a", "b", "places"])
        yield pairs.filter(pa.array(places >= _LEAST_PLACES))


def _linked(similarity: int, shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs whose texts' full sets have at least ``similarity`` percent in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 100):
                part = batch.slice(i, 100)
                (x, at), (y, to) = (
                    shingles(data, bounds, shingle)
                    for c in ("text_a", "text_b")
                    for _, _, data, bounds in rolling.slices(part.column(c), 1 << 40)
                )
                common = np.array(
                    [len(np.intersect1d(x[at[k] : at[k + 1]], y[to[k] : to[k + 1]], assume_unique=True)) for k in range(part.num_rows)]
                )
                union = np.diff(at) + np.diff(to) - common
                yield part.select(["a", "b"]).filter(pa.array((100 * common >= similarity * union) & (common > 0)))

    return run


def _dealt(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Rows of each group side by side under one ``pair``, or under one for any two of its ``blocks``."""
    mine, other = F.pmod(F.xxhash64("id"), "blocks"), F.col("other")
    rows = rows.withColumn("blocks", blocks.cast("long"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumn("pair", F.xxhash64(group, F.least(mine, other), F.greatest(mine, other))).drop("blocks", "other", group)
    return rows.repartition("pair").sortWithinPartitions("pair")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``pair``, which may go on in the next batch."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        pair = batch.column("pair").to_numpy()
        if held and pair[0] != last:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        cuts = [0, *(np.flatnonzero(pair[1:] != pair[:-1]) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)]).combine_chunks()
            held = []
        held.append(batch.slice(cuts[-1]))
        last = pair[-1]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _joined(close: Callable[[pa.Table, np.ndarray], Iterator[np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join rows of different parts that are ``close``: each such row's id, and one id for all that
    are joined. ``close`` tells for each of the given rows which rows of the group are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            ids = group["id"].to_numpy()
            _, part = np.unique(group["part"].to_numpy(), return_inverse=True)
            apart = np.flatnonzero(part != np.bincount(part).argmax())
            if not len(apart):
                continue
            root, met = np.arange(len(ids)), np.zeros(len(ids), bool)
            for i, near in zip(apart, close(group, apart)):
                near = near & (part != part[i])
                if near.any():
                    near[i] = True
                    met |= near
                    joined = np.zeros(len(ids), bool)
                    joined[root[near]] = True
                    root[joined[root]] = i
            if met.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[met]), pa.array(ids[root[met]])], ["a", "b"])

    return run


def _close_sketches(group: pa.Table, rows: np.ndarray) -> Iterator[np.ndarray]:
    places = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(-1, PLACES).T.copy()
    for i in rows:
        yield (places == places[:, i : i + 1]).sum(axis=0, dtype=np.uint8) >= _LEAST_PLACES


def _close_sets(similarity: int, shingle: int) -> Callable[[pa.Table, np.ndarray], Iterator[np.ndarray]]:
    def close(group: pa.Table, rows: np.ndarray) -> Iterator[np.ndarray]:
        _, _, data, bounds = next(rolling.slices(group["text"].chunk(0), 1 << 40))
        values, ends = shingles(data, bounds, shingle)
        size = np.diff(ends)
        _, column, count = np.unique(values, return_inverse=True, return_counts=True)
        shared = count[column] > 1
        column, row = (np.cumsum(count > 1) - 1)[column[shared]], np.repeat(np.arange(len(size)), size)[shared]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        common = np.zeros((len(rows), len(size)))
        width = min(int((count > 1).sum()), 1024)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, width or 1):
            a, b = np.searchsorted(column, [low, low + width])
            has = np.zeros((len(size), width), np.float32)
            has[row[a:b], column[a:b] - low] = 1
            common += has[rows] @ has.T
        for i, both in zip(rows, common):
            yield (100 * both >= similarity * (size[i] + size - both)) & (both > 0)

    return close


def _ordered(a: str, b: str) -> tuple[Column, Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: int, shingle: int) -> DataFrame:
    """Those pairs whose full sets have at least ``similarity`` percent in common.

    The texts travel, as they are smaller than their sets.
    """
    pairs = tables.stored(pairs.distinct(), "near-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = tables.stored(texts.join(ids, "doc_id"), "near-texts")
    side = lambda c: needed.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return tables.stored(both.mapInArrow(_linked(similarity, shingle), "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, similarity: int = 80, shingle: int = 5) -> DataFrame:
    """Components of documents whose sets of shingles have ``similarity`` percent in common.

    Words are separated by spaces and the controls from tab to carriage return; A-Z are
    lower-cased. A shingle has ``shingle`` words; a text with fewer is one shingle. Returns
    ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable) for each row of
    ``docs``. Null, empty and wordless texts are linked with nothing. Rows that share an id are one
    document in the graph. A row without an id is left alone and has no component.
    """
    texts = tables.identified_texts(docs)
    all_rows = tables.stored(
        texts.mapInArrow(_sketched(shingle), "doc_id long, n_shingles long, mark1 long, mark2 long, bands array<long>, sketch binary"), "sketches"
    )
    rows = all_rows.where("doc_id IS NOT NULL AND n_shingles > 0")
    marks = ["mark1", "mark2"]
    classes = tables.stored(
        rows.groupBy(*marks).agg(F.min("doc_id").alias("id"), F.min_by(F.struct("bands", "sketch", "n_shingles"), "doc_id").alias("of")), "set-classes"
    )
    members = classes.select("id", F.explode("of.bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = tables.stored(members.join(sizes, "bucket"), "buckets")
    known = members.groupBy("id").agg(F.sum("size").alias("known"))
    leaders = members.join(known, "id").groupBy("bucket").agg(F.max(F.struct("known", (-F.col("id")).alias("minus"))).alias("leader"))
    star = members.join(leaders, "bucket").select("id", "leader.known", (-F.col("leader.minus")).alias("leader")).where("id <> leader").distinct()
    sketches = lambda c: classes.select(F.col("id").alias(c), F.col("of.sketch").alias(f"sketch_{c}"))
    known = star.select("leader", "known").distinct().withColumnRenamed("leader", "b")
    near = star.select(F.col("id").alias("a"), F.col("leader").alias("b")).join(sketches("a"), "a").join(sketches("b"), "b")
    near = near.mapInArrow(_alike, _PAIRS).join(known, "b")
    # each member meets its most connected leader and the one most like it
    first = near.groupBy("a").agg(
        F.array(F.max_by("b", F.struct("known", "b")), F.max_by("b", F.struct("places", "b"))).alias("b")
    ).select("a", F.explode("b").alias("b"))
    links = _confirmed(first.select(*_ordered("a", "b")), texts, similarity, shingle)

    # buckets whose members are still in several parts
    known = tables.stored(components(links), "near-parts")
    part = F.coalesce("component", "id").alias("part")
    parts = members.join(known, "id", "left").select("bucket", "size", "id", part)
    several = parts.groupBy("bucket").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most").select("bucket")
    parts = parts.join(several, "bucket").join(classes.select("id", "of.sketch"), "id")
    alike = _dealt(parts, "bucket", F.ceil(F.col("size") / _BLOCK_DOCS)).mapInArrow(_joined(_close_sketches), "a long, b long")
    groups = tables.stored(components(alike).withColumnRenamed("component", "group"), "alike-groups")
    sizes = groups.join(classes.select("id", "of.n_shingles"), "id").groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / _BLOCK_DOCS, F.sum("n_shingles") / _BLOCK_SHINGLES)).alias("size")
    )
    groups = groups.join(sizes, "group").join(known, "id", "left").select("group", "size", "id", part)
    apart = _dealt(groups.join(texts.withColumnRenamed("doc_id", "id"), "id"), "group", F.col("size"))
    links = links.unionByName(apart.mapInArrow(_joined(_close_sets(similarity, shingle)), "a long, b long"))

    same = rows.join(classes.select(*marks, "id"), marks).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    found = components(links.unionByName(same)).withColumnRenamed("id", "doc_id")
    return all_rows.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, similarity: int = 80, shingle: int = 5) -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their component, or no id."""
    gone = near_duplicates(docs, similarity, shingle).where("doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by 4-word shingles; the first document of each is kept."""
    found = near_duplicates(tables.read(spark, data_dir, "documents"), shingle=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
