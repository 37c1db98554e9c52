"""Approximate nearest neighbours with a hierarchical k-means tree and best-bin-first search.

The tree is fitted on a bounded sample; every vector is then filed in the leaf that it reaches by
going to the closest centre on each level. A query visits leaves in the order in which a priority
queue over the tree's nodes gives them. How many it visits is calibrated: for some queries the true
neighbours are found by brute force over all vectors, and visits are widened until their leaves are
reached often enough. Nearness is the cosine.

Neighbouring leaves stand together on shelves of bounded size. A query first searches its leaves on
the shelf of its nearest leaf. Other shelves then return only vectors that are at least as near as
the last of the best ones found there, so most return none.

Equal vectors are filed once, with the smallest ids that a result can need, so a vector that very
many rows share costs no more than others. Leaves larger than a shelf, and the queries that meet on
one, are split over several tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import tables

BRANCHES = 8
SAMPLE = 20_000
LEAF = 400
TRIALS = 200
_CHUNK = 20_000
_GROUP = ["shelf", "chunk", "block"]
_FOUND = "query_id long, score double, ids array<long>"


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column as unit vectors."""
    if not len(column):
        return np.zeros((0, 1))
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Tree:
    """Node 0 is the root; a node without children is a leaf."""

    centres: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(cls, sample: np.ndarray, leaf: int, seed: int = 2) -> Tree:
        """Split unit vectors by k-means until no node has over ``leaf`` of them."""
        rng = np.random.default_rng(seed)
        centres, children, open_nodes = [sample.mean(axis=0) if len(sample) else np.zeros(1)], [[]], [(0, sample)]
        while open_nodes:
            node, x = open_nodes.pop()
            if len(x) <= max(leaf, BRANCHES):
                continue
            c = x[rng.choice(len(x), BRANCHES, replace=False)]
            for _ in range(12):
                part = (x @ c.T).argmax(axis=1)
                c = np.stack([x[part == i].mean(axis=0) if (part == i).any() else c[i] for i in range(BRANCHES)])
                c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)
            part = (x @ c.T).argmax(axis=1)
            if (part == part[0]).all():
                continue
            for i in range(BRANCHES):
                children[node].append(len(centres))
                open_nodes.append((len(centres), x[part == i]))
                centres.append(c[i])
                children.append([])
        return cls(np.stack(centres), children)

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        out, todo = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            out[rows] = node
            if self.children[node] and len(rows):
                best = (x[rows] @ self.centres[self.children[node]].T).argmax(axis=1)
                todo += [(child, rows[best == i]) for i, child in enumerate(self.children[node])]
        return out

    def shelves(self, sizes: dict[int, int], most: int) -> dict[int, int]:
        """The shelf of each leaf: leaves side by side in the tree, with up to ``most`` vectors
        together unless a single leaf has more."""
        out, shelf, room, todo = {}, 0, most, [0]
        while todo:
            node = todo.pop()
            todo += self.children[node]
            if not self.children[node]:
                size = sizes.get(node, 0)
                if size > room:
                    shelf, room = shelf + 1, most
                out[node] = shelf
                room -= size
        return out

    def visits(self, x: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query, all leaves, best bin first."""

        def walk(near: np.ndarray) -> Iterator[int]:
            queue = [(0.0, 0)]
            while queue:
                _, node = heapq.heappop(queue)
                if not self.children[node]:
                    yield node
                for child in self.children[node]:
                    heapq.heappush(queue, (-near[child], child))

        for start in range(0, len(x), 256):
            for near in x[start : start + 256] @ self.centres.T:
                yield walk(near)


def _vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` of the rows whose vector is whole, finite and not zero."""
    vectors = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~odd & F.exists("v", lambda x: x != 0))


def _nearest(x: np.ndarray, y: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row of ``x``, places and cosines of the ``most`` nearest rows of ``y`` and of all
    that tie with them."""
    for start in range(0, len(x), 256):
        part = x[start : start + 256]
        scores = part @ y.T
        cut = np.partition(scores, -most, axis=1)[:, -most] if len(y) > most else np.full(len(part), -2.0)
        for query, row, least in zip(part, scores, cut):
            near = np.flatnonzero(row >= least - 1e-12)
            yield near, np.einsum("ij,j->i", y[near], query)


def _true_neighbours(distinct: DataFrame, trials: np.ndarray, k: int) -> pa.Table:
    """Trial number and vector of the ``k`` nearest other vectors of each trial query, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = matrix(batch.column("v"))
            found = list(_nearest(trials, y, k + 1))
            near = np.concatenate([n for n, _ in found])
            query = np.repeat(np.arange(len(found)), [len(n) for n, _ in found])
            columns = [pa.array(query), pa.array(np.concatenate([s for _, s in found])), batch.column("v").take(pa.array(near))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "score", "v"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "v")
    found = distinct.select("v").mapInArrow(run, "query long, score double, v array<double>")
    return found.withColumn("n", F.row_number().over(order)).where(f"n > 1 AND n <= {k + 1}").select("query", "v").toArrow()


def _calibrated(tree: Tree, trials: np.ndarray, true: pa.Table, recall: float) -> int:
    """The number of leaves to visit so that a ``recall`` share of true neighbours is in them."""
    if not len(true):
        return 1
    leaves = tree.leaf_of(matrix(true["v"].combine_chunks()))
    wanted = [leaves[true["query"].to_numpy() == i] for i in range(len(trials))]
    places = []
    for walk, own in zip(tree.visits(trials), wanted):
        left = set(own.tolist())
        for n, leaf in enumerate(walk, 1):
            if leaf in left:
                places += [n] * int((own == leaf).sum())
                left.discard(leaf)
            if not left:
                break
    return int(np.sort(places)[min(int(np.ceil(recall * len(places))), len(places)) - 1])


def _dealt(routed: DataFrame, filed: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Split each shelf's vectors into chunks and its queries into blocks of about ``most`` rows, and
    copy both so that every block meets every chunk once."""
    count = lambda rows, name: rows.groupBy("shelf").agg(F.ceil(F.count("*") / most).alias(name))
    sizes = count(filed, "chunks").join(count(routed, "blocks"), "shelf")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    routed = routed.join(sizes, "shelf").withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks")).withColumn("chunk", each("chunks"))
    filed = filed.join(sizes, "shelf").withColumn("chunk", F.pmod(F.xxhash64("v"), "chunks")).withColumn("block", each("blocks"))
    return routed.select(*_GROUP, "query_id", "q", "leaves", "bound"), filed.select(*_GROUP, "leaf", "v", "ids")


def _best(query: np.ndarray, score: np.ndarray, bound: np.ndarray, most: int) -> np.ndarray:
    """Places of each query's ``most`` best scores that reach its bound, and of all that tie with them."""
    order = np.lexsort((-score, query))
    query, score = query[order], score[order]
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else query
    sizes = np.diff(np.append(first, len(query)))
    least = np.maximum(score[first + np.minimum(sizes, most) - 1], bound[query[first]]) if len(query) else score
    return order[score >= np.repeat(least, sizes) - 1e-12]


def _compared(routed: DataFrame, filed: DataFrame, k: int) -> DataFrame:
    """For each query, the best ``k`` candidates of the leaves it visits on each shelf, if they reach its bound."""

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        x, y = matrix(queries["q"].combine_chunks()), matrix(vectors["v"].combine_chunks())
        visits, leaf = queries["leaves"].combine_chunks(), vectors["leaf"].to_numpy()
        asked = np.repeat(np.arange(len(x)), visits.value_lengths().to_numpy(zero_copy_only=False)) if len(x) else np.zeros(0, np.int64)
        wanted = visits.flatten().to_numpy(zero_copy_only=False)
        query, near, score = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for node in np.intersect1d(leaf, wanted):
            own, members = asked[wanted == node], np.flatnonzero(leaf == node)
            for q, (n, s) in zip(own, _nearest(x[own], y[members], k + 1)):
                query.append(np.full(len(n), q))
                near.append(members[n])
                score.append(s)
        query, near, score = map(np.concatenate, (query, near, score))
        kept = _best(query, score, queries["bound"].to_numpy(), k + 1)
        ids = vectors["ids"].take(pa.array(near[kept]))
        return pa.table({"query_id": queries["query_id"].take(pa.array(query[kept])), "score": pa.array(score[kept]), "ids": ids})

    routed, filed = _dealt(routed, filed, _CHUNK)
    found = routed.groupBy(*_GROUP).cogroup(filed.groupBy(*_GROUP)).applyInArrow(compare, _FOUND)
    return found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")


def search(rows: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest rows found for each query.

    Both tables have ``vec_id`` and ``embedding`` (an array of numbers, all of one length). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first and ties by smaller id. A
    row is no candidate for its own id. Vectors that are null, zero, or hold a null, NaN or infinite
    component take no part; a query without candidates has no rows.
    """
    all_vectors = _vectors(rows)
    order = Window.partitionBy("v").orderBy("vec_id")
    ranked = all_vectors.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = tables.stored(ranked.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    total = distinct.count()
    sample = matrix(distinct.select("v", F.element_at("ids", 1).alias("id")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()["v"].combine_chunks())
    tree = Tree.fit(sample, LEAF * len(sample) // max(total, 1))
    asked = _vectors(queries).distinct()
    trials = matrix(asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS).toArrow()["v"].combine_chunks())
    visits = _calibrated(tree, trials, _true_neighbours(distinct, trials, k), recall) if len(trials) and len(sample) else 1
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(shared.value.leaf_of(matrix(batch.column("v"))))
            yield pa.RecordBatch.from_arrays([leaf, *batch.columns], ["leaf", "v", "ids"])

    filed = tables.stored(distinct.mapInArrow(file, "leaf long, v array<double>, ids array<long>"), "filed-vectors")
    # one row for each leaf of a tree whose size the sample bounds
    shelves = tree.shelves({row["leaf"]: row["count"] for row in filed.groupBy("leaf").count().collect()}, _CHUNK)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shelf, leaves, home = [], [], [], []
            for i, walk in enumerate(shared.value.visits(matrix(batch.column("v")))):
                by_shelf = {}
                for leaf, _ in zip(walk, range(visits)):
                    by_shelf.setdefault(shelves[leaf], []).append(leaf)
                at += [i] * len(by_shelf)
                shelf += by_shelf
                leaves += by_shelf.values()
                home += [n == 0 for n in range(len(by_shelf))]
            columns = [c.take(pa.array(at, pa.int64())) for c in (batch.column("vec_id"), batch.column("v"))]
            columns += [pa.array(shelf, pa.int64()), pa.array(leaves, pa.list_(pa.int64())), pa.array(home, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "q", "shelf", "leaves", "home"])

    routed = tables.stored(asked.mapInArrow(route, "query_id long, q array<double>, shelf long, leaves array<long>, home boolean"), "routed-queries")
    places = [(leaf, shelf) for leaf, shelf in shelves.items()]
    filed = filed.join(F.broadcast(rows.sparkSession.createDataFrame(places, "leaf long, shelf long")), "leaf")
    first = _compared(routed.where("home").withColumn("bound", F.lit(-2.0)), filed, k)
    first = tables.stored(first.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "first-neighbours")
    nth = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    bounds = first.withColumn("n", F.row_number().over(nth)).where(F.col("n") == k).select("query_id", F.col("score").alias("bound"))
    others = routed.where("NOT home").join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(-2.0)))
    found = first.unionByName(_compared(others, filed, k).select(*first.columns))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one."""
    rows = tables.read(spark, data_dir, "embeddings")
    return search(rows, rows.where("vec_id % 50 = 0"))
