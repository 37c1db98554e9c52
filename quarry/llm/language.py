"""Language identification with a small byte-level convolutional network.

A text is cut into windows of 256 bytes. Filters over 2, 3 and 4 bytes slide over each window, each
filter's largest response is kept, and a softmax layer turns these into language probabilities,
which are averaged over the text. Training runs in numpy on a bounded sample of labelled texts;
prediction covers every byte. As inputs are bytes, a filter is a sum of table rows, and pairs of
bytes share one row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import rolling, tables

WINDOW = 256
FILTERS = 8
WIDTHS = (2, 3, 4)
UNKNOWN = "und"


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts, the last of each filled with spaces, and their bounds by text."""
    count = -(-np.diff(bounds) // WINDOW)
    ends = np.concatenate([[0], np.cumsum(count)])
    out = np.full(ends[-1] * WINDOW, 0x20, np.uint8)
    out[np.repeat(ends[:-1] * WINDOW - bounds[:-1], np.diff(bounds)) + np.arange(bounds[0], bounds[-1])] = data
    return out.reshape(-1, WINDOW), ends


@dataclass
class Network:
    """Filters as one table of 256 rows for each byte place, and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]  # one for each width: place, byte, filter
    layer: np.ndarray  # features and a constant, by language

    @classmethod
    def new(cls, languages: list[str], seed: int = 4) -> Network:
        rng = np.random.default_rng(seed)
        made = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        return cls(languages, made, np.zeros((len(WIDTHS) * FILTERS + 1, len(languages)), np.float32))

    def responses(self, x: np.ndarray) -> list[np.ndarray]:
        """Response of every filter at every place, by width."""
        n = WINDOW - max(WIDTHS) + 1
        return [sum(t[i][x[:, i : i + n]] for i in range(len(t))) for t in self.tables]

    def step(self, x: np.ndarray, y: np.ndarray, rate: float, moments: list[np.ndarray]) -> None:
        """One descent step on windows ``x`` of languages ``y``, scaled by past gradients."""
        z = self.responses(x)
        top = [r.argmax(axis=1) for r in z]
        features = np.concatenate([np.take_along_axis(r, t[:, None], 1)[:, 0] for r, t in zip(z, top)], axis=1)
        h = np.column_stack([np.maximum(features, 0), np.ones(len(x), np.float32)])
        p = softmax(h @ self.layer)
        p[np.arange(len(x)), y] -= 1
        p /= len(x)
        back = (p @ self.layer[:-1].T) * (features > 0)
        grads = [h.T @ p]
        for k, t in enumerate(self.tables):
            g = np.zeros_like(t)
            for i in range(len(t)):
                byte = np.take_along_axis(x, top[k] + i, 1)
                np.add.at(g[i], (byte, np.arange(FILTERS)), back[:, k * FILTERS : (k + 1) * FILTERS])
            grads.append(g)
        for value, g, m in zip([self.layer, *self.tables], grads, moments):
            m *= 0.98
            m += 0.02 * g * g
            value -= rate * g / (np.sqrt(m) + 1e-4)

    def compiled(self) -> Callable[[np.ndarray], np.ndarray]:
        """A fast form of the network: one lookup for each pair of bytes, and one for the next."""
        two, three, four = self.tables
        pair = lambda a, b: (a[:, None] + b[None]).reshape(65536, FILTERS)
        head = np.concatenate([pair(*two), pair(*three[:2]), pair(*four[:2])], axis=1)
        tail = np.concatenate([np.repeat(three[2], 256, axis=0), pair(*four[2:])], axis=1)
        n = WINDOW - max(WIDTHS) + 1

        def run(x: np.ndarray) -> np.ndarray:
            pairs = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
            z = head[pairs[:, :n]]
            z[:, :, FILTERS:] += tail[pairs[:, 2 : n + 2]]
            h = np.maximum(z.max(axis=1), 0)
            return softmax(h @ self.layer[:-1] + self.layer[-1])

        return run


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], steps: int = 900, seed: int = 4) -> Network:
    """Fit a network on windows of labelled texts, drawn evenly over languages and texts."""
    languages = sorted(set(labels))
    column = pa.array(texts, pa.string())
    parts, owner = [np.zeros((0, WINDOW), np.uint8)], [np.zeros(0, np.int64)]
    for first, _, data, bounds in rolling.slices(column):
        x, ends = windows(data, bounds)
        parts.append(x)
        owner.append(first + np.repeat(np.arange(len(ends) - 1), np.diff(ends)))
    x, owner = np.concatenate(parts), np.concatenate(owner)
    y = np.searchsorted(languages, labels)[owner] if len(owner) else owner
    network, rng = Network.new(languages, seed), np.random.default_rng(seed)
    if len(languages) < 2 or not len(x):
        return network
    weight = 1 / np.bincount(owner)[owner]
    weight /= np.bincount(y, weight)[y]
    moments = [np.zeros_like(v) for v in [network.layer, *network.tables]]
    chosen = rng.choice(len(x), (steps, 96), p=weight / weight.sum())
    for i, rows in enumerate(chosen):
        network.step(x[rows], y[rows], 0.03 * (1 - i / steps), moments)
    return network


def fit(docs: DataFrame, usable: Column, most: int = 400) -> Network:
    """Train on at most ``most`` texts of each language, the first by a hash of their ids.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. The ids are chosen without reading texts.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where(usable & F.col("lang").isNotNull())
        .select("doc_id", "lang", F.row_number().over(order).alias("n"))
        .where(F.col("n") <= most)
        .select("doc_id", "lang")
    )
    rows = docs.select("doc_id", "text", "lang").where("text IS NOT NULL").join(F.broadcast(chosen), ["doc_id", "lang"])
    rows = rows.orderBy("doc_id", "text").toArrow()
    return train(rows["text"].to_pylist(), rows["lang"].to_pylist())


def predict(docs: DataFrame, network: Network) -> DataFrame:
    """The likeliest language of every whole text.

    Returns one row per input row: ``row`` (the input row, with any extra columns), ``lang_pred``
    and ``score``, its probability. Texts that are null or have no letter, and all texts if the
    network knows no language, are ``und`` with score 0. Only ``text`` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        model, names = network.compiled(), np.array([*network.languages, UNKNOWN], object)
        for batch in batches:
            rows, lettered = batch.column("row"), batch.column("lettered").to_numpy(zero_copy_only=False)
            for first, stop, data, bounds in rolling.slices(rows.field("text")):
                x, ends = windows(data, bounds)
                known = len(network.languages)
                total = np.zeros((len(x) + 1, known))
                for i in range(0, len(x) if known else 0, 32):
                    total[i + 1 : i + 33] = model(x[i : i + 32])
                total = np.cumsum(total, axis=0)
                mean = (total[ends[1:]] - total[ends[:-1]]) / np.maximum(np.diff(ends), 1)[:, None]
                told = lettered[first:stop] & (known > 0)
                best = np.where(told, mean.argmax(axis=1), known) if known else np.zeros(stop - first, np.int64)
                score = np.where(told, mean.max(axis=1), 0) if known else np.zeros(stop - first)
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(first, stop - first), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0.0, 1.0))],
                    ["row", "lang_pred", "score"],
                )

    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled documents; the
    quarter held out by a checksum of the id is marked, so that accuracy can be measured on it."""
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = predict(docs.select("doc_id", "text", held_out.alias("held_out")), fit(docs, ~held_out))
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")
