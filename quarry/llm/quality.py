"""Quality classifier trained by co-training on two views of a document.

The content view sees which words and word beginnings a text has. The page view sees the document's metadata (source,
language, length) and the form of the page (symbols, capitals, repetition, lines), but no words.
Each view is a logistic model. Over some rounds, each labels the unlabelled documents that it is
sure about for the other one. Then both are calibrated on labelled documents that no model was
fitted on, and their log-odds, added up, give every document's score.

A document counts as bad if it is of low quality or toxic. Models are fitted in numpy on bounded
samples; features and scores cover every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import rolling, tables

_BUCKETS = 20  # bits of a word's code that tell words apart
_STEM = 6  # bytes of a word's beginning, which stands for its inflected and compound forms
_BINS = 12
_NAMES = 64
_SLICE = 1 << 18  # bytes of text at a time; working arrays take some 50 times as much
_VIEW = ["text", "source", "lang", "n_chars"]


def _names(column: pa.Array, salt: int) -> np.ndarray:
    """A number from 0 to 63 for each distinct name; null is one of them."""
    out = np.zeros(len(column), np.int64)
    for first, stop, data, bounds in rolling.slices(column):
        code = rolling.Ranges(rolling.byte_codes(data)).of(bounds[:-1], bounds[1:])
        out[first:stop] = (rolling.mix(code + np.uint64(salt)) >> np.uint64(58)).astype(np.int64)
    return out


def _page(data: np.ndarray, bounds: np.ndarray, start: np.ndarray, stop: np.ndarray, rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Numbers on the form of each text."""
    upto = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    per_text = lambda flags: np.diff(upto(flags)[bounds]).astype(float)
    size, words = np.diff(bounds).astype(float), np.diff(rows).astype(float)
    again = upto(np.append(False, codes[1:] == codes[:-1])) if len(codes) else np.zeros(1, np.int64)
    capitals = per_text((data >= 0x41) & (data <= 0x5A))
    lines = per_text(data == 0x0A)
    spaces = per_text(data == 0x20)
    digits = per_text((data >= 0x30) & (data <= 0x39))
    letters = np.diff(np.concatenate([[0], np.cumsum(stop - start)])[rows])
    symbols = size - letters - spaces - lines
    share = lambda a, b: a / np.maximum(b, 1)
    return np.column_stack(
        [
            np.log1p(size), np.log1p(words), share(symbols, size), share(capitals, size), share(digits, size),
            share(np.diff(again[rows]), words), share(lines, words), share(letters, words), share(spaces, words),
        ]
    )


def features(batch: pa.RecordBatch | pa.StructArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By slices of rows: first row, row after the last; row and bucket of each word and word
    beginning; page numbers; name numbers."""
    column = batch.field if isinstance(batch, pa.StructArray) else batch.column
    names = np.column_stack([_names(column("source"), 1), _names(column("lang"), 2)])
    n_chars = np.log1p(np.maximum(column("n_chars").fill_null(0).to_numpy(zero_copy_only=False), 0.0))
    for first, last, data, bounds in rolling.slices(column("text"), _SLICE):
        start, stop, rows = rolling.words(data, bounds, rolling.SYMBOLS)
        ranges = rolling.Ranges(rolling.byte_codes(rolling.lower_ascii(data)))
        codes = ranges.of(start, stop)
        stems = rolling.mix(ranges.of(start, np.minimum(start + _STEM, stop)))
        row = np.tile(np.repeat(np.arange(last - first), np.diff(rows)), 2)
        bucket = (np.concatenate([codes, stems]) >> np.uint64(64 - _BUCKETS)).astype(np.int64)
        page = np.column_stack([_page(data, bounds, start, stop, rows, codes), n_chars[first:last]])
        yield first, last, row, bucket, page, names[first:last]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 250) -> np.ndarray:
    """Weights of a penalized logistic model; the last column of ``x`` is the constant."""
    w, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    scale, y = (weight / weight.sum()).astype(np.float32), y.astype(np.float32)
    curve = 0.25 * (scale @ (x * x)) * min(x.shape[1], 30) + penalty
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        speed = 0.9 * speed - (x.T @ (scale * (p - y)) + penalty * w) / curve * 0.3
        w = w + speed
    return w


def _platt(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into calibrated log-odds."""
    scale = max(float(np.std(z)), 1e-6)
    x = np.column_stack([z / scale, np.ones(len(z))]).astype(np.float32)
    slope, offset = _logistic(x, y, np.ones(len(y)), 1e-3, 400)
    return max(float(slope) / scale, 0.0), float(offset)


@dataclass
class Model:
    """Two calibrated views; ``score`` gives the log-odds that a document is bad."""

    buckets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    words: np.ndarray = field(default_factory=lambda: np.zeros(1))
    edges: np.ndarray = field(default_factory=lambda: np.zeros((10, _BINS - 1)))
    page: np.ndarray = field(default_factory=lambda: np.zeros(10 * _BINS + 2 * _NAMES + 1))
    scales: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))
    prior: float = 9.0  # with no labels, all documents are taken as good

    def page_matrix(self, page: np.ndarray, names: np.ndarray) -> np.ndarray:
        out = np.zeros((len(page), len(self.page)), np.float32)
        at = np.arange(len(page))
        for i, edges in enumerate(self.edges):
            out[at, i * _BINS + np.searchsorted(edges, page[:, i], side="right")] = 1
        for i in range(2):
            out[at, len(self.edges) * _BINS + i * _NAMES + names[:, i]] = 1
        out[:, -1] = 1
        return out

    def word_matrix(self, n: int, row: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        out = np.zeros((n, len(self.words)), np.float32)
        place = np.minimum(np.searchsorted(self.buckets, bucket), max(len(self.buckets) - 1, 0))
        known = self.buckets[place] == bucket if len(self.buckets) else np.zeros(len(bucket), bool)
        out[row[known], place[known]] = 1
        out[:, -1] = 1
        return out

    def combined(self, words: np.ndarray, page: np.ndarray) -> np.ndarray:
        (a, b), (c, d) = self.scales
        return (a * words + b) + (c * page + d) - self.prior


def _select(row: np.ndarray, bucket: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
    """The word buckets whose presence tells good from bad most surely."""
    n = np.bincount(bucket, minlength=1 << _BUCKETS)
    bad = np.bincount(bucket, y[row], 1 << _BUCKETS)
    rate = y.mean()
    sure = np.where(n >= 5, np.abs(bad - n * rate) / np.sqrt(np.maximum(n, 1) * rate * (1 - rate) + 1e-9), 0)
    best = np.argsort(-sure, kind="stable")[:most]
    return np.sort(best[sure[best] > 4])


def train(labelled: pa.Table, bad: np.ndarray, unlabelled: pa.Table, rounds: int = 3, sure: float = 0.97, most_words: int = 1000) -> Model:
    """Co-train on labelled rows (``bad`` is 1 or 0) and unlabelled ones with the same columns."""
    n, model = len(bad), Model()
    if n < 20 or bad.min() == bad.max():
        return model
    table = pa.concat_tables([labelled, unlabelled]).combine_chunks()
    parts = [
        (np.unique((first + row) << _BUCKETS | bucket), page, names)
        for first, _, row, bucket, page, names in features(table.to_batches(len(table))[0])
    ]
    seen, page, names = (np.concatenate(x) for x in zip(*parts))
    row, bucket = seen >> _BUCKETS, seen & ((1 << _BUCKETS) - 1)
    fitted = np.arange(n) % 4 != 3  # the others calibrate
    mine = (row < n) & fitted[np.minimum(row, n - 1)]
    place = np.cumsum(fitted) - 1
    model.buckets = _select(place[row[mine]], bucket[mine], bad[fitted].astype(float), most_words)
    model.words = np.zeros(len(model.buckets) + 1, np.float32)
    model.edges = np.quantile(page, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0).T
    views = [model.word_matrix(len(table), row, bucket), model.page_matrix(page, names)]
    target, weight = np.zeros((2, len(table))), np.zeros((2, len(table)))
    target[:, :n], weight[:, :n] = bad, fitted
    check = ~fitted
    for _ in range(rounds + 1):
        scores, scales = [], []
        for x, y, w in zip(views, target, weight):
            used = w > 0
            scores.append(x @ (coefficients := _logistic(x[used], y[used], w[used], 2e-4, 500)))
            scales.append(_platt(scores[-1][:n][check], bad[check]))
            if x is views[0]:
                model.words = coefficients
            else:
                model.page = coefficients
        for teacher in range(2):
            p = 1 / (1 + np.exp(-(scales[teacher][0] * scores[teacher][n:] + scales[teacher][1])))
            told = (p > sure) | (p < 1 - sure)
            target[1 - teacher, n:], weight[1 - teacher, n:] = p > 0.5, 0.5 * told
    rate = np.clip(bad.mean(), 0.001, 0.999)
    model.scales, model.prior = tuple(scales), float(np.log(rate / (1 - rate)))
    return model


def _view(docs: DataFrame) -> DataFrame:
    """The columns that the views read; those that a table lacks are null."""
    kinds = {"text": "string", "source": "string", "lang": "string", "n_chars": "long"}
    return docs.select("doc_id", *((F.col(c) if c in docs.columns else F.lit(None)).cast(kinds[c]).alias(c) for c in _VIEW))


def fit(docs: DataFrame, labels: DataFrame, labelled: int = 5000, unlabelled: int = 2000) -> Model:
    """Train on at most so many labelled and unlabelled documents, the first by a hash of the id.

    ``labels`` has ``doc_id``, ``quality`` (1 is good) and ``toxic`` (1 is toxic); rows with nulls
    are skipped, and an id with several rows is bad if one of them is.
    """
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    judged = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    first = lambda ids, n: ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    view = _view(docs)
    known = view.join(F.broadcast(first(judged.join(ids, "doc_id"), labelled)), "doc_id").orderBy("doc_id", "text").toArrow()
    rest = view.join(F.broadcast(first(ids.join(judged, "doc_id", "left_anti"), unlabelled)), "doc_id").orderBy("doc_id", "text").toArrow()
    return train(known.select(_VIEW), known["bad"].to_numpy(), rest.select(_VIEW))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The probability that each document is good.

    Returns one row per input row: ``row`` (the input row, with any extra columns) and ``score``.
    A null or empty text is judged by the page view and the lack of words. Missing metadata is null.
    Only the columns that the views read go to Python, and only scores come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def good(views: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        weight = np.zeros(1 << _BUCKETS, np.float32)
        weight[model.buckets] = model.words[:-1]
        telling = np.zeros(1 << _BUCKETS, bool)
        telling[model.buckets] = True
        for view in views:
            scores = [np.zeros(0)]
            for first, last, row, bucket, page, names in features(view):
                use = telling[bucket]
                seen = np.unique(row[use] << _BUCKETS | bucket[use])
                words = np.bincount(seen >> _BUCKETS, weight[seen & ((1 << _BUCKETS) - 1)], last - first) + model.words[-1]
                odds = model.combined(words, model.page_matrix(page, names) @ model.page)
                scores.append(1 / (1 + np.exp(np.clip(odds, -50, 50))))
            yield pa.array(np.concatenate(scores))
            del view
            pa.default_memory_pool().release_unused()  # Arrow would keep a whole batch's memory

    view = F.struct(*((F.col(c) if c in docs.columns else F.lit(None)).cast(k).alias(c) for c, k in zip(_VIEW, ["string"] * 3 + ["long"])))
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), good(view).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is well written and not toxic; ``kept`` from 0.5 on."""
    docs = tables.read(spark, data_dir, "documents")
    found = score(docs, fit(docs, tables.read(spark, data_dir, "labels")))
    return found.select("row.doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
