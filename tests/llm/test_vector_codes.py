"""Codes and codebooks against a plain version that compares every part with every entry."""

import hashlib
import math
import os
import random

import numpy as np
import pytest

from quarry.llm import vector_codes
from quarry.llm.vector_codes import Grid, compress, embedding_codes

SCHEMA = "vec_id long, embedding array<double>, label int, row string, code int"


def expected(rows, parts, entries, rounds):
    """rows: id and vector of those that take part."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    size = len(rows[0][1]) // parts
    cut = lambda v: [v[p * size : p * size + size] for p in range(parts)]
    books = [list(b) for b in zip(*(cut(v) for _, v in rows[:entries]))]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min((far(part, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            for p, part in enumerate(cut(v)):
                groups.setdefault((p, nearest(p, part)[1]), []).append(part)
        for (p, k), members in groups.items():
            books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    found = [(i, [nearest(p, part) for p, part in enumerate(cut(v))]) for i, v in rows]
    return [(i, bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found], books


@pytest.mark.parametrize("rows", [3, 400])
def test_equals_plain_version(spark, rows):
    rng = random.Random(rows)
    some = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(rows)]
    some += [some[0]] * 40 + [[0.0] * 6, [-0.25] * 6, [30000.0, -30000.0] + [0.0] * 4]
    data = [(i, v, None, "r", 1) for i, v in zip(rng.sample(range(-999, 9999), len(some)), some)]
    odd = [None, [], [None] * 6, [math.nan] * 6, [0, 0, 0, 0, 0, -math.inf], [1e30] * 6, [0.0] * 4]
    df = spark.createDataFrame(data + [(99999 + i, v and [x if x is None else float(x) for x in v], 1, "r", 1) for i, v in enumerate(odd)], SCHEMA)
    coded, books = compress(df.repartition(3), parts=2, entries=5, rounds=4)
    codes, plain = expected([(r[0], r[1]) for r in data], 2, 5, 4)
    assert books.tolist() == plain
    assert sorted((r.row.vec_id, bytes(r.code), r.error) for r in coded.collect()) == codes


@pytest.mark.parametrize("bits", [0, 4, 9])
def test_grid_never_leaves_out_the_nearest(bits, monkeypatch):
    monkeypatch.setattr(vector_codes, "_CELLS_KEPT", 50)
    rng = np.random.default_rng(bits)
    entries = rng.integers(-300, 300, (16, 3))
    entries[5] = entries[3]
    grid = Grid(entries, bits)
    for _ in range(4):
        x = rng.integers(-400, 400, (500, 3))
        all_distances = ((x[:, None] - entries) ** 2).sum(axis=2)
        code, distance = grid.nearest(x)
        assert (code == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_empty_table_and_uneven_parts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert compress(empty)[0].count() == 0
    with pytest.raises(ValueError):
        compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1, "", 1)], SCHEMA), parts=2)


def test_embeddings_of_a_folder(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).collect()
    kept = {r.vec_id: r for r in rows if r.embedding is not None}
    codes, books = expected([(i, r.embedding) for i, r in kept.items()], 8, 16, 6)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    by_label = {}
    for i, _, error in codes:
        by_label[kept[i].label] = by_label.get(kept[i].label, 0) + error
    want = [(i, code.hex(), error, by_label[kept[i].label], digest) for i, code, error in codes]
    got = embedding_codes(spark, odd_dir)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == want
