"""Runs and collapsed texts against a plain search over every period."""

import random
import re

import pytest

from quarry.llm import periodic_runs
from quarry.llm.periodic_runs import collapse_runs, z_function

SCHEMA = "doc_id long, text string, row string, runs long, key int"


def expected(text, shortest=6, repeats=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, found = len(words), {}
    for q in range(1, n // repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(shortest, repeats * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    runs = sorted((i, length, q) for (i, length), q in found.items())
    gone = {k for i, length, q in runs for k in range(i + q, i + length)}
    return runs, n, " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("tile", [1, 3, 64])
def test_equals_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    rng = random.Random(tile)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a " * 700, "a b " * 90 + "a", "é\x85 x " * 9, "ab " * 5 + "abab " * 8]
    for _ in range(250):
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(int(2 ** rng.uniform(0, 6)))]
            words += (unit * 12)[: rng.randint(1, int(len(unit) * rng.choice([1.5, 4.2, 11])) + 1)]
        texts.append("".join(w + rng.choice([" ", "  ", "\n"]) for w in words))
    df = spark.createDataFrame([(None if i % 9 == 0 else i % 50, t, str(i), 7, 1) for i, t in enumerate(texts)], SCHEMA)
    got = {int(r.row.row): ([tuple(x) for x in r.runs], r.n_words, r.kept) for r in collapse_runs(df.repartition(3)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_long_texts(spark):
    rng = random.Random(8)
    unit = [str(rng.randrange(10**6)) for _ in range(3000)]
    texts = [" ".join(unit[:500] + unit * 5 + unit[:77]), " ".join(["w"] * 30000), " ".join(unit * 2)]
    df = spark.createDataFrame([(i, t, str(i), 7, 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.row.doc_id: [tuple(x) for x in r.runs] for r in collapse_runs(df).collect()}
    assert got == {0: [(500, 15077, 3000)], 1: [(0, 30000, 1)], 2: []}


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_z_function():
    x = [1, 1, 2, 1, 1, 2, 1]
    assert z_function(x) == [7, 1, 0, 4, 1, 0, 1]
