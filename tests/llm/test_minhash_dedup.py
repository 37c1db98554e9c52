"""Components against a comparison of all pairs of sets."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import minhash_dedup
from quarry.llm.components import components
from quarry.llm.minhash_dedup import near_duplicates, one_of_each, sketch


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def made_up_docs():
    rng = random.Random(11)
    some = lambda n: [rng.choice(["Ab", "c", "dé", "e", "ff", "g", "hh"]) + str(rng.randint(0, 9)) for _ in range(n)]
    docs, i = [], 0
    for size, copies, edits in [(300, 40, 8), (300, 25, 14), (60, 20, 2), (12, 8, 1), (5, 4, 0), (2, 3, 0), (900, 3, 30)]:
        base = some(size)
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(size)] = some(1)[0]
            docs.append((i := i + rng.randint(1, 5), rng.choice([" ", "\n", "  "]).join(words)))
    docs += [(i + n, " ".join(some(50))) for n in range(5, 20)]
    rng.shuffle(docs)
    return docs + [(-3, None), (-2, ""), (-1, " \t"), (5000, docs[0][1].upper()), docs[1]]


@pytest.mark.parametrize("shingle", [4, 5])
def test_components_equal_those_of_all_pairs(spark, shingle):
    docs = made_up_docs()
    sets = {i: shingle_set(t, shingle) for i, t in docs}
    ids = sorted(sets)
    links = [
        (a, b) for k, a in enumerate(ids) for b in ids[k + 1 :]
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    label = smallest_reachable(ids, links)
    df = spark.createDataFrame([(i, t, 1) for i, t in [*docs, (None, docs[0][1])]], "doc_id long, text string, sketch int").repartition(5)
    got = sorted((tuple(r) for r in near_duplicates(df, shingle=shingle).collect()), key=str)
    expected = [(i, len(sets[i]), label[i]) for i, _ in docs] + [(None, len(shingle_set(docs[0][1], shingle)), None)]
    assert got == sorted(expected, key=str)


def test_keeps_one_of_each(spark):
    df = spark.createDataFrame([(3, "a b c d e"), (1, "a b c d e"), (2, "x"), (None, "x"), (4, None)], "doc_id long, text string")
    assert sorted((r.doc_id for r in one_of_each(df).collect()), key=str) == [1, 2, 4, None]
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("n", [5, 80, 2000])
def test_places_agree_as_often_as_sets_are_alike(n):
    rng = np.random.default_rng(n)
    shares = []
    for _ in range(30):
        x = rng.integers(1, 1 << 62, n + n // 5, dtype=np.uint64)
        a, b = x[:n], x[n // 5 :]
        rows = sketch(np.concatenate([a, b]), np.array([0, n, n + len(b)]))
        assert (rows > 0).all()
        shares.append((rows[0] == rows[1]).mean())
    assert abs(np.mean(shares) - (n - n // 5) / (n + n // 5)) < 0.05


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "_BLOCK_DOCS", 7)
    test_components_equal_those_of_all_pairs(spark, 4)


def test_rows_grow_with_documents_and_not_with_pairs():
    """40 made-up sketches that are all alike join into one group with a row for each."""
    n = 40
    batch = pa.RecordBatch.from_pydict({"id": range(n), "part": range(n), "pair": [1] * n, "sketch": [bytes(128)] * n})
    found = pa.Table.from_batches(minhash_dedup._joined(minhash_dedup._close_sketches)(iter([batch.slice(0, 15), batch.slice(15)])))
    assert found["a"].to_pylist() == list(range(n)) and len(set(found["b"].to_pylist())) == 1
