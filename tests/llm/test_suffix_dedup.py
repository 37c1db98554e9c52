"""Removed bytes against a direct reading of the rule on every position."""

import hashlib
import random

import pytest

from quarry.llm.suffix_dedup import remove_repeats

SCHEMA = "doc_id long, text string, row string, runs long"


def expected(docs, length):
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            piece = data[i : i + length]
            first[piece] = min(first.get(piece, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            if first[data[i : i + length]] < doc_id:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_docs():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randint(2, 9)))
    passages = [" ".join(word() for _ in range(25)) for _ in range(6)]
    docs = []
    for i in range(60):
        parts = [rng.choice([word(), *passages, passages[0][: rng.randint(40, 70)]]) for _ in range(rng.randint(0, 12))]
        docs.append((i * 3, " ".join(parts)))
    docs += [(500, docs[4][1]), (501, None), (502, ""), (503, "a" * 300), (504, "a" * 120 + "b"), (505, "x" + "a" * 49), (506, "ab" * 90)]
    docs += [(None, docs[4][1]), (4, passages[1] + "é"), (4, passages[2]), (4, passages[2]), (-7, "a" * 51)]
    docs.append((900, "long " * 20000 + passages[3]))
    return docs


@pytest.mark.parametrize("length", [50, 21])
def test_removes_what_the_rule_says(spark, length):
    docs = made_up_docs()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA).repartition(5)
    got = remove_repeats(df, length).collect()
    rows = [(r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got]
    assert sorted(rows, key=str) == expected(docs, length)
    assert {r.row.row for r in got} == {"x"}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_are_complete_before_whole_texts_are_shuffled(spark):
    df = spark.createDataFrame([(1, "a" * 60, "x", 1), (2, "a" * 60, "x", 1)], SCHEMA)
    found = remove_repeats(df)
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.row.doc_id, r.n_removed) for r in found.collect()) == [(1, 0), (2, 60)]
