"""Removed words against a direct reading of the rule on every window."""

import random
import re

import pytest

from quarry.llm.substring_dedup import remove_repeated_windows

SCHEMA = "doc_id long, text string, row string, first long"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(docs, window):
    first = {}
    for doc_id, text in docs:
        words = split(text)
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            piece = tuple(words[i : i + window])
            first[piece] = min(first.get(piece, doc_id), doc_id)
    out = []
    for doc_id, text in docs:
        words = split(text)
        gone = [False] * len(words)
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            if first[tuple(words[i : i + window])] < doc_id:
                gone[i : i + window] = [True] * window
        out.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [50, 7])
def test_removes_what_the_rule_says(spark, window):
    rng = random.Random(5)
    some = lambda n: [rng.choice(["a", "b", "Ab", "é", "cc", "d\x85", "e f"]) for _ in range(n)]
    passages = [some(n) for n in (60, 80, 55, 49, 120)]
    docs = []
    for i in range(50):
        words = [w for _ in range(rng.randint(0, 6)) for w in rng.choice([some(5), *passages, passages[1][10:70]])]
        docs.append((i * 2, "".join(w + rng.choice([" ", "  ", "\n", "\t\r\n"]) for w in words)))
    docs += [(300, None), (301, ""), (302, " \n "), (303, "a " * 400), (304, "a " * 70 + "b"), (None, docs[3][1])]
    docs += [(6, " ".join(passages[0])), (6, " ".join(passages[1])), (6, " ".join(passages[1])), (-1, "a " * 51)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA).repartition(4)
    got = [(r.row.doc_id, r.n_words, r.n_removed, r.kept) for r in remove_repeated_windows(df, window).collect()]
    assert sorted(got, key=str) == expected(docs, window)


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], SCHEMA)).count() == 0
