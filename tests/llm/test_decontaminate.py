"""Benchmark matches against a direct comparison of every word window."""

import random
import re

import pytest

from quarry.llm.decontaminate import contaminated_documents, find_benchmark


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, window):
    windows = []
    for item, text in items:
        words = split(text)
        if words:
            n = min(window, len(words))
            windows += [(item, words[i : i + n]) for i in range(len(words) - n + 1)]
    out = []
    for doc_id, text in docs:
        words = split(text)
        hit, found = set(), set()
        for item, w in windows:
            for i in range(len(words) - len(w) + 1):
                if words[i : i + len(w)] == w:
                    hit.update(range(i, i + len(w)))
                    found.add(str(item))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_finds_every_window(spark, block_bytes):
    rng = random.Random(8)
    some = lambda n: [rng.choice(["Az", "b", "c1", "é", "dd"]) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([3, 9, 10, 11, 30])))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "Zq"), (None, "b b b"), (53, items[2][1]), (54, "b " * 25)]
    docs = []
    for i in range(40):
        words = [w for _ in range(rng.randint(0, 5)) for w in rng.choice([some(7), split(rng.choice(items)[1]), ["zq"], ["b"] * 14])]
        docs.append((i, "".join(w + rng.choice([" ", ", ", "\n", "--"]) for w in words)))
    docs += [(None, docs[3][1]), (3, docs[5][1]), (60, None), (61, ""), (62, " ;; ")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, matches long").repartition(3)
    found = find_benchmark(df, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    got = [(r.row.doc_id, r.n_words, r.n_hit, sorted({str(m.item) for m in r.matches})) for r in found.collect()]
    assert sorted(got, key=str) == expected(docs, items, 10)


def test_reports_the_longest_match(spark):
    item = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "x y " + " ".join(f"w{i}" for i in range(5, 25)) + " z")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert find_benchmark(docs, items).first().matches == [("7", 2, 20)]


def test_items_without_an_id_count_as_words_only(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, f"x {text}")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(None, text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = contaminated_documents(spark, str(tmp_path)).first()
    assert (found.n_hit, found.n_items, found.contaminated) == (12, 0, True)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(docs, items).first().n_hit == 0
    assert find_benchmark(docs.limit(0), items).count() == 0
