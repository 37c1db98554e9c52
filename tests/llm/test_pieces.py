"""Ids against the sentencepiece library, and exact round trips."""

import os
import random

import pytest
import sentencepiece

from quarry.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def found():
    with open(MODEL, "rb") as file:
        return pieces.Pieces(file.read())


def test_ids_equal_the_library(library, found):
    rng = random.Random(4)
    parts = ["the", "tion", "é", "ß", "Ab", " ", "  ", "\n", "\t", "日本", "🙂", "1", "...", "un", "believ", "able", "́", "%", "<s>", "▁"]
    for n in (*range(30), *[60] * 300, 2000):
        text = "".join(rng.choice(parts) for _ in range(n))
        ids = found.encode(text)
        assert ids == library.encode(text), text
        assert found.decode(ids) == text.replace("▁", " ")


def test_stream_without_cuts_equals_the_library(library, found):
    rng = random.Random(5)
    text = "".join(rng.choice("abcdeinorst") for _ in range(3000))
    assert found._of("▁" + text) == library.encode(text)


def test_real_texts_and_odd_rows(spark, small_dir, library):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string"))
    rows = pieces.decode(pieces.encode(docs, MODEL), MODEL).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.ids == library.encode(row.row.text or "") and row.decoded == (row.row.text or "")


def test_texts_are_encoded_once_and_other_columns_stay_out_of_python(spark):
    docs = spark.createDataFrame([("a b", b"x")], "text string, other binary")
    plan = pieces.decode(pieces.encode(docs, MODEL), MODEL).select("row.other", "ids", "decoded")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2 and "MapInArrow" not in plan and plan.count("run(text") == 1
