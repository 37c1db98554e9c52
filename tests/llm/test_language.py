"""Held-out accuracy, agreement of the two forms of the network, and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language


def test_fast_form_equals_the_network():
    network = language.Network.new(["a", "b"], seed=1)
    network.layer = np.random.default_rng(2).normal(size=network.layer.shape).astype(np.float32)
    x = np.random.default_rng(3).integers(0, 256, (5, language.WINDOW), dtype=np.uint8)
    h = np.concatenate([np.maximum(r.max(axis=1), 0) for r in network.responses(x)], axis=1)
    assert np.allclose(network.compiled()(x), language.softmax(h @ network.layer[:-1] + network.layer[-1]), atol=1e-5)


def test_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    found = language.document_languages(spark, data_dir)
    true = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(true, "doc_id").where("lang IS NOT NULL")
    right, n = rows.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_odd_texts(spark):
    texts = ["one the of and", None, "", " 12 !!", "der die und", "the " * 90000, "é"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    network = language.train(["the of and to in that it is"] * 5 + ["der die und das ist ein nicht"] * 5, ["en"] * 5 + ["de"] * 5, 200)
    found = {r.row.doc_id: r for r in language.predict(df, network).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["en", "und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.predict(df.limit(0), network).count() == 0
    untrained = language.predict(df, language.train([], []))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}
