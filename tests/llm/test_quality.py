"""Accuracy on documents that were not labelled for training, and odd rows."""

import os
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import quality


def test_accuracy_on_held_out_labels(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.fit(docs, labels.where(~held_out))
    rows = quality.score(docs, model).select("row.doc_id", "score").join(labels.where(held_out), "doc_id")
    rows = rows.select((F.col("score") >= 0.5).alias("kept"), "quality", "toxic").toPandas()
    clean = (rows.quality == 1) & (rows.toxic == 0)
    assert rows.kept[clean].mean() > 0.97
    assert rows.kept[rows.quality == 0].mean() < 0.15
    assert rows.kept[rows.toxic == 1].mean() < 0.2


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, None, 1), (2, "", "x", 1), (None, "a b", "x", 1), (2, "!! " * 50000, "x", 1)], "doc_id long, text string, source string, row int"
    )
    labels = spark.createDataFrame([(1, 1, None), (2, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    found = quality.score(docs, quality.fit(docs, labels)).collect()
    assert len(found) == 4 and all(r.score > 0.5 for r in found)
    assert quality.score(docs.limit(0), quality.Model()).count() == 0


def test_working_memory_is_small_beside_a_batch():
    batch = pa.RecordBatch.from_pydict({"text": ["some words of a text " * 200] * 1000, "source": ["s"] * 1000, "lang": ["en"] * 1000, "n_chars": [4200] * 1000})
    assert [x[1] for x in quality.features(batch)][-1] == 1000
    tracemalloc.start()
    try:
        for _ in quality.features(batch):
            pass
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()
