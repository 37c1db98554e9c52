"""Every stage's decisions on the test tables and on odd rows."""

import corpus_pipeline


def test_run(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, data_dir)
    assert found.columns == [*docs.columns, "piece_ids"]
    rows = found.collect()
    assert docs.count() * 0.5 < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len(rows) and all(r.n_chars == len(r.text) for r in rows)


def test_stages_take_odd_rows(spark, data_root):
    made_up = [(1, None, None, None, None), (2, "", "en", "s", 0), (None, "a b", "en", "s", 3), (4, "é" * 60, "fr", None, 60), (5, "x" + "é" * 40 + "y", "fr", "s", 42), (5, "x", "en", "s", 1)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert set(table.columns) <= set(stage(spark, table, f"{data_root}/odd").columns)
            stage(spark, table, f"{data_root}/odd").collect()
    cut = {(r.doc_id, r.text) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert (5, "xy") in cut and (4, "é" * 60) in cut


def test_near_duplicates_are_judged_by_five_words(spark):
    words = [f"w{i}" for i in range(44)]
    texts = [" ".join(words), " ".join([*words[:22], "other", *words[23:]])]  # 82% alike by 4 words, 78% by 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2
