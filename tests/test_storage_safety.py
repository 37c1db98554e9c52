"""Writers never replace what the caller did not create in the same run."""

from __future__ import annotations

import pytest

from quarry.session import scratch_dir, unique_name
from quarry.sources.catalog import save_bucketed, save_table
from quarry.sources.files import foreach_partition_to_files, read_csv_with_schema, read_text, write_csv, write_parquet, write_text


def test_writers_refuse_existing_path(spark):
    df = spark.createDataFrame([(1,)], "x int")
    path = scratch_dir(spark, "safety-parquet")
    write_parquet(df, path)
    with pytest.raises(Exception):
        write_parquet(df, path)
    text_path = scratch_dir(spark, "safety-text")
    write_text(df.selectExpr("CAST(x AS STRING) AS value"), text_path)
    with pytest.raises(Exception):
        write_text(df.selectExpr("CAST(x AS STRING) AS value"), text_path)
    assert spark.read.parquet(path).count() == 1


def test_managed_table_is_never_replaced(spark):
    name = unique_name("managed")
    spark.createDataFrame([(1,)], "x int").write.saveAsTable(name)
    try:
        with pytest.raises(ValueError):
            save_table(spark.createDataFrame([(2,)], "x int"), name, scratch_dir(spark, name))
        with pytest.raises(ValueError):
            save_bucketed(spark.createDataFrame([(2,)], "x int"), name, scratch_dir(spark, name), 2, ["x"])
        assert [r.x for r in spark.table(name).collect()] == [1]
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_external_table_replacement_keeps_old_files(spark):
    name = unique_name("external")
    first, second = scratch_dir(spark, name), scratch_dir(spark, name)
    save_table(spark.createDataFrame([(1,)], "x int"), name, first)
    save_table(spark.createDataFrame([(2,), (3,)], "x int"), name, second)
    assert sorted(r.x for r in spark.table(name).collect()) == [2, 3]
    assert [r.x for r in spark.read.parquet(first).collect()] == [1]


def test_callback_sink_needs_a_new_folder(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long").repartition(3)
    path = scratch_dir(spark, "safety-callback")
    foreach_partition_to_files(df, path, lambda r: f"({r['word']},{r['count']})")
    assert sorted(r.value for r in read_text(spark, path, "\n").collect()) == ["(a,1)", "(b,2)"]
    with pytest.raises(FileExistsError):
        foreach_partition_to_files(df, path, lambda r: "x")


def test_callback_sink_takes_paths_as_spark_does(spark):
    df = spark.createDataFrame([("a",)], "word string")
    path = scratch_dir(spark, "callback-path").removeprefix("file:").replace("//", "/")
    foreach_partition_to_files(df, f"file:{path}", lambda r: r["word"])
    assert [r.value for r in read_text(spark, path).collect()] == ["a"]


def test_csv_keeps_every_text(spark):
    # Made-up values that CSV often loses.
    texts = ["", None, " ", "a\nb", "a\r\nb\r", '"', '""', "\\", '\\"', ",", "é\t", "null", "x" * 9000]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id long, a string, b string")
    path = scratch_dir(spark, "csv-texts")
    write_csv(df, path, null="\x01", file_rows=5)
    rows = read_csv_with_schema(spark, path, df.schema, null="\x01").orderBy("id").collect()
    assert [(r.a, r.b) for r in rows] == [(t, t) for t in texts]


def test_bucketed_tables_have_bounded_files(spark):
    name = unique_name("bucketed")
    df = spark.range(4000).selectExpr("if(id % 2 = 0, 1, id) AS k", "id AS v").repartition(40)
    save_bucketed(df, name, scratch_dir(spark, name), 4, ["k"], files_per_bucket=3)
    table = spark.table(name)
    files = [f.rsplit("_", 1)[1].split(".")[0] for f in table.inputFiles()]
    assert len(files) <= 12 and set(files) == {f"{b:05d}" for b in range(4)}
    hot = table.where("k = 1").selectExpr("input_file_name() AS f").distinct().count()
    assert hot == 3 and table.count() == 4000
