"""Reading the tables of a data folder, and writing intermediate tables to shared storage."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def identified_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, so that no other column can clash with a working column."""
    return docs.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage, so a lost executor costs only the tasks after this point. The shuffle
    files that led here are no longer needed; Spark's cleaner deletes them once Python and the JVM
    have collected the plan's objects, which is asked for here as large jobs can fill a disk first.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    schema = df.schema
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)
