"""Text, CSV, Parquet and ORC readers and writers.

Readers return DataFrames; writers take an output path and a save mode. Writers refuse an
existing path unless the caller asks for another mode, so nothing a caller did not create in
the same run is replaced by default. Nothing here collects rows: the one callback sink runs on
the executors and writes a file per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamp layout for CSV files that keeps microseconds and the UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV writer settings that keep text exactly: no trimming of leading or trailing spaces.
_CSV_EXACT_WRITE = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


def read_text(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line, in column ``value``.

    By default LF, CRLF and a lone CR all end a line, so a line's final CR is taken as part of
    its terminator. ``line_sep="\\n"`` keeps CR characters inside lines instead.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def write_text(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists") -> None:
    """Write one string column as text lines, each followed by LF."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV with column types inferred from the data (an extra pass over the files)."""
    return spark.read.csv(path, header=header, inferSchema=True)


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    timestamp_format: str = CSV_TIMESTAMP_FORMAT,
    null: str = "",
) -> DataFrame:
    """CSV under a declared schema: no inference pass, and types are what the caller says.

    ``null`` is the text that stands for null. If it isn't empty, as in files of ``write_csv`` with
    the same ``null``, empty strings stay empty and values may hold line breaks. Such a file is read
    by one task, so keep its size bounded.
    """
    return (
        spark.read.schema(schema)
        .options(**({"nullValue": null, "multiLine": "true"} if null else {}))
        .option("header", header)
        .option("timestampFormat", timestamp_format)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_strings(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """CSV with every column as text; without a header the columns are ``_c0, _c1, ...``."""
    return spark.read.csv(path, header=header)


def write_csv(
    df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists", null: str = "", file_rows: int = 1_000_000
) -> None:
    """Write CSV that keeps spaces, and timestamps to the microsecond with their offset.

    ``null`` is the text that stands for null. An empty string reads back as null unless ``null`` is
    some other text that no value equals. Files have at most ``file_rows`` rows.
    """
    options = _CSV_EXACT_WRITE | ({"nullValue": null} if null else {})
    df.write.mode(mode).options(**options).option("header", header).option("maxRecordsPerFile", file_rows).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a Parquet folder."""
    df.write.mode(mode).parquet(path)


def write_columnar(
    df: DataFrame, path: str, fmt: str = "parquet", codec: str = "zstd", mode: str = "errorifexists"
) -> None:
    """Write Parquet or ORC with a compression codec (zstd, snappy, lz4, zlib, gzip, none)."""
    if fmt not in ("parquet", "orc"):
        raise ValueError("format must be 'parquet' or 'orc'")
    df.write.mode(mode).format(fmt).option("compression", codec).save(path)


def read_columnar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read Parquet or ORC; both readers are vectorized and take pushed filters."""
    return spark.read.format(fmt).load(path)


def _qualified(spark: SparkSession, path: str) -> str:
    """The path as Spark's own writers take it: one without a scheme is in the default file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(target).toString()
    return target.replace("file:/", "file:///", 1) if target.startswith("file:/") and not target.startswith("file://") else target


def _filesystem(path: str):
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(path)


def foreach_partition_to_files(
    df: DataFrame,
    path: str,
    render: Callable[[object], str],
) -> None:
    """Hand every row to ``render`` on the executors and write one text file per partition.

    ``path`` (a folder that all executors share, named as for Spark's own writers) must not exist
    yet. Each task writes
    ``part-<partition>.txt`` under it. A retried or speculative attempt writes a temporary file
    first and then replaces its own partition's file, so every row appears exactly once however
    often a task runs, and nothing outside the new folder is touched.
    """
    from pyarrow import fs as pafs

    target = _qualified(df.sparkSession, path.rstrip("/"))
    filesystem, base = _filesystem(target)
    if filesystem.get_file_info(base).type != pafs.FileType.NotFound:
        raise FileExistsError(f"{path} already exists; the callback sink writes a new folder")
    filesystem.create_dir(base, recursive=True)

    def write_partition(rows: Iterable[object]) -> None:
        import uuid

        from pyspark import TaskContext

        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx is not None else 0
        task_fs, task_base = _filesystem(target)
        final = f"{task_base}/part-{pid:05d}.txt"
        tmp = f"{task_base}/.part-{pid:05d}-{uuid.uuid4().hex}.tmp"
        with task_fs.open_output_stream(tmp) as out:
            for row in rows:
                out.write((render(row) + "\n").encode("utf-8"))
        task_fs.move(tmp, final)

    df.foreachPartition(write_partition)


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
