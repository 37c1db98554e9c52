"""Session settings and the shared scratch folder.

Jobs that stage files, write tables or keep streaming checkpoints put them under the folder that
``spark.checkpoint.dir`` names. On a cluster that setting must point at storage every executor
can reach (HDFS, an object store, a shared mount). A local session without it gets a fresh
temporary folder, which is only ever done for ``local`` masters.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    max_partition_bytes: int | None = None,
    advisory_partition_bytes: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the web UI off and adaptive execution on.

    The tunables are the ones a pipeline usually sets: shuffle width, input split size, the
    adaptive target size of shuffle partitions and the shared scratch folder
    (``spark.checkpoint.dir``). ``None`` keeps Spark's value.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if max_partition_bytes is not None:
        conf["spark.sql.files.maxPartitionBytes"] = str(max_partition_bytes)
    if advisory_partition_bytes is not None:
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(advisory_partition_bytes)
    if checkpoint_dir is not None:
        conf[CHECKPOINT_KEY] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the scratch root, setting a temporary one only for an unset local session."""
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        try:
            current = spark.sparkContext.getCheckpointDir()
        except Exception:
            current = None
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="quarry-scratch-")
    spark.conf.set(CHECKPOINT_KEY, local)
    try:
        spark.sparkContext.setCheckpointDir(local)
    except Exception:
        pass
    return local


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the scratch root for one run of one job.

    Nothing is created here: the writer that uses the path creates it. Each call gives a new
    path, so a job never overwrites or deletes files that an earlier run left behind.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/quarry/{name}-{uuid.uuid4().hex}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table or view name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
