"""Python code that runs inside tasks reaches executors that have no copy of the package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession
    from quarry.operators import udfs
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false").getOrCreate())
    df = spark.createDataFrame([(1, "Big  Blue-Mug", 60.0), (2, "x", 10.0)], "id long, title string, amount double")
    assert sorted(r[0] for r in df.select(udfs.title_key("title")).collect()) == ["bigbluemug", "x"]
    assert df.transform(udfs.filter_partitions, "amount", 50.0).count() == 1
    assert udfs.flat_map_words(df, "id", "title").count() == 3
    assert udfs.group_reduce_stats(df.selectExpr("title AS dept", "CAST(amount AS INT) AS salary"), "dept", "salary").count() == 2
    print("shipped")
    """
)


def test_task_functions_run_without_an_installed_package():
    workdir = tempfile.mkdtemp(prefix="quarry-foreign-cwd-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=REPO)],
        cwd=workdir,
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "shipped" in result.stdout, result.stderr[-3000:]
