"""Trees stored as rows with a parent, of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_dir


def ancestors(nodes: DataFrame, node: str = "id", parent: str = "parent_id") -> DataFrame:
    """Each node with itself and every node above it, as distinct pairs ``node, ancestor``.

    Each round joins the pairs found so far with themselves, which doubles the number of levels they
    span, so 1,000 levels take ten rounds. It ends when a round finds nothing new, also where parent
    links form a loop. A parent that is null or not a node itself ends the climb. Rounds are written
    to the scratch folder, so that the plan doesn't grow with the depth.
    """
    spark = nodes.sparkSession
    nodes = nodes.select(F.col(node).alias("node"), F.col(parent).alias("ancestor")).where("node IS NOT NULL")
    itself = nodes.select("node", F.col("node").alias("ancestor"))
    known = nodes.select(F.col("node").alias("ancestor"))
    pairs, found = itself.unionAll(nodes.join(known, "ancestor", "left_semi").select("node", "ancestor")).distinct(), -1
    while True:
        path = scratch_dir(spark, "ancestors")
        pairs.write.parquet(path)
        pairs = spark.read.parquet(path)
        before, found = found, pairs.count()
        if found == before:
            return pairs
        upper = pairs.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("above"))
        # every node is its own ancestor, so this keeps the pairs there are
        pairs = pairs.join(upper, "ancestor").select("node", F.col("above").alias("ancestor")).distinct()
