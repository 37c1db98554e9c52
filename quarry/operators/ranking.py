"""Scores of nodes by the links that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_dir


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """The chance of being at each node, for someone who follows random links and now and then, with
    a chance of ``1 - damping``, starts again at a random node.

    ``nodes`` has distinct ``id``; ``links`` has ``a``, ``b`` and ``weight``, one row for each pair of
    nodes. A node without links leads to all nodes alike. Returns ``id`` and ``score``; scores add up
    to 1. Rounds go on until no score changes by more than its share ``tolerance``. Each is written to
    the scratch folder, so a lost executor repeats one round at most. Nodes meet their links in
    shuffles only: a broadcast would take all nodes through the driver in every round.
    """
    spark = nodes.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    out = links.groupBy("a").agg(F.sum("weight").alias("out")).hint("shuffle_hash")
    shares = stored(links.join(out, "a").select("a", "b", (F.col("weight") / F.col("out")).alias("share")), "link-shares")
    n = nodes.count()
    ends = F.col("a").isNull().alias("end")
    scores = nodes.join(out, nodes["id"] == out["a"], "left").select("id", ends, F.lit(1.0 / max(n, 1)).alias("score"))
    scores, change = stored(scores, "link-rank"), 1.0
    lost = scores.agg(F.sum(F.when(F.col("end"), F.col("score")))).first()[0] or 0.0
    while n and change > tolerance:
        got = scores.hint("shuffle_hash").join(shares, F.col("id") == F.col("a")).groupBy("b").agg(F.sum(F.col("score") * F.col("share")).alias("got"))
        new = (1 - damping + damping * lost) / n + damping * F.coalesce("got", F.lit(0.0))
        moved = F.abs(F.col("score") - F.col("before")) / F.col("score")
        both = scores.join(got.hint("shuffle_hash"), F.col("id") == F.col("b"), "left").select("id", "end", new.alias("score"), F.col("score").alias("before"))
        scores = stored(both, "link-rank")
        change, lost = scores.agg(F.max(moved), F.coalesce(F.sum(F.when(F.col("end"), F.col("score"))), F.lit(0.0))).first()
    scores = scores.select("id", "score")
    return scores
