"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import tables


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of ``links``, which has ``a``, ``b``.

    In each round every node joins the one of itself and its neighbours that is first in a random
    order, and the links between joined nodes remain as the next graph, until none is left. A long
    chain loses a constant share of its nodes in each round.
    """
    links = tables.stored(links.select("a", "b").where("a <> b").distinct(), "links")
    found, turn = None, 0
    while found is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        place = lambda c: F.struct(F.xxhash64(c, F.lit(turn)), F.col(c).alias("id"))
        step = tables.stored(
            both.groupBy("a").agg(F.least(F.min(place("b")), F.min(place("a"))).getField("id").alias("root")), "component-step"
        )
        if found is None:
            found = step.select(F.col("a").alias("id"), "root")
        else:
            later = step.select(F.col("a").alias("root"), F.col("root").alias("next"))
            found = found.join(later, "root", "left").select("id", F.coalesce("next", "root").alias("root"))
        to = lambda side: step.select(F.col("a").alias(side), F.col("root").alias(f"{side}2"))
        links = tables.stored(
            links.join(to("a"), "a").join(to("b"), "b").select(F.col("a2").alias("a"), F.col("b2").alias("b")).where("a <> b").distinct(),
            "links",
        )
        turn += 1
    found = tables.stored(found, "component-roots")
    return found.join(found.groupBy("root").agg(F.min("id").alias("component")), "root").select("id", "component")
