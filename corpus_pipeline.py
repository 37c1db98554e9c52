"""From raw documents to token ids: quality filter, near-duplicates, repeated passages, benchmark
passages, piece encoding.

Each stage takes the documents that the one before kept, and returns them in the columns of
``documents``; the last adds the piece ids. ``run`` writes every stage's result to the shared
scratch folder and reads it back, so a lost executor repeats at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, minhash_dedup, pieces, quality, suffix_dedup, tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier takes for low quality or toxic."""
    model = quality.fit(docs, tables.read(spark, sf_dir, "labels"))
    return quality.score(docs, model).where("score >= 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return minhash_dedup.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut 50-byte passages that earlier documents have; a character that is cut through goes
    whole. Documents with nothing left are dropped."""
    found = suffix_dedup.remove_repeats(docs, as_text=True).where("n_removed = 0 OR length(kept) > 0")
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    whole = F.col("n_removed") == 0
    columns = [F.when(~whole, new[c]).otherwise(F.col(f"row.`{c}`")) if c in new else F.col(f"row.`{c}`") for c in docs.columns]
    return found.select(*(value.alias(c) for value, c in zip(columns, docs.columns)))


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold 10 or more consecutive words of a benchmark item."""
    found = decontaminate.find_benchmark(docs, tables.read(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids, and take as text what they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.decode(pieces.encode(docs, model), model)
    columns = [F.col("decoded").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return found.select(*columns, F.col("ids").alias("piece_ids"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_benchmarks),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
