"""Line and word operators: blank and header filters, tokenizers and word counts.

All of them are built-in expressions plus ``explode``, so tokenizing runs in generated code and
counting is a hash aggregation that combines counts on the map side before the shuffle. A heavy
head of common words therefore costs one partial count per task, not one row per token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import (
    has_visible_char,
    normalize_word,
    split_spaces,
    split_whitespace,
)


def drop_blank(df: DataFrame, column: str = "line") -> DataFrame:
    """Drop rows whose text has no character above U+0020 (empty, spaces, tabs, CR)."""
    return df.filter(has_visible_char(column))


def drop_header(df: DataFrame, header: str, column: str = "line") -> DataFrame:
    """Drop every row whose text equals ``header`` exactly, wherever it occurs."""
    return df.filter(F.col(column) != F.lit(header))


def drop_first_line_copies(
    df: DataFrame, column: str = "line", order: tuple[str, ...] = ("file_name", "line_no")
) -> DataFrame:
    """Drop every row equal to the first line, the first by ``order`` (file, then line).

    For inputs whose header is not known in advance: the first line is found by a scalar
    subquery that Spark evaluates once, so nothing passes through the driver, and "first" is
    defined by the ordering columns rather than by whichever partition happens to come first.
    """
    first = df.select(F.min_by(F.col(column), F.struct(*[F.col(c) for c in order]))).scalar()
    return df.filter(F.col(column) != first)


def _explode_tokens(df: DataFrame, keys: list[str], tokens, name: str) -> DataFrame:
    return df.select(*keys, F.posexplode(tokens).alias("_pos", name)).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("pos"), name
    )


def tokenize_spaces(
    df: DataFrame,
    keys: list[str],
    column: str = "line",
    name: str = "token",
    keep_empty: bool = False,
) -> DataFrame:
    """One row per token split at runs of spaces, with its 1-based position in the line."""
    return _explode_tokens(df, keys, split_spaces(column, keep_empty), name)


def tokenize_whitespace(
    df: DataFrame, keys: list[str], column: str = "line", name: str = "token"
) -> DataFrame:
    """One row per token split at runs of ASCII whitespace, with its 1-based position."""
    return _explode_tokens(df, keys, split_whitespace(column), name)


def normalize_tokens(
    df: DataFrame, keys: list[str], column: str = "line", name: str = "word"
) -> DataFrame:
    """Whitespace tokens lower-cased and stripped to a-z and 0-9; empty results dropped.

    Positions are those of ``tokenize_whitespace``, so a dropped token leaves a gap.
    """
    tokens = tokenize_whitespace(df, keys, column, "_token")
    return tokens.select(*keys, "pos", normalize_word("_token").alias(name)).filter(
        F.col(name) != F.lit("")
    )


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Case-sensitive counts of space-separated words, punctuation kept."""
    words = lines.select(F.explode(split_spaces(column)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def normalized_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """The normalized words of all non-blank lines, one row per occurrence."""
    tokens = drop_blank(lines, column).select(F.explode(split_whitespace(column)).alias("t"))
    return tokens.select(normalize_word("t").alias("word")).filter(F.col("word") != F.lit(""))


def word_count_normalized(lines: DataFrame, column: str = "line") -> DataFrame:
    """Counts of normalized words: whitespace split, lower-cased, stripped to a-z and 0-9.

    Tokens are counted as they stand, and only distinct ones are normalized and added up.
    """
    tokens = drop_blank(lines, column).select(F.explode(split_whitespace(column)).alias("t"))
    counts = tokens.groupBy("t").agg(F.count(F.lit(1)).alias("count"))
    words = counts.select(normalize_word("t").alias("word"), "count").filter(F.col("word") != F.lit(""))
    return words.groupBy("word").agg(F.sum("count").alias("count"))


def words_by_frequency(counts: DataFrame) -> DataFrame:
    """For each count, how many words have it and all of them in code-point order.

    The list of a count is built by partial ``collect_list`` aggregation, so each task sends
    one list per count. The group of words seen once is large by nature and is kept whole.
    """
    return (
        counts.groupBy("count")
        .agg(F.sort_array(F.collect_list("word")).alias("words"))
        .select("count", F.size("words").cast("bigint").alias("n_words"), "words")
    )


def word_weights(lines: DataFrame, document: str, column: str = "line") -> DataFrame:
    """How much each normalized word says about each document.

    The weight is ``count * ln((N + 1) / (files + 1))``, for a word's ``count`` in the document, the
    ``files`` that have it, and all ``N`` documents, those without words included; a word that all
    have weighs nothing. Words are counted once, by document. How many documents have a word is then
    a count of these rows, so very frequent words are no larger groups than others.
    """
    tokens = lines.select(document, F.explode(split_whitespace(column)).alias("t"))
    words = tokens.select(document, normalize_word("t").alias("word")).where(F.col("word") != F.lit(""))
    counts = words.groupBy(document, "word").agg(F.count(F.lit(1)).alias("count"))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.select(F.count_distinct(document)).scalar()
    weight = F.col("count") * F.log((total + 1) / (F.col("files") + 1))
    return counts.join(files, "word").select(document, "word", "count", "files", weight.alias("weight"))
