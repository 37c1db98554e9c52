"""Jobs over raw text lines: blank-line filter, tokenizers and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import text as txt
from quarry.sources.files import read_dataset

WORD_KEYS = ["file_name", "line_no"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "word_lines")


def visible_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding at least one character above U+0020, unchanged."""
    return txt.drop_blank(read_dataset(spark, data_dir, "word_lines"), "line")


VISIBLE_LINES_SQL = r"""
SELECT file_name, line_no, line FROM word_lines WHERE regexp_matches(line, '[^\x00-\x20]')
"""


def space_tokens(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    """One row per token split at runs of spaces, with its position among kept tokens."""
    return txt.tokenize_spaces(_lines(spark, data_dir), WORD_KEYS, "line", "token", keep_empty)


SPACE_TOKENS_SQL = """
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT file_name, line_no, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos
  FROM (SELECT file_name, line_no,
               list_filter(string_split_regex(line, ' +'), lambda x: x <> '') AS toks
        FROM word_lines))
"""


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token split at runs of ASCII whitespace, with its position."""
    return txt.tokenize_whitespace(_lines(spark, data_dir), WORD_KEYS, "line", "token")


WHITESPACE_TOKENS_SQL = r"""
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT file_name, line_no, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos
  FROM (SELECT file_name, line_no,
               list_filter(string_split_regex(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS toks
        FROM word_lines))
"""


def normalized_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens lower-cased and stripped to a-z and 0-9, empties dropped."""
    return txt.normalize_tokens(_lines(spark, data_dir), WORD_KEYS, "line", "word")


NORMALIZED_TOKENS_SQL = f"""
SELECT file_name, line_no, pos, word FROM (
  SELECT file_name, line_no, pos, regexp_replace(lower(token), '[^a-z0-9]', '', 'g') AS word
  FROM ({WHITESPACE_TOKENS_SQL}))
WHERE word <> ''
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive counts of space-separated words, punctuation kept."""
    return txt.word_count(_lines(spark, data_dir), "line")


WORD_COUNTS_SQL = """
SELECT token AS word, COUNT(*) AS count FROM (
  SELECT unnest(list_filter(string_split_regex(line, ' +'), lambda x: x <> '')) AS token
  FROM word_lines)
GROUP BY token
"""


def normalized_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of normalized words over all non-blank lines."""
    return txt.word_count_normalized(_lines(spark, data_dir), "line")


NORMALIZED_WORD_COUNTS_SQL = r"""
SELECT word, COUNT(*) AS count FROM (
  SELECT regexp_replace(lower(token), '[^a-z0-9]', '', 'g') AS word FROM (
    SELECT unnest(string_split_regex(line, '[ \t\n\x0B\f\r]+')) AS token
    FROM word_lines WHERE regexp_matches(line, '[^\x00-\x20]')))
WHERE word <> ''
GROUP BY word
"""


def words_per_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each count of the normalized word counts, the words that have it."""
    return txt.words_by_frequency(normalized_word_counts(spark, data_dir))


WORDS_PER_FREQUENCY_SQL = f"""
SELECT count, COUNT(*) AS n_words, list_sort(list(word)) AS words
FROM ({NORMALIZED_WORD_COUNTS_SQL})
GROUP BY count
"""


def words_with_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with its count, the words of one count side by side.

    Unlike a list per count, no row grows with the number of words seen once.
    """
    return normalized_word_counts(spark, data_dir).select("count", "word").orderBy("count", "word")


WORDS_WITH_FREQUENCY_SQL = f"""
SELECT count, word FROM ({NORMALIZED_WORD_COUNTS_SQL}) ORDER BY count, word
"""


def file_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each file is about: its normalized words, weighted up the more often it has them and
    down the more files do."""
    return txt.word_weights(_lines(spark, data_dir), "file_name", "line")


FILE_WORD_WEIGHTS_SQL = r"""
WITH counts AS (
  SELECT file_name, word, COUNT(*) AS count FROM (
    SELECT file_name, regexp_replace(lower(token), '[^a-z0-9]', '', 'g') AS word FROM (
      SELECT file_name, unnest(string_split_regex(line, '[ \t\n\x0B\f\r]+')) AS token FROM word_lines))
  WHERE word <> '' GROUP BY file_name, word),
spread AS (SELECT word, COUNT(*) AS files FROM counts GROUP BY word)
SELECT file_name, word, count, files,
       count * ln(((SELECT COUNT(DISTINCT file_name) FROM word_lines) + 1) / (files + 1)) AS weight
FROM counts JOIN spread USING (word)
"""
