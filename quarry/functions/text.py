"""Tokenizing and normalizing text with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of the space character U+0020 only; tabs and CR stay inside tokens.
SPACE_RUN = " +"
# Runs of ASCII whitespace: space, tab, LF, VT, FF and CR (Java's \s class).
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# Characters a normalized word keeps.
NOT_WORD_CHAR = r"[^a-z0-9]"
# Characters up to U+0020: the set Java's String.trim removes.
CONTROL_AND_SPACE_CHARS = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _drop_empty(arr: Column) -> Column:
    return F.filter(arr, lambda t: t != F.lit(""))


def split_spaces(line: Column | str, keep_empty: bool = False) -> Column:
    """Tokens of a line split at runs of spaces only.

    By default empty tokens are dropped. With ``keep_empty`` the result follows Java's
    ``String.split(" +")``: an empty line gives one empty token, a line of only spaces gives
    none, a leading run of spaces gives a leading empty token and trailing empties are removed.
    """
    line = _col(line)
    if not keep_empty:
        return _drop_empty(F.split(line, SPACE_RUN))
    empty = F.array().cast("array<string>")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(F.rtrim(line) == F.lit(""), empty)
        .otherwise(F.split(F.rtrim(line), SPACE_RUN))
    )


def split_whitespace(line: Column | str) -> Column:
    """Non-empty tokens of a line split at runs of ASCII whitespace."""
    return _drop_empty(F.split(_col(line), ASCII_WHITESPACE_RUN))


def normalize_word(token: Column | str, drop_pattern: str = NOT_WORD_CHAR) -> Column:
    """Lower-case a token, then delete every character matching ``drop_pattern``.

    Characters are deleted, not split at: ``it's`` gives ``its`` and ``Été`` gives ``t``.
    """
    return F.regexp_replace(F.lower(_col(token)), drop_pattern, "")


def has_visible_char(line: Column | str) -> Column:
    """True when the text holds at least one character above U+0020."""
    return _col(line).rlike(r"[^\x00-\x20]")


def trim_control(text: Column | str) -> Column:
    """Strip every character up to U+0020 from both ends, as Java's ``trim`` does.

    Spark's one-argument ``trim`` removes only spaces; this form names the whole set of
    characters to strip, which stays a plain character scan rather than a regex.
    """
    return F.trim(_col(text), F.lit(CONTROL_AND_SPACE_CHARS))
