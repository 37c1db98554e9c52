"""Sums of amounts and number syntax checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import trim_control

# The syntax java.lang.Double.valueOf accepts after trimming, as its documentation states it:
# optional sign, NaN, Infinity, decimal digits with optional point and exponent, or a hex
# significand with a binary exponent; decimal and hex forms take an optional f/F/d/D suffix.
JAVA_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|"
    r"(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_java_double(text: Column | str) -> Column:
    """True when text, already trimmed, is in the syntax ``Double.parseDouble`` accepts."""
    return _col(text).rlike(JAVA_DOUBLE_PATTERN)


def parse_java_double(text: Column | str) -> Column:
    """The double value of text as ``Double.parseDouble`` reads it, null when it does not parse.

    Java's parser first trims characters up to U+0020, then accepts a sign, digits with an
    optional point and exponent, hex forms and ``f``/``d`` suffixes, ``NaN`` and ``Infinity``.
    Spark's string-to-double cast runs that same parser and only when it fails accepts
    spellings of its own such as ``inf`` or ``nan``. Those can only produce NaN or an infinity,
    so the full syntax check runs just for such results.
    """
    text = _col(text)
    value = text.try_cast("double")
    special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(special, F.when(is_java_double(trim_control(text)), value)).otherwise(value)


def amount_sum(amount: Column | str, factor: float | None = None) -> Column:
    """Sum of doubles, each multiplied by ``factor`` first; nulls are ignored.

    The last digits can vary with the order in which partitions are added up.
    """
    amount = _col(amount)
    return F.sum(amount if factor is None else amount * F.lit(float(factor)))
