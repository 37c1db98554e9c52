"""Text expressions against plain-Python versions of the same rules, on random strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.functions.numeric import parse_java_double
from quarry.functions.text import (
    has_visible_char,
    normalize_word,
    split_spaces,
    split_whitespace,
    trim_control,
)

# Alphabet with the characters the rules treat specially: spaces, tabs, CR, LF, VT, FF,
# other control characters, punctuation, accented and non-Latin letters.
ALPHABET = st.sampled_from(list(" \t\r\n\x0b\x0c\x01aZ9,.'-éÉßİK 　"))
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=40)

WS = re.compile(r"[ \t\n\x0b\x0c\r]+")


def java_split_spaces(line: str) -> list[str]:
    """Java's line.split(" +"): trailing empty strings removed, an empty line gives ['']."""
    if line == "":
        return [""]
    parts = re.split(" +", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(text: str) -> str:
    return text.strip("".join(chr(c) for c in range(0x21)))


def _frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_tokenizers_match_python(spark, texts):
    rows = (
        _frame(spark, texts)
        .select(
            "i",
            split_spaces("t").alias("spaces"),
            split_spaces("t", keep_empty=True).alias("java"),
            split_whitespace("t").alias("ws"),
            has_visible_char("t").alias("visible"),
        )
        .orderBy("i")
        .collect()
    )
    for text, row in zip(texts, rows):
        assert row.spaces == [p for p in text.split(" ") if p]
        assert row.java == java_split_spaces(text)
        assert row.ws == [p for p in WS.split(text) if p]
        assert row.visible == any(ord(c) > 0x20 for c in text)


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_normalize_and_trim_match_python(spark, texts):
    rows = (
        _frame(spark, texts)
        .select("i", normalize_word("t").alias("word"), trim_control("t").alias("trimmed"))
        .orderBy("i")
        .collect()
    )
    for text, row in zip(texts, rows):
        assert row.word == re.sub(r"[^a-z0-9]", "", text.lower())
        assert row.trimmed == java_trim(text)


NUMBERS = st.lists(
    st.one_of(
        st.floats(allow_nan=False, allow_infinity=False).map(repr),
        st.integers(-10**12, 10**12).map(str),
        st.text(st.sampled_from(list("0123456789.eE+-dDfFxXpPaN ")), max_size=8),
        st.sampled_from(["NaN", "-Infinity", "+Infinity", "inf", "nan", "Infinity", "1e999", "0x1p3"]),
    ),
    min_size=1,
    max_size=40,
)

JAVA_DECIMAL = re.compile(r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))")


def java_decimal_value(text: str):
    """Double.parseDouble for the decimal forms (hex forms are checked separately): the text
    is trimmed of characters up to U+0020 first, as Java does."""
    text = java_trim(text)
    if not JAVA_DECIMAL.fullmatch(text):
        return "invalid"
    body = re.sub(r"[fFdD]$", "", text) if not text.lstrip("+-").startswith(("NaN", "Infinity")) else text
    return float(body.replace("Infinity", "inf"))


@settings(max_examples=15, deadline=None)
@given(NUMBERS)
def test_java_double_parsing_matches_python(spark, texts):
    rows = _frame(spark, texts).select("i", "t", parse_java_double("t").alias("v")).orderBy("i").collect()
    for text, row in zip(texts, rows):
        if java_trim(text).lstrip("+-").lower().startswith("0x"):
            continue
        expected = java_decimal_value(text)
        if expected == "invalid":
            assert row.v is None, text
        elif expected != expected:
            assert row.v != row.v, text
        else:
            assert row.v == expected, text


MONEY = st.lists(st.integers(-10**11, 10**11).map(lambda cents: cents / 100), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(MONEY, st.integers(1, 7))
def test_sum_is_close_to_the_decimal_sum_under_any_partitioning(spark, values, parts):
    from decimal import Decimal

    from quarry.functions.numeric import amount_sum

    df = spark.createDataFrame([(v,) for v in values], "v double")
    expected = float(sum(Decimal(repr(v)) for v in values))
    largest = max(map(abs, values))
    for part in (df.repartition(parts), df.coalesce(1)):
        assert abs(part.agg(amount_sum("v")).first()[0] - expected) <= 1e-13 * len(values) * largest


LINE_CHARS = st.sampled_from(list("0123456789,. \t\r-+eEdfxXpNaI/"))
LINES = st.lists(
    st.one_of(
        st.text(LINE_CHARS, max_size=16),
        st.sampled_from(["orderId,customerId,amount", "orderId,customerId,amount\r", " 1 , 2 , 3.5 ", "1,2,NaN", "1,2,Infinity,x"]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_delimited_parsing_matches_python(spark, lines):
    from quarry.sources.delimited import parse_delimited

    df = spark.createDataFrame(
        [("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"
    )
    records, rejects = parse_delimited(df, mode="permissive")
    got_records = {r.line_no: (r.orderId, r.customerId, r.amount) for r in records.collect()}
    got_rejects = {r.line_no for r in rejects.collect()}

    want_records, want_rejects = {}, set()
    for i, line in enumerate(lines, start=1):
        if line == "orderId,customerId,amount" or all(ord(c) <= 0x20 for c in line):
            continue
        parts = line.split(",")
        value = java_decimal_value(parts[2]) if len(parts) >= 3 else "invalid"
        if java_trim(parts[2] if len(parts) >= 3 else "").lstrip("+-").lower().startswith("0x"):
            continue
        if value == "invalid":
            want_rejects.add(i)
        else:
            want_records[i] = (java_trim(parts[0]), java_trim(parts[1]), value)
    hex_lines = {i for i, line in enumerate(lines, start=1)
                 if len(line.split(",")) >= 3 and java_trim(line.split(",")[2]).lstrip("+-").lower().startswith("0x")}
    assert got_rejects - hex_lines == want_rejects
    for i, want in want_records.items():
        have = got_records[i]
        assert have[:2] == want[:2]
        assert (have[2] != have[2] and want[2] != want[2]) or have[2] == want[2]
    assert set(got_records) - hex_lines == set(want_records)
