"""Topic value parsing against a plain-Python reading of the same rules, on random records."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.streaming.topic import parse_order_events

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)
TIMES = ["2025-01-01T04:06:41Z", "2026-06-30T23:59:59Z", "2025-03-09T12:00:00.5Z", "not a time"]

SCALARS = st.one_of(
    st.integers(-(2**70), 2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(st.sampled_from(list("ab5 .é\"\\")), max_size=6),
    st.booleans(),
    st.none(),
    st.sampled_from(TIMES),
)
VALUES = st.one_of(SCALARS, st.lists(SCALARS, max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), SCALARS, max_size=2))
FIELDS = ["order_id", "customer_id", "product_id", "quantity", "amount", "currency", "status", "event_ts", "note"]
RECORDS = st.lists(
    st.tuples(st.dictionaries(st.sampled_from(FIELDS), VALUES, max_size=9), st.integers(0, 3)),
    min_size=1,
    max_size=30,
)


def _int(v, bounds):
    return v if type(v) is int and bounds[0] <= v <= bounds[1] else None


def expected(text: str) -> dict:
    """Missing, null or other JSON types give null; unparsable values give all nulls."""
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS[:-1]}
    ts = obj.get("event_ts")
    return {
        "order_id": _int(obj.get("order_id"), INT64),
        "customer_id": _int(obj.get("customer_id"), INT64),
        "product_id": _int(obj.get("product_id"), INT64),
        "quantity": _int(obj.get("quantity"), INT32),
        "amount": float(obj["amount"]) if type(obj.get("amount")) in (int, float) else None,
        "currency": obj.get("currency") if isinstance(obj.get("currency"), str) else None,
        "status": obj.get("status") if isinstance(obj.get("status"), str) else None,
        "event_ts": (
            dt.datetime.fromisoformat(ts.replace("Z", "+00:00")) if isinstance(ts, str) and ts in TIMES[:3] else None
        ),
    }


@settings(max_examples=12, deadline=None)
@given(RECORDS)
def test_parsing_matches_python(spark, records):
    texts = []
    for obj, cut in records:
        text = json.dumps(obj)
        texts.append(text[: len(text) // 2] if cut == 0 and len(text) > 2 else text)
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "partition int, offset bigint, value string")
    rows = {r.offset: r.asDict() for r in parse_order_events(df).collect()}
    for i, text in enumerate(texts):
        want = expected(text)
        got = rows[i]
        for field, value in want.items():
            have = got[field]
            if field == "event_ts" and have is not None:
                have = have.astimezone(dt.timezone.utc)
            if field == "amount" and value is not None and have is not None:
                assert have == value or abs(have - value) <= abs(value) * 1e-15, (text, field)
            else:
                assert have == value, (text, field, have, value)
