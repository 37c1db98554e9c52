"""Every job with an expected-result SQL text returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import inspect

import pytest

from quarry.plans import categories, customers, extensions, feed, joins, layouts, mart, orders, products, storage, topic, words
from tests.oracle import assert_same_rows

MODULES = [orders, words, feed, joins, layouts, storage, topic, extensions, mart, categories, customers, products]
ORDERED = {"shoppers_by_id", "receipts_by_amount", "largest_purchases", "country_revenue", "customer_totals_from_feed", "order_ids_by_customer", "customer_totals_compared", "words_with_frequency"}


def _pairs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == module.__name__:
                yield pytest.param(fn, sql, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}")


PAIRS = list(_pairs())


def test_pairs_found():
    assert len(PAIRS) >= 73


@pytest.mark.parametrize("fn, sql", PAIRS)
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, fn, sql, scale):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(fn(spark, data_dir), data_dir, sql, ordered=fn.__name__ in ORDERED)
