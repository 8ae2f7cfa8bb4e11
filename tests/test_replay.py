"""Write jobs without reference SQL against one-at-a-time Python replays on real tables."""

from __future__ import annotations

import os

import pytest

import replay
from loket.operators.category_updates import update_categories
from loket.operators.requests import parse_form_numbers
from loket.sources.tables import read_table, read_tables


def outcomes(df, *cols):
    return {r["request_id"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_update_categories(spark, root):
    out, _ = update_categories(read_tables(spark, root), read_table(spark, root, "form_posts"))
    assert outcomes(out, "reason", "show_after", "quota_after") == replay.update_categories(root)


def test_parse_form_numbers(spark, root):
    df = parse_form_numbers(read_table(spark, root, "form_posts"))
    got = {(r["request_id"], r["field"]): (r["raw_value"], r["value"], r["ok"]) for r in df.collect()}
    assert got == replay.parse_form_numbers(root)


def test_approx_show_buyers_within_bounds(spark, root):
    from loket.plans.reports import approx_show_buyers

    exact = {}
    for o in replay.table(root, "ticket_orders"):
        exact.setdefault(o["show_id"], set()).add(o["customer_id"])
    got = {r["show_id"]: r["buyers_estimate"] for r in approx_show_buyers(spark, root).collect()}
    assert set(got) == set(exact)
    close = 0
    for show, buyers in exact.items():
        n = len(buyers)
        if n < 100:
            assert got[show] == n
        assert abs(got[show] - n) <= 0.15 * n
        close += abs(got[show] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)
