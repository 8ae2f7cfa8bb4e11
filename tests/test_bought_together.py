"""Shows with buyers in common, when some customers buy nearly everything."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from builders import MONEY, T0
from loket.operators.trends import shows_bought_together
from loket.sources.schemas import ENTITY_SCHEMAS


@pytest.mark.parametrize("bulk_shows", [0, 3, 1000])
def test_every_buyer_counts_whoever_is_a_bulk_buyer(spark, bulk_shows):
    pick = random.Random(2)
    shows = [f"s{i:02}" for i in range(40)]
    orders = {(f"c{c}", s) for c in range(60) for s in pick.sample(shows, pick.choice([1, 1, 2, 3]))}
    orders |= {(f"bulk{b}", s) for b in range(3) for s in pick.sample(shows, 30)}
    rows = [(f"o{i}{n}", T0, "paid", MONEY("1.00"), c, s, None) for i, (c, s) in enumerate(sorted(orders)) for n in range(1 + i % 2)]
    rows.append(("x", T0, "pending", MONEY("1.00"), "c0", "unpaid", None))
    got = shows_bought_together(spark.createDataFrame(rows, ENTITY_SCHEMAS["ticket_orders"]), 4, bulk_shows).collect()
    buyers = {s: {c for c, t in orders if t == s} for s in shows}
    ranked = {s: [] for s in shows}
    for a, b in combinations(shows, 2):
        shared = len(buyers[a] & buyers[b])
        if shared:
            overlap = shared / len(buyers[a] | buyers[b])
            ranked[a].append((-overlap, -shared, b))
            ranked[b].append((-overlap, -shared, a))
    want = {(s, i, b, -n, -o) for s, found in ranked.items() for i, (o, n, b) in enumerate(sorted(found)[:4], 1)}
    assert {tuple(r) for r in got} == want
