"""Promotions that share a code, against requests handled one at a time. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import MONEY, T0, account, order_posts, tables, uid
from loket.operators.orders import place_orders
from loket.plans import streams, writes
from oracle import diff, duck, rows_of_duck, rows_of_spark


def site(spark, seed: int = 3):
    """Thirty days of requests for codes that up to six promotions share, some of them valid at the same time."""
    pick = random.Random(seed)
    day = lambda n: T0.date() + dt.timedelta(n)
    promotions = []
    for i, code in enumerate(["SALE", "SALE", "sale", "Sale", "SALE", "SALE", "ONE", "TWO", "two"]):
        start = pick.randrange(20)
        promotions.append((uid(i, 8), code, pick.choice(["percent", "nominal"]), MONEY(i + 1), day(start), day(start + pick.randrange(15)), pick.randrange(5, 40), 4))
    db = tables(spark, accounts=[account(3, "customer")], ticket_categories=[(uid(1, 7), uid(1, 6), "VIP", 10, MONEY("100.00"))], promotions=promotions)
    posts = [{"seq": i, "ts": T0 + dt.timedelta(minutes=i * 70 if i % 9 else pick.randrange(40000)), "logged_at": T0 + dt.timedelta(seconds=i), "actor": uid(3, 1),
              "category_id": uid(1, 7), "quantity": "2", "promo_code": pick.choice(["sale", "SALE ", "one", "Two", "none", None])} for i in range(600)]
    return db, posts


def serial(db, posts: list[dict]) -> dict[int, str | None]:
    """The promotion that serves each request: the first by code and id that is valid and has a use left."""
    promotions = sorted((r.asDict() for r in db.promotions.collect()), key=lambda p: (p["promo_code"], p["id"]))
    served = {}
    for post in posts:
        day, code = (post["ts"] + dt.timedelta(hours=7)).date(), (post["promo_code"] or "").strip().lower()
        fits = [p for p in promotions if p["promo_code"].lower() == code and p["start_date"] <= day <= p["end_date"] and p["usage_count"] < p["usage_limit"]]
        if fits:
            fits[0]["usage_count"] += 1
        served[post["seq"]] = fits[0]["id"] if fits else None
    return served


def test_promotions_with_one_code_serve_in_turn(spark):
    db, posts = site(spark)
    placed = place_orders(db, order_posts(spark, posts))
    want = serial(db, posts)
    assert {r["seq"]: r["promotion_id"] for r in placed.outcomes.collect()} == want
    assert len(set(want.values())) > 6
    uses = {r["id"]: r["usage_count"] - 4 for r in placed.promotions.collect()}
    assert uses == {p: list(want.values()).count(p) for p in uses}


@pytest.fixture(scope="module")
def stored_site(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("shared"))
    db, posts = site(spark)
    for name, rows in db.as_dict().items():
        rows.write.parquet(f"{path}/{name}.parquet")
    order_posts(spark, posts).write.parquet(f"{path}/order_posts.parquet")
    return path


@pytest.mark.parametrize("job, sql", [
    (writes.place_orders, writes.PLACE_ORDERS_SQL),
    (writes.order_outcome_daily, writes.ORDER_OUTCOME_DAILY_SQL),
    (streams.stream_place_orders, writes.STREAM_PLACE_ORDERS_SQL),
])
def test_jobs_match_sql(spark, stored_site, job, sql):
    got, want = rows_of_spark(job(spark, stored_site)), rows_of_duck(duck(stored_site), sql)
    assert got and not diff(got, want), diff(got, want)


def test_an_order_too_large_to_store_uses_nothing_up(spark):
    day = T0.date()
    promotions = [(uid(1, 8), "BIG", "percent", MONEY("1.00"), day, day, 1, 0), (uid(2, 8), "BIG", "percent", MONEY("90.00"), day, day, 1, 0)]
    db = tables(spark, accounts=[account(3, "customer")], ticket_categories=[(uid(1, 7), uid(1, 6), "VIP", 10, MONEY("9000000000.00"))], promotions=promotions)
    posts = [{"seq": i, "actor": uid(3, 1), "category_id": uid(1, 7), "quantity": n, "promo_code": "big"} for i, n in enumerate(["2", "1", "2", "1"])]
    assert [(r["reason"], r["promotion_id"], r["order_total"]) for r in place_orders(db, order_posts(spark, posts)).outcomes.orderBy("seq").collect()] == [
        ("total_too_large", None, None), (None, uid(1, 8), MONEY("8910000000.00")), (None, uid(2, 8), MONEY("1800000000.00")), ("promo_unavailable", None, None)]


def test_orders_with_shared_codes_get_their_tickets(spark, stored_site):
    db, posts = site(spark)
    accepted = {f"ord-{seq}" for seq, promotion in serial(db, posts).items() if promotion or posts[seq]["promo_code"] is None}
    got = {(r["request_id"], r["ticket_no"]) for r in writes.fulfil_orders(spark, stored_site).collect()}
    assert got == {(request, number) for request in accepted for number in (1, 2)}
