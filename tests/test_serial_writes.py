"""Write operators on small made-up batches whose serial outcome is worked out by hand."""

from __future__ import annotations

import datetime as dt

from builders import MONEY, T0, account, forms, order_posts, tables, uid
from loket.operators import  orders, tickets
from loket.operators.category_updates import update_categories

ADMIN, ORG, CUST = uid(1, 1), uid(2, 1), uid(3, 1)


def base_accounts():
    return [account(1, "admin"), account(2, "organizer"), account(3, "customer")]


def reasons(df) -> list:
    return [r["reason"] for r in sorted(df.collect(), key=lambda r: r["seq"])]


def ticket_world(spark):
    venue = (uid(1, 4), "Hall", "Street", "City", 100, "reserved")
    show = (uid(1, 6), "Show", dt.date(2024, 5, 1), "19:00:00", uid(1, 4), ORG, "")
    cat = (uid(1, 7), uid(1, 6), "VIP", 10, MONEY("100.00"))
    order = (uid(1, 10), T0, "paid", MONEY("100.00"), CUST, uid(1, 6), None)
    seats = [(uid(i, 9), uid(1, 4), "A", "1", str(i)) for i in (1, 2, 3)]
    t = [
        (uid(1, 11), "TKT-0000000001", uid(1, 10), uid(1, 7), uid(1, 9), "active", T0),
        (uid(2, 11), "TKT-0000000002", uid(1, 10), uid(1, 7), None, "active", T0),
        (uid(2, 11), "TKT-0000000002", uid(1, 10), uid(1, 7), None, "active", T0),
    ]
    return tables(spark, accounts=base_accounts(), venues=[venue], shows=[show], ticket_categories=[cat],
                  ticket_orders=[order], seats=seats, tickets=t)


def test_issue_one_seat_twice(spark):
    db = ticket_world(spark)
    form = {"order_id": uid(1, 10), "category_id": uid(1, 7)}
    req = forms(spark, [
        {"seq": 1, "action": "ticket_create", "actor": ORG, "form": {**form, "seat_id": uid(2, 9)}},
        {"seq": 2, "action": "ticket_create", "actor": ADMIN, "form": {**form, "seat_id": uid(2, 9)}},
        {"seq": 3, "action": "ticket_create", "actor": ADMIN, "form": {**form, "seat_id": uid(1, 9)}},
        {"seq": 4, "action": "ticket_create", "actor": ADMIN, "form": form},
        {"seq": 5, "action": "ticket_create", "actor": CUST, "form": form},
    ])
    out, new = tickets.issue_tickets(db, req)
    assert reasons(out) == [None, "seat_not_found", "seat_not_found", None, "forbidden"]
    coded = tickets.finish_new_tickets(db, new).collect()
    assert len({r["code"] for r in coded}) == 2 and all(r["code"].startswith("TKT-") for r in coded)


def test_category_update_excludes_itself(spark):
    venue = (uid(1, 4), "Hall", "Street", "City", 100, "reserved")
    show = (uid(1, 6), "Show", dt.date(2024, 5, 1), "19:00:00", uid(1, 4), ORG, "")
    cats = [(uid(1, 7), uid(1, 6), "A", 60, MONEY("1.00")), (uid(2, 7), uid(1, 6), "B", 40, MONEY("1.00"))]
    db = tables(spark, accounts=base_accounts(), venues=[venue], shows=[show], ticket_categories=cats)

    def upd(seq, q):
        return {"seq": seq, "action": "category_update", "actor": ORG, "target": uid(1, 7),
                "form": {"show_id": uid(1, 6), "name": "A", "quota": q, "price": "1"}}

    out, c = update_categories(db, forms(spark, [upd(1, "60"), upd(2, "61"), upd(3, "50")]))
    assert reasons(out) == [None, "over_capacity", None]
    assert {r["id"]: r["quota"] for r in c.collect()}[uid(1, 7)] == 50


def test_last_promotion_use(spark):
    promo = (uid(1, 8), "GEMA25", "percent", MONEY("25.00"), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 5, 4)
    show = (uid(1, 6), "Show", dt.date(2024, 5, 1), "19:00:00", None, ORG, "")
    cat = (uid(1, 7), uid(1, 6), "VIP", 10, MONEY("100.00"))
    db = tables(spark, accounts=base_accounts(), promotions=[promo], shows=[show], ticket_categories=[cat])
    req = order_posts(spark, [
        {"seq": 1, "actor": CUST, "category_id": uid(1, 7), "quantity": "11", "promo_code": " gema25 "},
        {"seq": 2, "actor": CUST, "category_id": uid(1, 7), "quantity": "2", "promo_code": "Gema25"},
        {"seq": 3, "actor": CUST, "category_id": uid(1, 7), "quantity": "1", "promo_code": "GEMA25"},
        {"seq": 4, "actor": CUST, "category_id": uid(1, 7).replace("-", "").upper()},
        {"seq": 5, "actor": CUST, "category_id": uid(1, 7), "quantity": ""},
        {"seq": 6, "actor": ORG, "category_id": uid(1, 7)},
    ])
    res = orders.place_orders(db, req)
    rows = sorted(res.outcomes.collect(), key=lambda r: r["seq"])
    assert [r["reason"] for r in rows] == ["quantity_range", None, "promo_unavailable", None, "bad_input", "forbidden"]
    assert rows[1]["order_total"] == MONEY("150.00") and rows[3]["order_total"] == MONEY("100.00")
    assert {r["id"]: r["usage_count"] for r in res.promotions.collect()} == {uid(1, 8): 5}


def test_capacity_fold_of_any_size_equals_serial(spark):
    """Shows with more requests than one task may hold are decided by running sums."""
    import random

    from loket.operators.budget import capacity_fold

    rng = random.Random(7)
    rooms = {"show-a": 300, "show-b": 90, "show-c": 0, "show-d": -5, "show-e": 60_000, "show-f": 10**9}
    most = {"show-e": 900, "show-f": 2**31}
    keys = [rng.choice(list(rooms)) for _ in range(3000)]
    rows = [(f"r{i}", i, k, rng.randint(1, rng.choice([5, most.get(k, 40)])), rooms[k]) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "request_id string, seq bigint, key string, quota bigint, room bigint")
    want, left = {}, dict(rooms)
    for rid, _, k, q, _ in rows:
        want[rid] = q <= left[k]
        left[k] -= q if want[rid] else 0
    for group_rows in (10_000, 7):
        got = {r["request_id"]: r["fits"] for r in capacity_fold(df, group_rows).collect()}
        assert got == want
