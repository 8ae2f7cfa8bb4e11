"""Requests that depend on each other in long chains, against serial models."""

from __future__ import annotations

import datetime as dt
import random

from builders import MONEY, T0, account, forms, tables, uid

ADMIN = uid(1, 1)


def serial_ticket_moves(holding: dict[str, str | None], requests: list[dict]) -> dict[str, tuple]:
    """One request at a time: a move is refused when another ticket holds the seat at that moment."""
    seat = dict(holding)
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        target, wanted = r["target"], r["form"].get("seat_id")
        if wanted and any(s == wanted and t != target for t, s in seat.items()):
            out[f"req-{r['seq']}"] = ("seat_not_found", None)
            continue
        seat[target] = wanted or None
        out[f"req-{r['seq']}"] = (None, seat[target])
    return out


def test_random_category_moves_match_serial(spark):
    """Category edits moving quota between two capacity-limited shows, in random order."""
    from loket.operators.category_updates import update_categories

    rng = random.Random(9)
    venues = [(uid(1, 4), "Hall", "S", "C", 100, "reserved"), (uid(2, 4), "Room", "S", "C", 80, "reserved")]
    shows = [(uid(1, 6), "One", dt.date(2024, 5, 1), "19:00:00", uid(1, 4), uid(2, 1), ""),
             (uid(2, 6), "Two", dt.date(2024, 5, 2), "19:00:00", uid(2, 4), uid(2, 1), "")]
    cats = {uid(i, 7): [uid(1 + i % 2, 6), 20] for i in range(1, 5)}
    db = tables(spark, accounts=[account(1, "admin"), account(2, "organizer")], venues=venues, shows=shows,
                ticket_categories=[(c, s, f"C{c[-1]}", q, MONEY("1.00")) for c, (s, q) in cats.items()])
    capacity = {uid(1, 6): 100, uid(2, 6): 80}
    reqs, want = [], {}
    for seq in range(1, 16):
        target, show, quota = uid(rng.randint(1, 4), 7), uid(rng.randint(1, 2), 6), rng.randint(1, 60)
        reqs.append({"seq": seq, "action": "category_update", "actor": ADMIN, "target": target,
                     "form": {"show_id": show, "name": "X", "quota": str(quota), "price": "1"}})
        others = sum(q for c, (s, q) in cats.items() if s == show and c != target)
        if others + quota > capacity[show]:
            want[f"req-{seq}"] = ("over_capacity", None, None)
        else:
            cats[target] = [show, quota]
            want[f"req-{seq}"] = (None, show, quota)
    out, final = update_categories(db, forms(spark, reqs))
    assert {r["request_id"]: (r["reason"], r["show_after"], r["quota_after"]) for r in out.collect()} == want
    assert {r["id"]: [r["show_id"], r["quota"]] for r in final.collect()} == cats


def test_random_promotion_uses_match_serial(spark):
    """Orders competing for two promotions with few uses left, some outside the promotion dates."""
    from builders import order_posts
    from loket.operators import orders

    rng = random.Random(21)
    promos = [
        (uid(1, 8), "AA", "percent", MONEY("10.00"), dt.date(2024, 1, 1), dt.date(2024, 12, 31), 6, 2),
        (uid(2, 8), "BB", "nominal", MONEY("5.00"), dt.date(2024, 3, 1), dt.date(2024, 3, 1), 9, 1),
    ]
    show = (uid(1, 6), "Show", dt.date(2024, 5, 1), "19:00:00", None, uid(2, 1), "")
    cat = (uid(1, 7), uid(1, 6), "VIP", 10, MONEY("40.00"))
    db = tables(spark, accounts=[account(1, "admin"), account(2, "organizer"), account(3, "customer")],
                promotions=promos, shows=[show], ticket_categories=[cat])
    left = {"AA": 4, "BB": 8}
    reqs, want = [], {}
    for seq in range(1, 21):
        code = rng.choice(["aa", " BB ", "cc", ""])
        day_shift = rng.choice([0, 1])
        ts = T0 + dt.timedelta(days=day_shift, minutes=seq)
        qty = rng.choice(["1", "2", "11"])
        reqs.append({"seq": seq, "actor": uid(3, 1), "category_id": uid(1, 7), "quantity": qty, "promo_code": code, "ts": ts})
        local_day = (ts + dt.timedelta(hours=7)).date()
        c = code.strip().upper()
        if qty == "11":
            want[f"ord-{seq}"] = "quantity_range"
        elif not c:
            want[f"ord-{seq}"] = None
        elif c in left and left[c] > 0 and (c == "AA" or local_day == dt.date(2024, 3, 1)):
            left[c] -= 1
            want[f"ord-{seq}"] = None
        else:
            want[f"ord-{seq}"] = "promo_unavailable"
    res = orders.place_orders(db, order_posts(spark, reqs))
    assert {r["request_id"]: r["reason"] for r in res.outcomes.collect()} == want
    used = {r["promo_code"]: r["usage_count"] for r in res.promotions.collect()}
    assert used == {"AA": 2 + 4 - left["AA"], "BB": 1 + 8 - left["BB"]}


def test_thousands_of_edits_of_one_contested_show_match_serial(spark):
    """All edits share one venue's capacity, so each depends on all before it."""
    from loket.operators.category_updates import update_categories

    rng = random.Random(9)
    venue = (uid(1, 4), "Hall", "Street", "City", 100, "free")
    shows = [(uid(i, 6), "Show", dt.date(2024, 5, 1), "19:00:00", uid(1, 4), uid(2, 1), "") for i in (1, 2)]
    quotas = {uid(i, 7): (uid(1, 6), 10) for i in range(1, 9)}
    cats = [(i, show, "VIP", quota, MONEY("5.00")) for i, (show, quota) in quotas.items()]
    db = tables(spark, accounts=[account(1, "admin")], venues=[venue], shows=shows, ticket_categories=cats)
    reqs, want = [], {}
    for seq in range(2000):
        target, show, quota = rng.choice(list(quotas)), uid(rng.choice([1, 1, 1, 2]), 6), rng.randint(1, 40)
        reqs.append({"seq": seq, "action": "category_update", "actor": ADMIN, "target": target,
                     "form": {"show_id": show, "name": "n", "quota": str(quota), "price": "1"}})
        fits = quota + sum(q for i, (s, q) in quotas.items() if s == show and i != target) <= 100
        want[f"req-{seq}"] = None if fits else "over_capacity"
        if fits:
            quotas[target] = (show, quota)
    out, final = update_categories(db, forms(spark, reqs))
    assert {r["request_id"]: r["reason"] for r in out.collect()} == want
    assert {r["id"]: (r["show_id"], r["quota"]) for r in final.collect()} == quotas
