"""Orders that get their tickets at once, against one-at-a-time models."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import replay
from builders import MONEY, T0, account, order_posts, tables, uid
from loket.operators import fulfilment, tickets
from loket.operators.orders import place_orders
from loket.plans import writes
from loket.sources.snapshots import open_snapshot, snapshot_tables
from loket.sources.tables import read_table, read_tables
from test_plans import plan_text


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_tickets_of_every_accepted_order(spark, data_dir, data):
    root = os.path.join(data_dir, data)
    got = writes.fulfil_orders(spark, root, history=f"fulfil-{data}").collect()
    outcomes = {r["request_id"]: r for r in writes.place_orders(spark, root).collect()}
    posts = {r["request_id"]: r for r in replay.table(root, "order_posts")}
    held = {t["seat_id"] for t in replay.table(root, "tickets")}
    reserved = {v["id"] for v in replay.table(root, "venues") if v["seating_type"] == "reserved"}
    venue_of = {s["id"]: s["venue_id"] for s in replay.table(root, "shows")}
    show_of = {c["id"]: c["show_id"] for c in replay.table(root, "ticket_categories")}
    seats = {s["id"]: s["venue_id"] for s in replay.table(root, "seats")}
    free = Counter(v for i, v in seats.items() if i not in held)
    want = {}
    for request in sorted((o for o in outcomes.values() if o["reason"] is None), key=lambda o: o["seq"]):
        venue = venue_of.get(show_of[request["category_id"]])
        quantity = posts[request["request_id"]]["quantity"]
        for number in range(1, int(quantity if quantity is not None else 1) + 1):
            seated = venue in reserved and free[venue] > 0
            free[venue] -= seated
            want[request["request_id"], number] = (request["category_id"], seated, venue if seated else None)
    assert want == {(r["request_id"], r["ticket_no"]): (r["category_id"], r["seated"], seats.get(r["seat_id"])) for r in got}
    taken = [r["seat_id"] for r in got if r["seated"]]
    assert taken and len(set(taken)) == len(taken) and not held & set(taken)
    # Everything is published together.
    before, after = (snapshot_tables(spark, open_snapshot(spark, root, name)) for name in ("none", f"fulfil-{data}"))
    new = after.tickets.join(before.tickets, "id", "left_anti")
    assert new.count() == len(got) and new.join(after.ticket_orders.selectExpr("id order_id"), "order_id").count() == len(got)
    assert new.select("code").distinct().count() == len(got) and new.join(before.tickets, "code").isEmpty()
    assert after.ticket_orders.count() - before.ticket_orders.count() == len({r["request_id"] for r in got})


def test_a_total_too_large_to_store_is_a_reason(spark):
    db = tables(spark, accounts=[account(3, "customer")], ticket_categories=[(uid(1, 7), uid(1, 6), "VIP", 10, MONEY("1000000000.00"))])
    posts = [{"seq": i, "actor": uid(3, 1), "category_id": uid(1, 7), "quantity": n} for i, n in enumerate(["9", "10"])]
    assert [(r["reason"], r["order_total"]) for r in place_orders(db, order_posts(spark, posts)).outcomes.orderBy("seq").collect()] == [
        (None, MONEY("9000000000.00")), ("total_too_large", None)]


def test_seats_and_tickets_are_read_once_to_seat_orders(spark, small, monkeypatch):
    db, plans = read_tables(spark, small), []
    accepted = place_orders(db, read_table(spark, small, "order_posts")).accepted
    monkeypatch.setattr(fulfilment, "settle", lambda df, write=fulfilment.settle: plans.append(plan_text(df)) or write(df))
    fulfilment.issue_with_orders(db, accepted)
    assert [sum(plan.count(f"/{name}.parquet]") for plan in plans) for name in ("seats", "tickets", "shows")] == [1, 1, 1]


def test_colliding_codes_are_drawn_again_without_moving_tickets(spark, monkeypatch):
    new = spark.createDataFrame([("a", "seat a"), ("b", "seat b")], "request_id string, seat_id string")
    drawn = {(r["request_id"], salt): r["code"] for salt in range(3)
             for r in new.select("request_id", tickets.ticket_code(F.col("request_id"), salt).alias("code")).collect()}
    written = []
    monkeypatch.setattr(tickets, "settle", lambda df, write=tickets.settle: written.append(df.columns) or write(df))
    assigned = lambda *stored: {r["request_id"]: (r["seat_id"], r["code"]) for r in tickets.assign_codes(
        new, spark.createDataFrame([(c,) for c in stored], "code string")).collect()}
    # Stored codes may be NULL or come twice.
    assert assigned(None, "TKT-0", "TKT-0") == {"a": ("seat a", drawn["a", 0]), "b": ("seat b", drawn["b", 0])}
    assert written == [["code"]]
    assert assigned(drawn["a", 0], drawn["a", 1]) == {"a": ("seat a", drawn["a", 2]), "b": ("seat b", drawn["b", 0])}
