"""Dividing order totals among tickets, and the history of payment statuses, on small made-up sites."""

from __future__ import annotations

import datetime as dt

from builders import MONEY, T0, account, forms, tables, uid
from loket.operators.order_money import order_status_history, revenue_by_category


def order(n: int, status: str | None, total: str = "1.00") -> tuple:
    return (uid(n, 10), T0, status, MONEY(total), uid(9, 1), uid(1, 6), None)


def ticket(n: int, order_no: int, category: int) -> tuple:
    return (uid(n, 11), f"TKT-{n:010d}", uid(order_no, 10), uid(category, 7), None, "active", T0)


def test_every_cent_of_paid_orders_goes_to_one_category(spark):
    tickets = [ticket(1, 1, 1), ticket(2, 1, 1), ticket(3, 1, 2), ticket(4, 3, 1), ticket(5, 3, 2), ticket(6, 3, 2), ticket(7, 4, 1), ticket(8, 5, 3),
               ticket(9, 6, 3), ticket(10, 6, 1), ticket(11, 2, 8)]
    db = tables(
        spark, ticket_categories=[(uid(c, 7), uid(1, 6), "VIP", 5, MONEY(price)) for c, price in ((1, "10.00"), (2, "10.00"), (3, "0.00"))],
        ticket_orders=[order(1, "paid", "10.00"), order(2, "paid", "5.00"), order(3, "paid", "-1.00"), order(4, "pending", "7.00"), order(5, "paid", "2.00"),
                       order(6, "paid", "3.00")],
        tickets=[*tickets, tickets[0]])
    got = {r["category_id"]: tuple(r)[1:] for r in revenue_by_category(db).collect()}
    # Order 1: 3.34, 3.33 and 3.33. Order 3: -0.33, -0.33 and -0.34. Of order 6, the free ticket gets nothing.
    assert got == {uid(1, 7): (3, 4, MONEY("9.34")), uid(2, 7): (2, 3, MONEY("2.66")), uid(3, 7): (2, 2, MONEY("2.00")), "": (1, 0, MONEY("5.00"))}


def test_statuses_last_until_the_next_change_or_the_removal(spark):
    admin = account(1, "admin")
    db = tables(spark, accounts=[admin, account(2, "customer")], ticket_orders=[order(1, "pending"), order(2, None), order(3, "paid")])
    change = lambda seq, n, status, actor=admin[0], action="order_update": {
        "seq": seq, "action": action, "actor": actor, "target": uid(n, 10).upper(), "form": {"payment_status": status}}
    log = [change(1, 1, "pending"), change(2, 1, "paid"), change(3, 1, None), change(4, 1, "paid"), change(5, 1, "cancelled", account(2, "customer")[0]),
           change(6, 1, ""), change(7, 1, None, action="order_delete"), change(8, 1, "paid"), change(9, 2, "paid")]
    at = lambda seq: T0 + dt.timedelta(minutes=seq)
    rows = order_status_history(db, forms(spark, [*log, log[1]])).orderBy("order_id", "version").collect()
    plain = lambda t: t and t.replace(tzinfo=T0.tzinfo)
    assert [(*tuple(r)[:3], plain(r["valid_from"]), plain(r["valid_to"])) for r in rows] == [
        (uid(1, 10), 1, "pending", None, at(2)), (uid(1, 10), 2, "paid", at(2), at(6)), (uid(1, 10), 3, "", at(6), at(7)),
        (uid(2, 10), 1, None, None, at(9)), (uid(2, 10), 2, "paid", at(9), None), (uid(3, 10), 1, "paid", None, None)]
