"""Read operators on small made-up tables with the odd cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from builders import MONEY, T0, account, order_posts, tables, uid
from loket.operators import listings, relations, requests, summaries
from loket.operators.common import Viewer

ADMIN, ORG, CUST, CUST2 = uid(1, 1), uid(2, 1), uid(3, 1), uid(4, 1)


def world(spark):
    venue = (uid(1, 4), "Hall", "Street", "City", 100, "reserved")
    shows = [
        (uid(1, 6), "100% Live", dt.date(2024, 5, 1), "19:00:00", uid(1, 4), ORG, ""),
        (uid(2, 6), "Live", dt.date(2024, 5, 2), "19:00:00", None, None, ""),
    ]
    orders = [
        (uid(1, 10), T0, "paid", MONEY("100.00"), CUST, uid(1, 6), None),
        (uid(2, 10), T0 + dt.timedelta(hours=1), "Paid", MONEY("50.00"), CUST, uid(1, 6), None),
        (uid(3, 10), T0, "pending", MONEY("10.00"), CUST, uid(2, 6), None),
    ]
    seats = [(uid(i, 9), uid(1, 4), "A", "1", n) for i, n in ((1, "2"), (2, "10"), (3, "07"))]
    artists = [(uid(1, 5), "Band", "Rock"), (uid(2, 5), "band two", "rock"), (uid(3, 5), "Solo", ""),
               (uid(4, 5), "Trio", " Rock")]
    return tables(
        spark,
        accounts=[account(1, "admin"), account(2, "organizer"), account(3, "customer"), account(4, "customer")],
        venues=[venue], shows=shows, ticket_orders=orders, seats=seats, artists=artists,
    )


def test_order_search_by_id_and_literal_percent(spark):
    db = world(spark)
    admin = Viewer(ADMIN, "admin")
    by_id = listings.order_list(db, admin, uid(1, 10).replace("-", "").upper())
    assert [r["order_id"] for r in by_id.collect()] == [uid(1, 10)]
    assert listings.order_list(db, admin, uid(1, 10)[:8]).count() == 0
    pct = listings.order_list(db, admin, "%")
    assert {r["show_title"] for r in pct.collect()} == {"100% Live"}
    assert listings.order_list(db, Viewer(None, None), "").count() == 0


def test_summary_of_nothing_is_one_row_of_zeros(spark):
    db = world(spark)
    row = summaries.organizer_order_summary(db, Viewer(uid(9, 1), "organizer")).collect()
    assert len(row) == 1 and tuple(row[0]) == (0, 0, 0, MONEY("0.00"))
    mine = summaries.organizer_order_summary(db, Viewer(ORG, "organizer")).first()
    assert (mine["total_orders"], mine["paid_count"], mine["revenue"]) == (2, 1, MONEY("100.00"))


def test_dashboard_for_customer_without_orders(spark):
    db = world(spark)
    rows = {r["account_id"]: r for r in summaries.dashboard_counts(db).collect()}
    empty = rows[CUST2]
    assert (empty["tickets_count"], empty["orders_count"], empty["shows_count"], empty["seats_count"]) == (0, 0, 2, 3)
    assert rows[ORG]["shows_count"] == 1 and rows[ORG]["orders_count"] == 2


def test_seats_sort_by_byte_value(spark):
    db = world(spark)
    got = [r["number"] for r in listings.seat_list(db).collect()]
    assert got == ["07", "10", "2"]


def test_genres_case_sensitive_and_filter_ascii_insensitive(spark):
    db = world(spark)
    assert [r["genre"] for r in listings.artist_genres(db).collect()] == [" Rock", "Rock", "rock"]
    assert {r["name"] for r in listings.artist_list(db, genre=" ROCK ").collect()} == {"Band", "band two"}
    labels = {r["name"]: r["genre_label"] for r in listings.artist_list(db).collect()}
    assert labels["Solo"] == "-"


def test_promotion_valid_until_1700_utc_on_its_last_day(spark):
    promo = (uid(1, 8), "END", "nominal", MONEY("5.00"), dt.date(2023, 12, 1), dt.date(2024, 1, 1), 9, 0)
    db = tables(spark, promotions=[promo])
    req = order_posts(spark, [
        {"seq": 1, "promo_code": "end", "ts": dt.datetime(2024, 1, 1, 16, 59, 59, tzinfo=dt.timezone.utc)},
        {"seq": 2, "promo_code": "end", "ts": dt.datetime(2024, 1, 1, 17, 0, 0, tzinfo=dt.timezone.utc)},
    ])
    got = {r["request_id"]: r["promotion_id"] for r in requests.resolve_promotions(req, db.promotions).collect()}
    assert got == {"ord-1": uid(1, 8), "ord-2": None}


def test_show_without_venue_and_organizer(spark):
    db = world(spark)
    rows = {r["show_id"]: r for r in relations.show_details(db).collect()}
    assert rows[uid(2, 6)]["venue_name"] is None and rows[uid(2, 6)]["organizer_display"] is None
    opts = {r["show_id"]: r["label"] for r in listings.show_options(db, Viewer(ADMIN, "admin")).collect()}
    assert opts[uid(2, 6)] == "Live - Venue belum dipilih"
