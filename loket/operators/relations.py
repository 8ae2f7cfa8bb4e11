"""Foreign-key joins that widen orders, tickets, categories, shows and seats.

Required references are inner joins and optional ones left joins. The wide
side of every join is built from the smaller parent tables first (a show with
its venue and organizer, an order with its customer and show), so the big
fact tables (orders, tickets) take part in one join per parent key.
Nullable keys are spread before outer joins so rows without a parent do not
pile up in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loket.functions.labels import display_name, seat_label
from loket.operators.common import spread_null_key
from loket.sources.tables import Tables, distinct_tickets


def show_frame(db: Tables, venue: bool = True, organizer: bool = True) -> DataFrame:
    """Each show with its venue and organizer columns (both optional).

    The planner keeps an outer join even when none of its columns is used, so
    callers that need no venue or organizer columns ask for none and the
    joins are left out of the plan.
    """
    s = db.shows.alias("s")
    cols = [
        F.col("s.id").alias("show_id"),
        F.col("s.title").alias("title"),
        F.col("s.date").alias("date"),
        F.col("s.time").alias("time"),
        F.col("s.venue_id").alias("venue_id"),
        F.col("s.organizer_id").alias("organizer_id"),
    ]
    if venue:
        v = db.venues.select(
            F.col("id").alias("v_id"),
            F.col("name").alias("venue_name"),
            F.col("city").alias("venue_city"),
            F.col("capacity"),
        )
        s = s.join(v, spread_null_key(F.col("s.venue_id"), F.col("s.id")) == F.col("v_id"), "left")
        cols += ["venue_name", "venue_city", "capacity"]
    if organizer:
        o = db.accounts.select(
            F.col("id").alias("o_id"),
            F.col("username").alias("organizer_username"),
            F.coalesce(
                F.nullif(F.col("organizer_name"), F.lit("")),
                F.nullif(F.col("full_name"), F.lit("")),
                F.col("username"),
            ).alias("organizer_display"),
        )
        s = s.join(o, spread_null_key(F.col("s.organizer_id"), F.col("s.id")) == F.col("o_id"), "left")
        cols += ["organizer_username", "organizer_display", F.col("o_id").isNotNull().alias("organizer_exists")]
    return s.select(*cols)


def show_details(db: Tables) -> DataFrame:
    """One row per show with venue name, city and capacity, and its organizer."""
    return show_frame(db).select(
        "show_id", "title", "date", "time", "venue_name", "venue_city", "capacity",
        "organizer_username", "organizer_display",
    )


def order_frame(db: Tables, venue: bool = False, organizer: bool = False) -> DataFrame:
    """Orders whose customer and show exist, with customer and show columns.

    Orders meet shows first: the show side is small and often filtered (an
    organizer's shows), so that join shrinks the orders before the larger
    join with customers. The hot show's orders stay spread because the show
    side is broadcast.
    """
    c = db.accounts.select(
        F.col("id").alias("c_id"),
        F.col("username").alias("customer_username"),
        F.col("full_name").alias("customer_full_name"),
        display_name("role", "organizer_name", "full_name", "username").alias("customer_name"),
        F.col("role").alias("customer_role"),
    )
    wanted = [F.col("show_id").alias("sh_id"), F.col("title").alias("show_title"), F.col("organizer_id"), "venue_id"]
    if venue:
        wanted.append("venue_name")
    if organizer:
        wanted.append("organizer_username")
    sh = show_frame(db, venue=venue, organizer=organizer).select(*wanted)
    o = db.ticket_orders
    return (
        o.join(sh, o["show_id"] == sh["sh_id"], "inner")
        .join(c, o["customer_id"] == c["c_id"], "inner")
        .drop("c_id", "sh_id")
    )


def order_details(db: Tables) -> DataFrame:
    """Each order with customer, show, organizer, venue and promotion code."""
    p = db.promotions.select(F.col("id").alias("p_id"), "promo_code")
    o = order_frame(db, venue=True, organizer=True)
    return o.join(p, spread_null_key(o["promotion_id"], o["id"]) == p["p_id"], "left").select(
        F.col("id").alias("order_id"), "order_date", "payment_status", "total_amount",
        "customer_id", "customer_username", "show_id", "show_title", "organizer_username",
        "venue_name", "promo_code",
    )


def ticket_frame(db: Tables, venue: bool = True, where: Column | None = None, few_orders: bool = False) -> DataFrame:
    """Distinct tickets whose order, customer, show and category exist, widened.

    ``where`` filters ticket rows before repeated rows are dropped; rows that
    share an id are verbatim copies, so this is the same result and lets the
    filter reach the Parquet scan. Tickets are by far the most rows, so they are
    moved while they are narrow: to their seat only if they have one, then to
    their category, and last, copies together, to their order, which adds most.
    Callers that keep tickets of ``few_orders`` get the orders first.
    """
    tickets = db.tickets if where is None else db.tickets.filter(where)
    o = order_frame(db, venue=venue).select(
        F.col("id").alias("o_id"), F.col("show_id").alias("o_show_id"), "show_title",
        "customer_id", "customer_username", "customer_name", "organizer_id", "venue_id",
        *(["venue_name"] if venue else []),
    )
    cat = db.ticket_categories.select(
        F.col("id").alias("cat_id"), F.col("name").alias("category_name"), "price",
        F.col("show_id").alias("category_show_id"),
    )
    seat = db.seats.select(
        F.col("id").alias("st_id"), F.col("venue_id").alias("seat_venue_id"), "section", "row", "number",
    )
    in_order, in_category = F.col("order_id") == F.col("o_id"), F.col("category_id") == F.col("cat_id")
    if few_orders:
        t = distinct_tickets(tickets.repartition("order_id")).join(o, in_order).join(cat, in_category)
        t = t.join(seat, spread_null_key(F.col("seat_id"), F.col("id")) == F.col("st_id"), "left")
    else:
        seated = tickets.filter(F.col("seat_id").isNotNull()).join(seat, F.col("seat_id") == F.col("st_id"), "left")
        t = seated.unionByName(tickets.filter(F.col("seat_id").isNull()), allowMissingColumns=True).join(cat, in_category)
        t = distinct_tickets(t.repartition("order_id")).join(o, in_order)
    return t.drop("o_id", "cat_id")


def ticket_details(db: Tables) -> DataFrame:
    """Each ticket with its order, customer, the order's show, category, venue and seat."""
    return ticket_frame(db).select(
        F.col("id").alias("ticket_id"), "code", "status", "created_at", "order_id",
        "customer_username", F.col("o_show_id").alias("show_id"), "show_title", "category_name",
        "price", "venue_name", F.col("st_id").alias("seat_id"), "section", "row", "number",
    )


def category_details(db: Tables) -> DataFrame:
    """Each category whose show exists, with the show, venue capacity and organizer."""
    sh = show_frame(db)
    c = db.ticket_categories
    return c.join(sh, c["show_id"] == sh["show_id"], "inner").select(
        c["id"].alias("category_id"), c["name"], c["quota"], c["price"], c["show_id"],
        sh["title"].alias("show_title"), sh["venue_name"], sh["capacity"],
        F.when(sh["organizer_exists"], sh["organizer_id"]).alias("organizer_id"),
    )


def seat_holders(db: Tables) -> DataFrame:
    """``(seat_id, holder_ticket_id)`` for every seat some ticket row names.

    Ticket ids are unique per seat (a seat is held by one ticket at most), so the
    smallest id is the holder; the aggregate is partial before its shuffle.
    """
    return (
        db.tickets.filter(F.col("seat_id").isNotNull())
        .groupBy("seat_id")
        .agg(F.min("id").alias("holder_ticket_id"))
    )


def seat_status(db: Tables) -> DataFrame:
    """Every seat whose venue exists, with ``is_filled`` and the holding ticket."""
    s = db.seats
    v = db.venues.select(F.col("id").alias("v_id"), F.col("name").alias("venue_name"))
    h = seat_holders(db)
    return (
        s.join(v, s["venue_id"] == v["v_id"], "inner")
        .join(h, s["id"] == h["seat_id"], "left")
        .select(
            s["id"].alias("seat_id"), s["venue_id"], "venue_name", "section", "row", "number",
            F.col("holder_ticket_id").isNotNull().alias("is_filled"), "holder_ticket_id",
        )
    )


def filled_seats(db: Tables) -> DataFrame:
    """Seats that at least one ticket row names, whatever its status."""
    held = db.tickets.select(F.col("seat_id").alias("held_id")).filter(F.col("held_id").isNotNull())
    s = db.seats
    return s.join(held, s["id"] == held["held_id"], "left_semi").select(
        F.col("id").alias("seat_id"), "venue_id", "section", "row", "number"
    )


def available_seats(db: Tables) -> DataFrame:
    """Seats with an existing venue that no ticket names, labelled for selection."""
    held = db.tickets.select(F.col("seat_id").alias("held_id")).filter(F.col("held_id").isNotNull())
    s = db.seats
    v = db.venues.select(F.col("id").alias("v_id"), F.col("name").alias("venue_name"))
    return (
        s.join(v, s["venue_id"] == v["v_id"], "inner")
        .join(held, s["id"] == held["held_id"], "left_anti")
        .select(
            F.col("id").alias("seat_id"),
            "venue_id",
            F.concat(F.col("venue_name"), F.lit(" - "), seat_label("section", "row", "number")).alias("label"),
            "venue_name", "section", "row", "number",
        )
        .orderBy("venue_name", "section", "row", "number", "seat_id")
        .select("seat_id", "venue_id", "label")
    )


def reassignable_seats(db: Tables, ticket_ids: DataFrame) -> DataFrame:
    """For each chosen ticket, seats at its order's show's venue that are free or its own.

    ``ticket_ids`` has one column ``ticket_id``. The output is tickets times
    candidate seats of their venue, which is why the tickets must be chosen.
    """
    t = distinct_tickets(db.tickets).join(
        ticket_ids.select(F.col("ticket_id").alias("id")).distinct(), "id", "left_semi"
    )
    o = db.ticket_orders.select(F.col("id").alias("o_id"), F.col("show_id").alias("o_show"))
    sh = db.shows.select(F.col("id").alias("sh_id"), F.col("venue_id").alias("venue"))
    tv = (
        t.join(o, t["order_id"] == o["o_id"], "inner")
        .join(sh, F.col("o_show") == F.col("sh_id"), "inner")
        .filter(F.col("venue").isNotNull())
        .select(F.col("id").alias("ticket_id"), "venue", F.col("seat_id").alias("current_seat"))
    )
    holders = seat_holders(db)
    seats = db.seats.join(holders, db.seats["id"] == holders["seat_id"], "left").select(
        F.col("id").alias("cand_seat"), F.col("venue_id").alias("cand_venue"), "holder_ticket_id"
    )
    return (
        tv.join(seats, tv["venue"] == seats["cand_venue"], "inner")
        .filter(F.col("holder_ticket_id").isNull() | (F.col("holder_ticket_id") == F.col("ticket_id")))
        .select(
            "ticket_id",
            F.col("cand_seat").alias("seat_id"),
            F.coalesce(F.col("current_seat") == F.col("cand_seat"), F.lit(False)).alias("is_current"),
        )
    )
