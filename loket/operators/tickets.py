"""Ticket writes: issuing with seat claims, deletes, and code generation."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loket.functions.ids import canonical_uuid, uuid_from_hash
from loket.functions.text import present
from loket.operators.common import broadcast_if_small, settle, spread_null_key
from loket.operators.edits import without
from loket.operators.ordering import first_per_key
from loket.operators.orders import first_valid_delete
from loket.operators.relations import seat_holders
from loket.operators.requests import actor_role, form_log
from loket.sources.tables import Edit, Tables, distinct_tickets


def ticket_code(seed: F.Column, salt: int) -> F.Column:
    """``TKT-`` and ten upper-case hex digits derived from ``seed`` and ``salt``."""
    h = F.sha2(F.concat(seed, F.lit(f":{salt}")), 256)
    return F.concat(F.lit("TKT-"), F.upper(F.substring(h, 1, 10)))


def assign_codes(new_tickets: DataFrame, stored_codes: DataFrame, seed_col: str = "request_id") -> DataFrame:
    """Gives every new ticket a code unique against stored codes and each other.

    Codes are hashes of the request, so a rerun assigns the same codes. Forty
    bits collide now and then at scale; a colliding ticket is re-hashed with
    the next salt until none collide. To find the few that do, only codes are
    moved between tasks, not the tickets. ``new_tickets`` are read several times.
    """
    taken = stored_codes.select("code", F.lit(0).alias("new"))
    pending, done = new_tickets, None
    for salt in count():
        coded = pending.withColumn("code", ticket_code(F.col(seed_col), salt))
        codes = coded.select("code", F.lit(1).alias("new")).unionByName(taken)
        uses = codes.groupBy("code").agg(F.sum("new").alias("new"), F.count(F.lit(1)).alias("all"))
        clashes = settle(uses.filter((F.col("new") > 0) & (F.col("all") > 1)).select("code"))
        if clashes.isEmpty():
            return coded if done is None else done.unionByName(coded)
        clashes = broadcast_if_small(clashes)
        free = coded.join(clashes, "code", "left_anti").select(*coded.columns)
        done = free if done is None else done.unionByName(free)
        taken = taken.unionByName(free.select("code", F.lit(0).alias("new")))
        pending = settle(coded.join(clashes, "code", "left_semi").select(*new_tickets.columns))


def issue_tickets(db: Tables, form_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Issue tickets from creation forms in ``seq`` order; returns (outcomes, new tickets)."""
    return judge_ticket_requests(db, form_log(form_posts, "ticket_create"))


def look_up_ticket_form(db: Tables, r: DataFrame, order_id: Column) -> DataFrame:
    """Adds the order ``order_id`` with its show, and the category and seat that ticket forms name."""
    shows = db.shows.select(F.col("id").alias("sh_id"), F.col("organizer_id").alias("sh_org"),
                            F.col("venue_id").alias("sh_venue"))
    orders = db.ticket_orders.select(F.col("id").alias("o_id"), F.col("show_id").alias("o_show"))
    orders = orders.join(shows, orders["o_show"] == shows["sh_id"], "left")
    cats = db.ticket_categories.select(F.col("id").alias("c_id"), F.col("show_id").alias("c_show"))
    seats = db.seats.select(F.col("id").alias("s_id"), F.col("venue_id").alias("s_venue"))
    return (
        r.withColumn("seat_given", present("form.seat_id"))
        .join(orders, order_id == F.col("o_id"), "left")
        .join(cats, canonical_uuid("form.category_id") == F.col("c_id"), "left")
        .join(seats, spread_null_key(canonical_uuid("form.seat_id"), F.col("request_id")) == F.col("s_id"), "left")
    )


def creation_rule(seat_bad: Column) -> Column:
    """Why a ticket can't be made, by the columns that :func:`look_up_ticket_form` adds and whether its seat is out of the question."""
    role = F.col("actor_role")
    not_owner = (role == "organizer") & ~F.coalesce(F.col("sh_org") == F.col("actor_id"), F.lit(False))
    return (
        F.when(~role.isin("organizer", "admin"), "forbidden")
        .when(~present("form.order_id") | ~present("form.category_id"), "required")
        .when(F.col("o_id").isNull() | not_owner, "order_not_found")
        .when(F.col("c_id").isNull() | ~F.coalesce(F.col("c_show") == F.col("o_show"), F.lit(False)),
              "category_not_found")
        .when(seat_bad, "seat_not_found")
    )


def judge_ticket_requests(db: Tables, requests: DataFrame, extra_held: DataFrame | None = None,
                          order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Outcomes and new ticket rows for distinct ticket-creation requests.

    ``extra_held`` lists seats (column ``seat_id``) already taken by tickets
    issued outside ``db``, such as earlier micro-batches of a stream.
    ``order`` names the column that decides who came first (ties are broken
    by ``seq``).

    Every rule but seat contention looks only at stored data. Among requests
    that pass them and claim a seat, the earliest per seat gets it (a
    per-seat ``min`` that aggregates before its shuffle); requests without a
    seat never compete, so the NULL seat is not a key at all.
    """
    held = seat_holders(db).select(F.col("seat_id").alias("h_id"))
    if extra_held is not None:
        held = held.unionByName(extra_held.select(F.col("seat_id").alias("h_id"))).distinct()
    r = look_up_ticket_form(db, actor_role(requests, db.accounts), canonical_uuid("form.order_id"))
    r = r.join(held, spread_null_key(F.col("s_id"), F.col("request_id")) == F.col("h_id"), "left")
    seat_bad = F.col("seat_given") & (
        F.col("s_id").isNull()
        | F.col("h_id").isNotNull()
        | ~F.coalesce(F.col("s_venue") == F.col("sh_venue"), F.lit(False))
    )
    r = r.withColumn("pre", creation_rule(seat_bad))
    claims = r.filter(F.col("pre").isNull() & F.col("seat_given")).select(
        "request_id", F.struct(F.col(order), F.col("seq")).alias("_first_by"), "s_id"
    )
    firsts = first_per_key(claims, "s_id", "_first_by", "wins").select(F.col("request_id").alias("w_id"), "wins")
    r = r.join(firsts, r["request_id"] == firsts["w_id"], "left")
    reason = F.when(F.col("pre").isNotNull(), F.col("pre")).when(
        F.col("seat_given") & ~F.coalesce(F.col("wins"), F.lit(False)), "seat_not_found"
    )
    r = settle(r.withColumn("reason", reason))
    out = r.select(
        "request_id", "seq", "reason",
        F.when(F.col("reason").isNull() & F.col("seat_given"), F.col("s_id")).alias("seat_id"),
    )
    new = r.filter(F.col("reason").isNull()).select(
        "request_id",
        uuid_from_hash(F.lit("ticket"), F.col("request_id")).alias("id"),
        F.col("o_id").alias("order_id"),
        F.col("c_id").alias("category_id"),
        F.when(F.col("seat_given"), F.col("s_id")).alias("seat_id"),
        F.lit("active").alias("status"),
        F.col("ts").alias("created_at"),
    )
    return out, new


def finish_new_tickets(db: Tables, new: DataFrame) -> DataFrame:
    """New ticket rows with unique codes, in the tickets schema."""
    coded = assign_codes(new, db.tickets.select("code"))
    return coded.select(*db.tickets.columns)


def delete_tickets(db: Tables, form_posts: DataFrame) -> tuple[DataFrame, Edit]:
    """Admin ticket deletes; returns (outcomes, edit of the tickets)."""
    r = actor_role(form_log(form_posts, "ticket_delete"), db.accounts)
    t = distinct_tickets(db.tickets, "seat_id").select(F.col("id").alias("t_id"), F.col("seat_id").alias("t_seat"))
    r = r.join(t, canonical_uuid("target_id") == F.col("t_id"), "left")
    is_admin = F.col("actor_role") == "admin"
    r = first_valid_delete(r, is_admin & F.col("t_id").isNotNull(), "t_id")
    reason = F.when(~is_admin, "forbidden").when(~F.coalesce(F.col("is_first"), F.lit(False)), "not_found")
    r = settle(r.withColumn("reason", reason))
    out = r.select("request_id", "seq", "reason", F.when(F.col("reason").isNull(), F.col("t_seat")).alias("seat_freed"))
    gone = r.filter(F.col("reason").isNull()).select(F.col("t_id").alias("gone"))
    return out, without(db.tickets, "id", gone)
