"""Ticket creations, edits and removals that compete for seats, in the order in which they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loket.functions.ids import canonical_uuid, uuid_from_hash
from loket.operators.common import settle, spread_null_key
from loket.operators.requests import actor_role
from loket.operators.ties import UniqueKeys, replay_tied, stored_events
from loket.operators.tickets import creation_rule, finish_new_tickets, look_up_ticket_form
from loket.sources.tables import Edit, Tables, distinct_tickets

ACTIONS = ("ticket_create", "ticket_update", "ticket_delete")


def apply_ticket_requests(db: Tables, requests: DataFrame) -> tuple[DataFrame, Edit]:
    """Apply distinct ticket requests one at a time by ``(logged_at, seq)``; returns (outcomes, edit of the tickets).

    A seat that a ticket gives up, by a move or its removal, is free for every
    later request. No request can name a ticket that another one creates.
    """
    action, is_new = F.col("action"), F.col("action") == "ticket_create"
    tickets = distinct_tickets(db.tickets, "order_id", "seat_id")
    r = actor_role(requests.withColumn("target", canonical_uuid("target_id")), db.accounts)
    r = r.join(tickets.select(F.col("id").alias("t_id"), F.col("order_id").alias("t_order")),
               spread_null_key(F.when(~is_new, F.col("target")), F.col("request_id")) == F.col("t_id"), "left")
    r = look_up_ticket_form(db, r, F.when(is_new, canonical_uuid("form.order_id")).otherwise(F.col("t_order")))
    wrong_seat = F.col("seat_given") & (F.col("s_id").isNull() | ~F.coalesce(F.col("s_venue") == F.col("sh_venue"), F.lit(False)))
    fail = F.when(is_new, creation_rule(wrong_seat)).when(F.col("actor_role") != "admin", "forbidden")
    r = settle(
        r.withColumn("fail", fail).withColumn("late", F.when((action == "ticket_update") & wrong_seat, "seat_not_found"))
        .withColumn("row_id", F.when(is_new, uuid_from_hash(F.lit("ticket"), F.col("request_id"))).otherwise(F.col("t_id")))
        .withColumn("seat", F.when((action != "ticket_delete") & F.col("seat_given"), F.col("s_id")))
        .withColumn("landed", F.struct("logged_at", "seq")))

    keys = F.array(F.concat(F.lit("ticket"), F.col("row_id")), F.concat(F.lit("seat"), F.col("key")))
    events = r.filter(F.col("fail").isNull()).select(
        "request_id", F.col("landed").alias("seq"), F.substring_index("action", "_", -1).alias("action"), "row_id",
        F.col("seat").alias("key"), "late").withColumn("keys", keys)
    held = stored_events(tickets.select(F.col("id").alias("row_id"), F.col("seat_id").alias("key")), keys, events).drop("seq")
    events = events.unionByName(held, allowMissingColumns=True).select("*", *(F.lit(None).cast("string").alias(c) for c in ("fail", "last")))
    refused = F.when(F.col("refused") == "duplicate", "seat_not_found").otherwise(F.col("refused"))
    verdicts = replay_tied(events, UniqueKeys).select("request_id", F.col("reason").alias("refused"))
    r = settle(r.join(verdicts, "request_id", "left").withColumn("reason", F.coalesce("fail", refused)))

    accepted = r.filter(F.col("reason").isNull())
    out = r.select("request_id", "seq", "action", "reason", F.when(F.col("reason").isNull(), F.col("seat")).alias("seat_after"))
    new = accepted.filter(is_new).select(
        "request_id", F.col("row_id").alias("id"), F.col("o_id").alias("order_id"), F.col("c_id").alias("category_id"),
        F.col("seat").alias("seat_id"), F.lit("active").alias("status"), F.col("ts").alias("created_at"))
    last = accepted.filter(~is_new).groupBy(F.col("row_id").alias("_t")).agg(
        F.max(action == "ticket_delete").alias("_gone"), F.max_by("seat", "landed").alias("_seat"),
        F.max_by("form.status", F.when(F.col("form.status").isNotNull(), F.col("landed"))).alias("_status"))

    def change(rows: DataFrame) -> DataFrame:
        rows = rows.join(last, F.col("id") == F.col("_t"), "left").filter(~F.coalesce("_gone", F.lit(False)))
        rows = rows.withColumn("seat_id", F.when(F.col("_t").isNotNull(), F.col("_seat")).otherwise(F.col("seat_id")))
        return rows.withColumn("status", F.coalesce("_status", "status")).select(*db.tickets.columns)

    return out, Edit(db.tickets, F.col("id"), last.select("_t"), change, finish_new_tickets(db, new))
