"""Orders with their tickets: every accepted order gets its tickets at once, seated where seats are left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loket.functions.ids import uuid_from_hash
from loket.operators.common import settle
from loket.operators.ordering import rank_within, total_within, with_blocks
from loket.sources.tables import Tables


def free_seats(db: Tables) -> DataFrame:
    """Seats that no ticket holds, numbered from 1 within each venue.

    Their order is that of a hash of the id, which falls evenly into blocks,
    so a stadium's seats are numbered by many tasks.
    """
    held = db.tickets.filter(F.col("seat_id").isNotNull()).select(F.col("seat_id").alias("held_id"))
    free = db.seats.join(held, db.seats["id"] == F.col("held_id"), "left_anti").select(
        F.col("id").alias("seat_id"), "venue_id", F.xxhash64("id").alias("place"))
    # Written first, as numbering them reads them several times.
    return rank_within(settle(free), "venue_id", ["place", "seat_id"], "seat_number").drop("place")


def issue_with_orders(db: Tables, accepted: DataFrame) -> DataFrame:
    """One new ticket for each unit of every accepted order, with a seat while the show's venue has any.

    ``accepted`` has ``request_id``, ``seq``, ``ts``, ``order_id``,
    ``category_id``, ``show_id`` and ``quantity``. Venues with reserved seating
    serve requests in ``seq`` order, over all their shows: the n-th ticket sold
    there takes the n-th free seat. Both numbers are counted in blocks, and the
    join is on venue and number, so one busy venue is spread over all tasks.
    Returns ``request_id``, ``ticket_no`` (from 1) and the columns of tickets but for the code.
    """
    venues = db.venues.filter(F.col("seating_type") == "reserved").select(F.col("id").alias("venue_id"))
    shows = db.shows.join(venues, "venue_id").select(F.col("id").alias("show_id"), "venue_id")
    orders = settle(accepted.join(shows, "show_id", "left"))
    reserved = with_blocks(orders.filter(F.col("venue_id").isNotNull()))
    sold = total_within(reserved, "venue_id", F.col("quantity"), "seq", "sold").select(*orders.columns, "sold")
    orders = sold.unionByName(orders.filter(F.col("venue_id").isNull()).withColumn("sold", F.lit(None).cast("long")))
    tickets = orders.withColumn("ticket_no", F.explode(F.sequence(F.lit(1), F.col("quantity").cast("int")))).withColumn(
        "seat_number", F.col("sold") - F.col("quantity") + F.col("ticket_no"))
    standing = tickets.filter(F.col("venue_id").isNull()).withColumn("seat_id", F.lit(None).cast("string"))
    seated = tickets.filter(F.col("venue_id").isNotNull()).join(free_seats(db), ["venue_id", "seat_number"], "left")
    return seated.unionByName(standing).select(
        "request_id", "ticket_no", uuid_from_hash(F.lit("ticket"), F.col("request_id"), F.col("ticket_no").cast("string")).alias("id"),
        "order_id", "category_id", "seat_id", F.lit("active").alias("status"), F.col("ts").alias("created_at")).transform(settle)
