"""Audits of stored data: schema constraints and write-time business rules.

Parquet enforces no keys, references or value sets, and later edits can break
rules that were checked only when a row was written. Both audits return one
row per offending (rule, row) and are unions of independent anti-joins,
semi-joins and grouped counts, so each rule runs as its own small plan; the
rules that look at single rows share one scan per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loket.sources.tables import Tables, distinct_tickets

# Allowed values of the choice columns: (table, column) -> values.
CHOICES = {
    ("accounts", "role"): ("customer", "organizer", "admin"),
    ("venues", "seating_type"): ("reserved", "free"),
    ("promotions", "discount_type"): ("percent", "nominal"),
    ("ticket_orders", "payment_status"): ("pending", "paid", "cancelled"),
    ("tickets", "status"): ("active", "used", "cancelled"),
}

# Columns that must not be negative.
NON_NEGATIVE = {
    "venues": ("capacity",),
    "ticket_categories": ("quota", "price"),
    "promotions": ("discount_value", "usage_limit", "usage_count"),
}

# Every reference: (child table, column, parent table).
REFERENCES = (
    ("shows", "venue_id", "venues"),
    ("shows", "organizer_id", "accounts"),
    ("show_artists", "show_id", "shows"),
    ("show_artists", "artist_id", "artists"),
    ("ticket_categories", "show_id", "shows"),
    ("seats", "venue_id", "venues"),
    ("ticket_orders", "customer_id", "accounts"),
    ("ticket_orders", "show_id", "shows"),
    ("ticket_orders", "promotion_id", "promotions"),
    ("tickets", "order_id", "ticket_orders"),
    ("tickets", "category_id", "ticket_categories"),
    ("tickets", "seat_id", "seats"),
)


def row_key(table: str) -> Column:
    """The offending row's id; a line-up row is identified by its show and artist."""
    if table == "show_artists":
        return F.concat_ws("|", F.col("show_id"), F.col("artist_id"))
    return F.col("id")


def _rows(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("row_key"))


def shared_value(df: DataFrame, value: Column) -> DataFrame:
    """``row_key`` of rows whose ``value`` is also held by a row with another key."""
    pairs = df.select(F.col("row_key"), value.alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    shared = pairs.groupBy("_v").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return pairs.join(shared, "_v", "left_semi").select("row_key")


def integrity_audit(db: Tables) -> DataFrame:
    """``(table_name, rule, row_key)`` for every broken key, uniqueness, reference, choice or sign."""
    t = db.as_dict()
    keyed = {name: df.withColumn("row_key", row_key(name)) for name, df in t.items()}
    parts: list[DataFrame] = []
    for name, df in keyed.items():
        dup = df.groupBy("row_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        parts.append(_rows(dup, name, "duplicate:id"))
    parts.append(_rows(shared_value(keyed["accounts"], F.col("username")), "accounts", "duplicate:username"))
    parts.append(_rows(shared_value(keyed["promotions"], F.col("promo_code")), "promotions", "duplicate:promo_code"))
    parts.append(_rows(shared_value(keyed["tickets"], F.col("code")), "tickets", "duplicate:code"))
    natural = F.struct("venue_id", "section", "row", "number")
    parts.append(_rows(shared_value(keyed["seats"], natural), "seats", "duplicate:natural_key"))
    parts.append(_rows(shared_value(keyed["tickets"], F.col("seat_id")), "tickets", "duplicate:seat_id"))
    for child, col, parent in REFERENCES:
        ids = t[parent].select(F.col("id").alias("_pid"))
        c = keyed[child].filter(F.col(col).isNotNull())
        missing = c.join(ids, c[col] == ids["_pid"], "left_anti")
        parts.append(_rows(missing, child, f"missing_parent:{col}"))
    for name in {table for table, _ in CHOICES} | set(NON_NEGATIVE):
        broken = [F.when(~F.coalesce(F.col(col).isin(*values), F.lit(False)), f"bad_choice:{col}")
                  for (table, col), values in CHOICES.items() if table == name]
        broken += [F.when(F.col(col) < 0, f"negative:{col}") for col in NON_NEGATIVE.get(name, ())]
        found = keyed[name].select("row_key", F.explode(F.array_compact(F.array(*broken))).alias("rule"))
        parts.append(found.select(F.lit(name).alias("table_name"), "rule", "row_key"))
    return reduce(DataFrame.unionByName, parts).distinct()


def rule_audit(db: Tables) -> DataFrame:
    """``(rule, row_key)`` for stored data that breaks a write-time business rule."""
    t = distinct_tickets(db.tickets, "order_id", "category_id", "seat_id").select(
        F.col("id").alias("t_id"), F.col("order_id").alias("t_order"), F.col("category_id").alias("t_cat"),
        F.col("seat_id").alias("t_seat"),
    )
    o = db.ticket_orders.select(F.col("id").alias("o_id"), F.col("show_id").alias("o_show"))
    s = db.shows.select(F.col("id").alias("s_id"), F.col("venue_id").alias("s_venue"))
    c = db.ticket_categories.select(F.col("id").alias("c_id"), F.col("show_id").alias("c_show"))
    seat = db.seats.select(F.col("id").alias("st_id"), F.col("venue_id").alias("st_venue"))
    with_order = t.join(o, F.col("t_order") == F.col("o_id"), "inner")
    other_show = with_order.join(c, F.col("t_cat") == F.col("c_id"), "inner").filter(
        ~F.col("c_show").eqNullSafe(F.col("o_show"))
    )
    seated = with_order.filter(F.col("t_seat").isNotNull()).join(seat, F.col("t_seat") == F.col("st_id"), "inner")
    seated = seated.join(s, F.col("o_show") == F.col("s_id"), "left")
    other_venue = seated.filter(F.col("s_venue").isNull() | (F.col("s_venue") != F.col("st_venue")))
    quota = db.ticket_categories.groupBy(F.col("show_id").alias("q_show")).agg(F.sum("quota").alias("total"))
    v = db.venues.select(F.col("id").alias("v_id"), "capacity")
    over = (
        db.shows.select("id", "venue_id")
        .join(v, F.col("venue_id") == F.col("v_id"), "inner")
        .join(quota, F.col("id") == F.col("q_show"), "inner")
        .filter(F.col("total") > F.col("capacity"))
    )
    usage = db.promotions.filter(F.col("usage_count") > F.col("usage_limit"))
    emails = db.accounts.groupBy("email").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    parts = [
        other_show.select(F.lit("category_other_show").alias("rule"), F.col("t_id").alias("row_key")),
        other_venue.select(F.lit("seat_other_venue").alias("rule"), F.col("t_id").alias("row_key")),
        over.select(F.lit("quota_over_capacity").alias("rule"), F.col("id").alias("row_key")),
        usage.select(F.lit("usage_over_limit").alias("rule"), F.col("id").alias("row_key")),
        emails.select(F.lit("repeated_email").alias("rule"), F.col("email").alias("row_key")),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
