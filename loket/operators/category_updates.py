"""Category edits that keep each show's quota total within its venue capacity.

A request reads its category's current show (for the organizer's ownership)
and the quota total of the show it moves to; an accepted one changes the
totals of both shows. So requests are tied by category and show, and decided
in order (see :mod:`loket.operators.ties`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loket.functions.ids import canonical_uuid
from loket.functions.text import present
from loket.operators.catalog import MAX_INT, MAX_MONEY, STAFF_ROLES, category_form, category_value_reason
from loket.operators.common import settle
from loket.operators.requests import actor_role, form_log
from loket.operators.ties import CategoryQuotas, replay_tied, stored_events
from loket.operators.updates import apply_last
from loket.sources.tables import Tables


def update_categories(db: Tables, form_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Category edits in ``seq`` order; returns (outcomes, categories)."""
    r = category_form(actor_role(form_log(form_posts, "category_update"), db.accounts))
    cats = db.ticket_categories
    shows = db.shows.select(F.col("id").alias("sh_id"), F.col("organizer_id").alias("sh_org"), F.col("venue_id").alias("sh_v"))
    venues = db.venues.select(F.col("id").alias("v_id"), "capacity")
    r = r.join(cats.select(F.col("id").alias("target")), canonical_uuid("target_id") == F.col("target"), "left")
    r = r.join(shows, canonical_uuid("form.show_id") == F.col("sh_id"), "left").join(venues, F.col("sh_v") == F.col("v_id"), "left")
    role = F.col("actor_role")
    not_owner_new = (role == "organizer") & ~F.coalesce(F.col("sh_org") == F.col("actor_id"), F.lit(False))
    form_fail = F.coalesce(
        F.when(~present("form.show_id") | ~present("form.quota") | ~present("form.price") | (F.col("nm") == ""), "required"),
        F.when(F.col("sh_id").isNull() | not_owner_new, "invalid_show"),
        category_value_reason(),
        # With a venue, a quota that large is over its capacity.
        F.when((F.col("price_v") > MAX_MONEY) | ((F.col("quota_v") > MAX_INT) & F.col("sh_v").isNull()), "not_numeric"),
    )
    first = F.when(~role.isin(*STAFF_ROLES), "forbidden").when(F.col("target").isNull(), "not_found")
    r = settle(r.withColumn("first_fail", first).withColumn("form_fail", form_fail))
    entering = r.filter(F.col("first_fail").isNull()).select(
        "request_id", "seq", F.col("target").alias("row_id"), F.col("sh_id").alias("show"), F.col("sh_org").alias("owner"),
        F.least("quota_v", F.lit(MAX_INT + 1)).cast("bigint").alias("quota"), F.when(role == "organizer", F.col("actor_id")).alias("scope"),
        F.col("capacity").cast("bigint").alias("capacity"), F.col("form_fail").alias("late"),
        category_keys(F.col("target"), F.when(F.col("form_fail").isNull(), F.col("sh_id"))).alias("keys"))
    events = entering.unionByName(stored_categories(db, entering), allowMissingColumns=True).withColumn("action", F.lit("update"))
    events = events.withColumn("fail", F.lit(None).cast("string")).withColumn("last", F.lit(None).cast("string"))
    verdicts = replay_tied(events, CategoryQuotas).select(F.col("request_id").alias("d_id"), F.col("reason").alias("d_reason"))
    r = settle(r.join(verdicts, F.col("request_id") == F.col("d_id"), "left").withColumn("reason", F.coalesce("first_fail", "d_reason")))
    ok = F.col("reason").isNull()
    out = r.select("request_id", "seq", "reason", F.when(ok, F.col("sh_id")).alias("show_after"),
                   F.when(ok, F.col("quota_v").try_cast("int")).alias("quota_after"))
    accepted = r.filter(ok).select("target", "seq", F.col("sh_id").alias("new_show_id"), F.col("nm").alias("new_name"),
                                   F.col("quota_v").try_cast("int").alias("new_quota"), F.col("price_v").try_cast("decimal(12,2)").alias("new_price"))
    return out, apply_last(cats, accepted, ["show_id", "name", "quota", "price"])


def category_keys(category: Column, show: Column) -> Column:
    return F.array(F.concat(F.lit("category"), category), F.concat(F.lit("show"), show))


def stored_categories(db: Tables, requests: DataFrame) -> DataFrame:
    """The stored categories that the requests name, and all those of the shows that these or the requests belong to."""
    owners = db.shows.select(F.col("id").alias("show"), F.col("organizer_id").alias("owner"))
    rows = db.ticket_categories.select(F.col("id").alias("row_id"), F.col("show_id").alias("show"), F.col("quota").cast("bigint").alias("quota")).join(
        owners, "show", "left")
    keys = category_keys(F.col("row_id"), F.col("show"))
    named = stored_events(rows, keys, requests)
    return stored_events(rows, keys, requests, named)
