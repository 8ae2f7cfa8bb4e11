"""Order writes: placement with limited-use promotions, status updates, deletes.

Each operator takes the current tables and a request log and returns the
per-request outcomes plus the changed tables. Results equal applying the
distinct requests one at a time in ``seq`` order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loket.functions.ids import canonical_uuid, uuid_from_hash
from loket.functions.labels import local_date
from loket.functions.pricing import discounted_total, subtotal
from loket.functions.text import fold_ascii, present, strip
from loket.operators.common import settle
from loket.operators.edits import overwritten, without
from loket.operators.ordering import carry_last, first_per_key
from loket.operators.redemption import redeem, stored_offers
from loket.operators.requests import actor_role, form_log, quantity_parts
from loket.sources.tables import Edit, Tables, distinct_requests, distinct_tickets

MONEY = DecimalType(12, 2)


def judge_order_requests(db: Tables, requests: DataFrame) -> DataFrame:
    """Every rule of order placement that reads no promotion, per distinct request.

    Adds ``pre_reason`` (first failing rule before the promotion check, or
    NULL), the category (``c_id``, ``c_show``, ``price``), the parsed ``qty``, the
    ``subtotal`` and the ``code_key``. Requests that pass and give a code then
    compete for the promotions with that code.
    """
    r = actor_role(read_order_form(requests), db.accounts)
    cats = db.ticket_categories.select(F.col("id").alias("c_id"), F.col("show_id").alias("c_show"), "price")
    return apply_order_rules(r.join(cats, F.col("category") == F.col("c_id"), "left")).drop("category")


def read_order_form(requests: DataFrame) -> DataFrame:
    """Replaces the form's texts by what they say, which joins can sort by and move cheaply.

    That is the ``category`` (a canonical id), the ``qty``, whether both are ``well``
    formed, the ``code_key`` (NULL without a code) and the Jakarta ``day``.
    """
    well, qty = quantity_parts(F.col("quantity"))
    code = F.nullif(strip("promo_code"), F.lit(""))
    return requests.withColumns({
        "category": canonical_uuid("category_id"), "qty": qty, "well": present("category_id") & well,
        "code_key": fold_ascii(code), "day": local_date("ts")}).drop("category_id", "quantity", "promo_code")


def apply_order_rules(r: DataFrame) -> DataFrame:
    """The rules of :func:`judge_order_requests`, once requests have their category."""
    pre = (
        F.when(F.col("actor_role") != "customer", "forbidden")
        .when(~F.col("well"), "bad_input")
        .when(F.col("qty").isNull() | ~F.col("qty").between(1, 10), "quantity_range")
        .when(F.col("c_id").isNull(), "not_found")
    )
    return r.withColumn("pre_reason", pre).withColumn("subtotal", F.when(F.col("pre_reason").isNull(), subtotal(F.col("price"), F.col("qty"))))


def _competes() -> Column:
    return F.col("pre_reason").isNull() & F.col("code_key").isNotNull()


def competing(judged: DataFrame) -> DataFrame:
    """The requests that pass all other rules and give a code."""
    return judged.filter(_competes())


def finish_order_outcomes(judged: DataFrame, redeemed: DataFrame) -> DataFrame:
    """Final reason, promotion and total once it is known which promotion serves which request.

    Only requests that compete for promotions are joined to them; all others stay where they are.
    """
    total = discounted_total(F.col("subtotal"), F.col("discount_type"), F.col("discount_value")).try_cast(MONEY)
    reason = (
        F.when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
        .when(F.col("code_key").isNotNull() & F.col("p_id").isNull(), F.lit("promo_unavailable"))
        # The last rule: amounts of over ten digits can't be stored.
        .when(F.col("order_total").isNull(), "total_too_large")
    )
    ok = F.col("reason").isNull()
    served = competing(judged).join(redeemed, "request_id", "left").unionByName(judged.filter(~_competes()), allowMissingColumns=True)
    return served.withColumn("order_total", total).withColumn("reason", reason).select(
        "request_id", "seq", "ts", "actor_id", "reason", F.col("c_id").alias("category_id"), "c_show", "qty",
        F.when(ok, F.col("p_id")).alias("promotion_id"),
        F.when(ok, F.col("order_total")).alias("order_total"),
    )


@dataclass
class OrderPlacement:
    outcomes: DataFrame
    orders: DataFrame
    promotions: DataFrame
    new_orders: DataFrame
    accepted: DataFrame


def place_orders(db: Tables, order_posts: DataFrame) -> OrderPlacement:
    """Validate, price and accept order requests in ``seq`` order under usage limits.

    A request that passes every other rule and gives a code is accepted when one
    of the promotions with that code is valid on its day and has uses left after
    all earlier requests (see :mod:`loket.operators.redemption`).
    """
    judged = settle(judge_order_requests(db, distinct_requests(order_posts)).drop("logged_at"))
    outcomes = settle(finish_order_outcomes(judged, redeem(competing(judged), stored_offers(db.promotions))))
    new_orders = order_rows(outcomes)
    promos = count_uses(db.promotions, new_orders)
    return OrderPlacement(
        outcomes=outcomes.select("request_id", "seq", "reason", "category_id", "promotion_id", "order_total", "ts"),
        orders=db.ticket_orders.unionByName(new_orders),
        promotions=promos,
        new_orders=new_orders,
        accepted=outcomes.filter(F.col("reason").isNull()).select(
            "request_id", "seq", "ts", uuid_from_hash(F.lit("order"), F.col("request_id")).alias("order_id"), "category_id", F.col("c_show").alias("show_id"), F.col("qty").alias("quantity")),
    )


def order_rows(outcomes: DataFrame) -> DataFrame:
    """The pending order of every accepted request."""
    return outcomes.filter(F.col("reason").isNull()).select(
        uuid_from_hash(F.lit("order"), F.col("request_id")).alias("id"),
        F.col("ts").alias("order_date"),
        F.lit("pending").alias("payment_status"),
        F.col("order_total").alias("total_amount"),
        F.col("actor_id").alias("customer_id"),
        F.col("c_show").alias("show_id"),
        "promotion_id",
    )


def count_uses(promotions: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Promotions with their usage raised by the new orders that name them."""
    uses = new_orders.filter(F.col("promotion_id").isNotNull()).groupBy(F.col("promotion_id").alias("u_id")).agg(
        F.count(F.lit(1)).alias("uses")
    )
    return promotions.join(uses, promotions["id"] == uses["u_id"], "left").select(
        *[
            (F.col("usage_count") + F.coalesce(F.col("uses"), F.lit(0))).cast("int").alias("usage_count")
            if c == "usage_count" else F.col(c)
            for c in promotions.columns
        ]
    )


def order_outcome_daily(outcomes: DataFrame) -> DataFrame:
    """Requests per Jakarta day and outcome (``accepted`` or the reason)."""
    return outcomes.groupBy(
        local_date("ts").alias("local_date"), F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("requests"))


def update_orders(db: Tables, form_posts: DataFrame) -> tuple[DataFrame, Edit]:
    """Admin payment-status changes in ``seq`` order; returns (outcomes, edit of the orders).

    The status after a request is its own non-null value, else the last
    non-null value of an earlier accepted request on the order, else the
    stored one. That carried value is computed per order in seq blocks.
    """
    r = actor_role(form_log(form_posts, "order_update"), db.accounts)
    o = db.ticket_orders.select(F.col("id").alias("o_id"), F.col("payment_status").alias("stored"))
    r = r.join(o, canonical_uuid("target_id") == F.col("o_id"), "left")
    reason = F.when(F.col("actor_role") != "admin", "forbidden").when(F.col("o_id").isNull(), "not_found")
    r = settle(r.withColumn("reason", reason).withColumn("new_status", F.col("form.payment_status")))
    ok = r.filter(F.col("reason").isNull())
    carried = carry_last(ok.select("request_id", "seq", "o_id", "new_status", "stored"), "o_id",
                         F.col("new_status"), "seq", "carried")
    after = carried.select(
        F.col("request_id").alias("a_id"), F.coalesce("carried", "stored").alias("status_after"),
    )
    out = r.join(after, r["request_id"] == after["a_id"], "left").select(
        "request_id", "seq", "reason", F.col("o_id").alias("order_id"), "status_after"
    )
    final = (
        ok.filter(F.col("new_status").isNotNull())
        .groupBy(F.col("o_id").alias("id"))
        .agg(F.max_by("new_status", "seq").alias("payment_status"))
    )
    return out, overwritten(db.ticket_orders, final)


def first_valid_delete(r: DataFrame, target_ok: F.Column, target_col: str) -> DataFrame:
    """Reason for delete requests: the first authorized request per existing target wins.

    ``target_ok`` must already include authorization and scope; later
    requests for a target an earlier one removed are ``not_found``.
    """
    cand = r.filter(target_ok)
    firsts = first_per_key(cand.select("request_id", "seq", target_col), target_col, "seq", "is_first").select(
        F.col("request_id").alias("f_req"), "is_first"
    )
    return r.join(firsts, r["request_id"] == firsts["f_req"], "left").drop("f_req")


def delete_orders(db: Tables, form_posts: DataFrame) -> tuple[DataFrame, Edit, Edit]:
    """Delete orders and their tickets; returns (outcomes, edit of the orders, edit of the tickets)."""
    r = actor_role(form_log(form_posts, "order_delete"), db.accounts)
    o = db.ticket_orders.select(F.col("id").alias("o_id"))
    r = r.join(o, canonical_uuid("target_id") == F.col("o_id"), "left")
    is_admin = F.col("actor_role") == "admin"
    r = first_valid_delete(r, is_admin & F.col("o_id").isNotNull(), "o_id")
    reason = F.when(~is_admin, "forbidden").when(~F.coalesce(F.col("is_first"), F.lit(False)), "not_found")
    r = settle(r.withColumn("reason", reason))
    removed = r.filter(F.col("reason").isNull()).select(F.col("o_id").alias("gone"))
    # Tickets are counted for the removed orders only.
    hit = db.tickets.join(removed, db.tickets["order_id"] == removed["gone"], "left_semi")
    per_order = distinct_tickets(hit, "order_id").groupBy(F.col("order_id").alias("t_order")).agg(F.count(F.lit(1)).alias("n"))
    out = r.join(per_order, F.col("o_id") == F.col("t_order"), "left").select(
        "request_id", "seq", "reason",
        F.when(F.col("reason").isNull(), F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("tickets_removed"),
    )
    return out, without(db.ticket_orders, "id", removed), without(db.tickets, "order_id", removed)
