"""The request logs: merging, authorization and reading of submitted form values.

A form submission is one row of a request table. Redelivered copies share a
``request_id`` and count once; ``seq`` gives the one serial order in which
requests of both logs take effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loket.functions.ids import canonical_uuid
from loket.functions.labels import local_date
from loket.functions.numbers import digits_value, is_decimal_digits, parse_int, parse_money
from loket.functions.pricing import discounted_total, subtotal
from loket.functions.text import fold_ascii, strip
from loket.operators.common import broadcast_if_small, spread_null_key
from loket.sources.tables import Tables, distinct_requests, distinct_tickets

ROLES = ("customer", "organizer", "admin")

# Who may submit each action: the roles allowed, with 'guest' for anonymous users.
ADMIN_ONLY = (
    "order_update", "order_delete", "ticket_update", "ticket_delete",
    "promotion_create", "promotion_update", "promotion_delete",
    "artist_create", "artist_update", "artist_delete",
)
STAFF = (
    "ticket_create", "category_create", "category_update", "category_delete",
    "seat_create", "seat_update", "seat_delete", "venue_create", "venue_update", "venue_delete",
    "show_create", "show_update",
)


def form_log(form_posts: DataFrame, *actions: str) -> DataFrame:
    """Distinct form requests of the given actions.

    Copies of a request are equal, so the filter comes first and reaches the scan.
    """
    return distinct_requests(form_posts.filter(F.col("action").isin(*actions)) if actions else form_posts)


def actor_role(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Adds ``actor_role``: the actor's role, or ``'guest'`` for NULL, unknown or odd roles."""
    a = accounts.select(F.col("id").alias("_aid"), F.col("role").alias("_arole"))
    j = requests.join(a, spread_null_key(requests["actor_id"], requests["request_id"]) == a["_aid"], "left")
    role = F.when(F.col("_arole").isin(*ROLES), F.col("_arole")).otherwise(F.lit("guest"))
    return j.withColumn("actor_role", role).drop("_aid", "_arole")


def allowed(action: Column, role: Column) -> Column:
    """Whether ``role`` may submit ``action`` at all (ownership is checked elsewhere)."""
    return (
        F.when(action == "order_create", role == "customer")
        .when(action.isin(*ADMIN_ONLY), role == "admin")
        .when(action.isin(*STAFF), role.isin("organizer", "admin"))
        .when(action == "register", role == "guest")
        .when(action == "profile_update", role != "guest")
        .otherwise(F.lit(False))
    )


def merged_log(order_posts: DataFrame, form_posts: DataFrame) -> DataFrame:
    """Both logs as one distinct request log with action, Jakarta date and lateness."""
    o = order_posts.select(
        "request_id", "seq", "ts", "logged_at", "actor_id", F.lit("order_create").alias("action"),
        F.lit(None).cast("string").alias("target_id"), "category_id", "quantity", "promo_code",
        F.lit(None).cast(form_posts.schema["form"].dataType).alias("form"),
        F.lit(None).cast("array<string>").alias("artist_ids"),
    )
    f = form_posts.select(
        "request_id", "seq", "ts", "logged_at", "actor_id", "action", "target_id",
        F.lit(None).cast("string").alias("category_id"), F.lit(None).cast("string").alias("quantity"),
        F.lit(None).cast("string").alias("promo_code"), "form", "artist_ids",
    )
    late = F.col("logged_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR")
    return (
        o.unionByName(f)
        .dropDuplicates(["request_id"])
        .withColumn("local_date", local_date("ts"))
        .withColumn("late", late)
    )


def authorize_requests(order_posts: DataFrame, form_posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """For every distinct request of both logs, whether the actor's role may perform it."""
    o = distinct_requests(order_posts).select("request_id", "actor_id", F.lit("order_create").alias("action"))
    f = distinct_requests(form_posts).select("request_id", "actor_id", "action")
    r = actor_role(o.unionByName(f), accounts)
    return r.select(
        "request_id", "action", "actor_role", allowed(F.col("action"), F.col("actor_role")).alias("allowed")
    )


FORM_ID_FIELDS = ("order_id", "category_id", "seat_id", "show_id", "venue_id")


def canonical_form_ids(order_posts: DataFrame, form_posts: DataFrame) -> DataFrame:
    """Every submitted id, per request and field, with its canonical form or NULL."""
    o = distinct_requests(order_posts).select(
        "request_id", F.lit("category_id").alias("field"), F.col("category_id").alias("raw_value")
    )
    f = distinct_requests(form_posts)
    pairs = [F.struct(F.lit("target_id").alias("field"), F.col("target_id").alias("raw_value"))] + [
        F.struct(F.lit(n).alias("field"), F.col(f"form.{n}").alias("raw_value")) for n in FORM_ID_FIELDS
    ]
    scalar = f.select("request_id", F.explode(F.array(*pairs)).alias("p")).select(
        "request_id", "p.field", "p.raw_value"
    )
    lineup = f.select(
        "request_id", F.lit("artist_ids").alias("field"), F.explode("artist_ids").alias("raw_value")
    )
    return (
        o.unionByName(scalar)
        .unionByName(lineup)
        .filter(F.col("raw_value").isNotNull())
        .dropDuplicates(["request_id", "field", "raw_value"])
        .withColumn("canonical", canonical_uuid("raw_value"))
    )


INT_FIELDS = ("quota", "usage_limit", "capacity")
MONEY_FIELDS = ("price", "discount_value")


def parse_form_numbers(form_posts: DataFrame) -> DataFrame:
    """Numeric fields of category, promotion and venue forms, parsed or flagged."""
    f = distinct_requests(form_posts)
    pairs = [
        F.struct(F.lit(n).alias("field"), F.col(f"form.{n}").alias("raw_value"), F.lit(kind).alias("kind"))
        for kind, names in (("int", INT_FIELDS), ("money", MONEY_FIELDS))
        for n in names
    ]
    x = f.select("request_id", F.explode(F.array(*pairs)).alias("p")).select(
        "request_id", "p.field", "p.raw_value", "p.kind"
    )
    x = x.filter(F.col("raw_value").isNotNull())
    value = F.when(F.col("kind") == "int", parse_int("raw_value")).otherwise(parse_money("raw_value"))
    return x.select("request_id", "field", "raw_value", value.alias("value")).withColumn(
        "ok", F.col("value").isNotNull()
    )


def quantity_parts(quantity: Column) -> tuple[Column, Column]:
    """``(well_formed, value)`` of a quantity field: absent means 1; digits of any script."""
    well_formed = quantity.isNull() | is_decimal_digits(quantity)
    value = F.when(quantity.isNull(), F.lit(1).cast("bigint")).otherwise(digits_value(quantity))
    return well_formed, value


def folded_code(code: Column) -> Column:
    """A promotion code compared ignoring ASCII case."""
    return fold_ascii(code)


def order_price_quotes(order_posts: DataFrame, categories: DataFrame, promotions: DataFrame) -> DataFrame:
    """Price every well-formed order request against its category and named promotion.

    Dates and usage limits are deliberately ignored: this audits the discount
    rule itself. The promotion table has a fixed size per data set, so it is
    broadcast after a size check.
    """
    r = distinct_requests(order_posts)
    q = F.col("quantity")
    ascii_ok = q.isNull() | q.rlike(r"^[0-9]+\z")
    qty = F.when(q.isNull(), F.lit(1).cast("bigint")).otherwise(digits_value(q))
    r = r.filter(ascii_ok).withColumn("qty", qty).filter(F.col("qty").between(1, 10))
    r = r.withColumn("cat_key", canonical_uuid("category_id")).filter(F.col("cat_key").isNotNull())
    c = categories.select(F.col("id").alias("c_id"), "price")
    r = r.join(c, r["cat_key"] == c["c_id"], "inner")
    r = r.withColumn("code_key", folded_code(strip("promo_code")))
    p = broadcast_if_small(
        promotions.select(
            F.col("id").alias("promotion_id"), folded_code("promo_code").alias("p_key"),
            F.col("promo_code").alias("p_code"), "discount_type", "discount_value",
        )
    )
    j = r.join(p, (r["code_key"] == p["p_key"]) & (r["code_key"] != ""), "left")
    # Should two codes fold to the same text, the smallest code wins.
    w = j.groupBy("request_id").agg(
        F.first("qty").alias("qty"), F.first("price").alias("price"),
        F.min_by(F.struct("promotion_id", "discount_type", "discount_value"), F.col("p_code")).alias("p"),
    )
    sub = subtotal(F.col("price"), F.col("qty"))
    return w.select(
        "request_id",
        F.col("qty").cast("int").alias("quantity"),
        sub.alias("subtotal"),
        F.col("p.promotion_id").alias("promotion_id"),
        discounted_total(sub, F.col("p.discount_type"), F.col("p.discount_value")).alias("total"),
    )


def resolve_promotions(order_posts: DataFrame, promotions: DataFrame) -> DataFrame:
    """For each request naming a code, the valid promotion on the stored counters, if any."""
    r = distinct_requests(order_posts).withColumn("code", strip("promo_code")).filter(
        F.col("code").isNotNull() & (F.col("code") != "")
    )
    r = r.select("request_id", "code", folded_code("code").alias("code_key"), local_date("ts").alias("day"))
    p = broadcast_if_small(
        promotions.select(
            F.col("id").alias("pid"), folded_code("promo_code").alias("p_key"), "promo_code", "start_date",
            "end_date", "usage_limit", "usage_count",
        )
    )
    cond = (
        (r["code_key"] == p["p_key"])
        & (p["start_date"] <= r["day"])
        & (r["day"] <= p["end_date"])
        & (p["usage_count"] < p["usage_limit"])
    )
    j = r.join(p, cond, "left")
    return j.groupBy("request_id", "code").agg(F.min_by("pid", "promo_code").alias("promotion_id"))


def accounts_by_email(form_posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every stripped email submitted in forms resolved to found, missing or ambiguous."""
    e = (
        form_posts.select(strip(F.col("form.email")).alias("email"))
        .filter(F.col("email").isNotNull() & (F.col("email") != ""))
        .distinct()
    )
    holders = accounts.groupBy(F.col("email").alias("a_email")).agg(
        F.count(F.lit(1)).alias("holders"), F.min("id").alias("any_id")
    )
    j = e.join(holders, e["email"] == holders["a_email"], "left")
    n = F.coalesce(F.col("holders"), F.lit(0)).cast("bigint")
    return j.select(
        "email",
        F.when(n == 1, "found").when(n > 1, "ambiguous").otherwise("missing").alias("resolution"),
        F.when(n == 1, F.col("any_id")).alias("account_id"),
        n.alias("holders"),
    )


def scoped_lookups(form_posts: DataFrame, db: Tables) -> DataFrame:
    """The order, ticket or category that each form names by id, if its sender may see it.

    A row outside the sender's scope looks the same as a missing one, and so
    does a row whose order or show is gone.
    """
    entity = F.substring_index("action", "_", 1)
    forms = form_posts.filter(F.col("action").rlike("^(order|ticket|category)_") & F.col("target_id").isNotNull())
    forms = forms.select("request_id", "actor_id", entity.alias("entity"), canonical_uuid("target_id").alias("row_id"))
    forms = actor_role(forms.dropDuplicates(["request_id"]), db.accounts)
    shows = db.shows.select(F.col("id").alias("show_id"), "organizer_id")
    orders = db.ticket_orders.select(F.col("id").alias("order_id"), "customer_id", "show_id").join(shows, "show_id")
    tickets = distinct_tickets(db.tickets, "order_id").join(orders, "order_id").withColumnRenamed("id", "row_id")
    categories = db.ticket_categories.select(F.col("id").alias("row_id"), "show_id").join(shows, "show_id")
    role, actor = F.col("actor_role"), F.col("actor_id")
    own_show = (role == "organizer") & (F.col("organizer_id") == actor)
    own_order = own_show | (role == "admin") | ((role == "customer") & (F.col("customer_id") == actor))
    found = None
    for name, rows, visible in (("order", orders.withColumnRenamed("order_id", "row_id"), own_order), ("ticket", tickets, own_order),
                                ("category", categories, own_show | (role != "organizer"))):
        hits = forms.filter(F.col("entity") == name).join(rows, "row_id").filter(visible).select("request_id", "row_id", "show_id")
        found = hits if found is None else found.unionByName(hits)
    return forms.drop("row_id").join(found, "request_id", "left").select(
        "request_id", "entity", F.col("row_id").isNotNull().alias("found"), "row_id", "show_id")
