"""Role-scoped, searchable listings and the choice lists of the forms.

Search text is stripped and matched as an ASCII-case-insensitive literal
substring. Scope filters become literal predicates on the viewer's id, so
Parquet pushes them down and the joins shrink before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loket.functions.ids import canonical_uuid
from loket.functions.labels import (
    DISCOUNT_LABELS,
    NO_SEAT,
    NO_VENUE,
    PAYMENT_LABELS,
    ROLE_LABELS,
    SEATING_LABELS,
    TICKET_STATUS_LABELS,
    display_name,
    local_date,
    money_label,
    promotion_value_label,
    seat_label,
    choice_label,
    time_label,
)
from loket.functions.text import blank_to, icontains, iexact, strip_text
from loket.operators.common import Viewer
from loket.operators.relations import order_frame, show_frame, ticket_frame
from loket.sources.tables import Tables, distinct_tickets



def order_scope(viewer: Viewer, customer_col: str = "customer_id", organizer_col: str = "organizer_id") -> Column:
    """Customer: own orders; organizer: orders of shows it organizes; admin: all; else none."""
    if viewer.is_guest:
        return F.lit(False)
    if viewer.role == "admin":
        return F.lit(True)
    if viewer.role == "customer":
        return F.col(customer_col) == F.lit(viewer.id)
    return F.col(organizer_col) == F.lit(viewer.id)


def show_scope(viewer: Viewer, organizer_col: str = "organizer_id") -> Column:
    """Organizer: shows it organizes; everyone else, guests included: all."""
    if viewer.role == "organizer" and viewer.id is not None:
        return F.col(organizer_col) == F.lit(viewer.id)
    return F.lit(True)


def searched_orders(db: Tables, q: str = "", status: str = "") -> DataFrame:
    """Orders with existing customer and show, searched and filtered as the order page does.

    ``q`` (stripped) matches the show title or the customer's full name as an
    ASCII-case-insensitive literal substring, or the order id as a UUID; a
    non-empty ``status`` keeps that payment status exactly.
    """
    o = order_frame(db)
    q = strip_text(q)
    if q:
        o = o.filter(
            icontains("show_title", q)
            | icontains("customer_full_name", q)
            | (F.col("id") == canonical_uuid(F.lit(q)))
        )
    if status:
        o = o.filter(F.col("payment_status") == status)
    return o


def order_list(db: Tables, viewer: Viewer, q: str = "", status: str = "") -> DataFrame:
    """Orders the viewer may see, searched on show title, customer full name or exact id."""
    o = searched_orders(db, q, status).filter(order_scope(viewer))
    return o.select(
        F.col("id").alias("order_id"), "order_date", "customer_name", "show_title",
        "payment_status", "total_amount",
    ).orderBy(F.col("order_date").desc(), "order_id")


def ticket_list(db: Tables, viewer: Viewer, q: str = "", status: str = "") -> DataFrame:
    """Tickets the viewer may see through their orders, searched on code or show title."""
    where = (F.col("status") == status) if status else None
    t = ticket_frame(db, where=where, few_orders=viewer.role != "admin").filter(order_scope(viewer))
    q = strip_text(q)
    if q:
        t = t.filter(icontains("code", q) | icontains("show_title", q))
    label = F.when(F.col("st_id").isNotNull(), seat_label("section", "row", "number")).otherwise(F.lit(NO_SEAT))
    return t.select(
        F.col("id").alias("ticket_id"), "status", "code", "show_title", "category_name", "price",
        "customer_name", "venue_name", label.alias("seat_label"), "created_at",
    ).orderBy(F.col("created_at").desc(), "ticket_id").drop("created_at")


def category_list(db: Tables, viewer: Viewer, q: str = "", show_id: str = "") -> DataFrame:
    """Categories visible to the viewer, searched on name or show title."""
    sh = show_frame(db, organizer=False).filter(show_scope(viewer)).select(
        F.col("show_id").alias("sh_id"), F.col("title").alias("show_title"), "venue_name"
    )
    c = db.ticket_categories.join(sh, F.col("show_id") == F.col("sh_id"), "inner")
    q = strip_text(q)
    if q:
        c = c.filter(icontains("name", q) | icontains("show_title", q))
    if show_id:
        c = c.filter(F.col("show_id") == show_id)
    return c.select(
        F.col("id").alias("category_id"), "name", "quota", "price", "show_title", "venue_name"
    ).orderBy("show_title", "name", "category_id")


def seat_list(db: Tables, q: str = "", venue_id: str = "", status: str = "") -> DataFrame:
    """Seats with venue and ``filled``/``available`` status, searched and filtered."""
    from loket.operators.relations import seat_status

    s = seat_status(db)
    q = strip_text(q)
    if q:
        s = s.filter(
            icontains("section", q) | icontains("row", q) | icontains("number", q) | icontains("venue_name", q)
        )
    if venue_id:
        s = s.filter(F.col("venue_id") == venue_id)
    if status == "filled":
        s = s.filter(F.col("is_filled"))
    elif status == "available":
        s = s.filter(~F.col("is_filled"))
    return s.select(
        "seat_id", "venue_name", "section", "row", "number",
        F.when(F.col("is_filled"), "filled").otherwise("available").alias("seat_status"),
    ).orderBy("venue_name", "section", "row", "number", "seat_id")


def promotion_list(db: Tables, q: str = "", discount_type: str = "") -> DataFrame:
    """All promotion codes, expired and used-up ones included, with a usage label."""
    p = db.promotions
    q = strip_text(q)
    if q:
        p = p.filter(icontains("promo_code", q))
    if discount_type:
        p = p.filter(F.col("discount_type") == discount_type)
    return p.select(
        "promo_code", "discount_type", "discount_value", "start_date", "end_date", "usage_count",
        "usage_limit",
        F.concat(F.col("usage_count").cast("string"), F.lit(" / "), F.col("usage_limit").cast("string")).alias(
            "usage_label"
        ),
    ).orderBy("promo_code")


def artist_list(db: Tables, q: str = "", genre: str = "") -> DataFrame:
    """Artists searched by name and filtered by genre, ignoring ASCII case."""
    a = db.artists
    q, genre = strip_text(q), strip_text(genre)
    if q:
        a = a.filter(icontains("name", q))
    if genre:
        a = a.filter(iexact("genre", F.lit(genre)))
    return a.select(F.col("id").alias("artist_id"), "name", blank_to("genre", "-").alias("genre_label")).orderBy(
        "name", "artist_id"
    )


def artist_genres(db: Tables) -> DataFrame:
    """Distinct stored genres other than ``''``, compared exactly, in byte order."""
    return db.artists.select("genre").filter(F.col("genre") != "").distinct().orderBy("genre")


def account_profiles(db: Tables) -> DataFrame:
    """Profile card of every account with role label, display name and contact."""
    a = db.accounts
    return a.select(
        F.col("id").alias("account_id"), "username", "email",
        choice_label("role", ROLE_LABELS).alias("role_label"),
        display_name("role", "organizer_name", "full_name", "username").alias("display_name"),
        F.when(F.col("role") == "customer", F.col("phone"))
        .when(F.col("role") == "organizer", F.col("contact_email"))
        .alias("contact"),
    )


def show_list(db: Tables, q: str = "", venue_id: str = "", artist_id: str = "") -> DataFrame:
    """Shows with venue and sorted line-up, searched on title, filtered by venue or artist."""
    s = show_frame(db, organizer=False)
    q = strip_text(q)
    if q:
        s = s.filter(icontains("title", q))
    if venue_id:
        s = s.filter(F.col("venue_id") == venue_id)
    if artist_id:
        s = s.join(
            db.show_artists.filter(F.col("artist_id") == artist_id).select(F.col("show_id").alias("with_artist")),
            F.col("show_id") == F.col("with_artist"),
            "left_semi",
        )
    lineup = (
        db.show_artists.join(db.artists.select(F.col("id").alias("a_id"), "name"), F.col("artist_id") == F.col("a_id"))
        .groupBy(F.col("show_id").alias("l_show"))
        .agg(F.sort_array(F.collect_list("name")).alias("names"))
    )
    return (
        s.join(lineup, F.col("show_id") == F.col("l_show"), "left")
        .select(
            "show_id", "title", "date", "time", "venue_name",
            F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("artist_names"),
        )
        .orderBy("date", "time", "show_id")
    )


def venue_list(db: Tables) -> DataFrame:
    """All venues as stored, with the seating label, by name."""
    return db.venues.select(
        F.col("id").alias("venue_id"), "name", "address", "city", "capacity", "seating_type",
        choice_label("seating_type", SEATING_LABELS).alias("seating_label"),
    ).orderBy("name", "venue_id")


def venue_options(db: Tables) -> DataFrame:
    """Venue choices labelled ``name - city``, by name."""
    return (
        db.venues.select(F.col("id").alias("venue_id"), "name", F.concat_ws(" - ", "name", "city").alias("label"))
        .orderBy("name", "venue_id")
        .select("venue_id", "label")
    )


def show_options(db: Tables, viewer: Viewer) -> DataFrame:
    """Shows the viewer may attach categories to, labelled ``title - venue``."""
    s = show_frame(db, organizer=False).filter(show_scope(viewer))
    return (
        s.select(
            "show_id", "title",
            F.concat(F.col("title"), F.lit(" - "), F.coalesce(F.col("venue_name"), F.lit(NO_VENUE))).alias("label"),
        )
        .orderBy("title", "show_id")
        .select("show_id", "label")
    )


def category_options(db: Tables) -> DataFrame:
    """Every category whose show exists, labelled ``show - name - Rp<price>``."""
    c = db.ticket_categories
    s = db.shows.select(F.col("id").alias("s_id"), "title")
    return (
        c.join(s, c["show_id"] == s["s_id"], "inner")
        .select(
            F.col("id").alias("category_id"), "title", "name",
            F.concat(F.col("title"), F.lit(" - "), F.col("name"), F.lit(" - "), money_label("price")).alias("label"),
        )
        .orderBy("title", "name", "category_id")
        .select("category_id", "label")
    )


def promotion_options(db: Tables) -> DataFrame:
    """Every promotion code with its discount type label."""
    return db.promotions.select(
        "promo_code", choice_label("discount_type", DISCOUNT_LABELS).alias("type_label")
    ).orderBy("promo_code")


def order_options(db: Tables, viewer: Viewer) -> DataFrame:
    """Orders the viewer may issue tickets for, labelled ``id - customer - show``."""
    if viewer.is_guest or viewer.role == "customer":
        scope = F.lit(False)
    else:
        scope = order_scope(viewer)
    o = order_frame(db).filter(scope)
    return o.select(
        F.col("id").alias("order_id"),
        F.concat_ws(" - ", "id", "customer_name", "show_title").alias("label"),
    )


def entity_labels(db: Tables) -> DataFrame:
    """One display label per row of every entity table."""

    def part(name: str, df: DataFrame, row_id: Column, label: Column) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), row_id.alias("row_id"), label.alias("label"))

    a, v, s = db.accounts, db.venues, db.shows
    user_label = F.concat(F.col("username"), F.lit(" ("), F.col("role"), F.lit(")"))
    cat = db.ticket_categories.join(s.select(F.col("id").alias("s_id"), "title"), F.col("show_id") == F.col("s_id"))
    seat = db.seats.join(
        v.select(F.col("id").alias("v_id"), F.col("name").alias("venue_name")), F.col("venue_id") == F.col("v_id")
    )
    cust = a.select(F.col("id").alias("c_id"), user_label.alias("user_label"))
    orders = db.ticket_orders.join(cust, F.col("customer_id") == F.col("c_id"))
    parts = [
        part("accounts", a, F.col("id"), user_label),
        part("venues", v, F.col("id"), F.concat_ws(" - ", "name", "city")),
        part("artists", db.artists, F.col("id"), F.col("name")),
        part("shows", s, F.col("id"), F.col("title")),
        part("ticket_categories", cat, F.col("id"), F.concat(F.col("title"), F.lit(" - "), F.col("name"))),
        part("promotions", db.promotions, F.col("id"), F.col("promo_code")),
        part(
            "seats", seat, F.col("id"),
            F.concat(F.col("venue_name"), F.lit(" - "), seat_label("section", "row", "number")),
        ),
        part("ticket_orders", orders, F.col("id"), F.concat(F.col("id"), F.lit(" - "), F.col("user_label"))),
        part("tickets", distinct_tickets(db.tickets, "code"), F.col("id"), F.col("code")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_display_fields(db: Tables) -> DataFrame:
    """Jakarta date, Indonesian date-time text, rupiah text and status label per order."""
    return db.ticket_orders.select(
        F.col("id").alias("order_id"),
        local_date("order_date").alias("local_date"),
        time_label("order_date").alias("time_label"),
        money_label("total_amount").alias("amount_label"),
        choice_label("payment_status", PAYMENT_LABELS).alias("status_label"),
    )


def promotion_display_fields(db: Tables) -> DataFrame:
    """The printed type and value of every promotion."""
    return db.promotions.select(
        F.col("id").alias("promotion_id"), choice_label("discount_type", DISCOUNT_LABELS).alias("type_label"),
        promotion_value_label("discount_type", "discount_value").alias("value_label"),
    )


def ticket_display_fields(db: Tables) -> DataFrame:
    """The printed status and category of every ticket; no category label where the category is gone."""
    categories = db.ticket_categories.select(
        F.col("id").alias("category_id"), F.concat("name", F.lit(" - "), money_label("price")).alias("category_label"))
    return distinct_tickets(db.tickets, "status", "category_id").join(categories, "category_id", "left").select(
        F.col("id").alias("ticket_id"), choice_label("status", TICKET_STATUS_LABELS).alias("status_label"), "category_label")
