"""Headline figures and per-key reports.

Facts are aggregated by their own foreign key before they meet a dimension:
orders are first summed per show (a partial aggregate absorbs the hot show),
and only the per-show rows are joined to shows and rolled up per organizer.
Every conditional count of a page is one pass with ``count_if``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loket.functions.labels import local_date
from loket.operators.common import REVENUE, Viewer, revenue_sum
from loket.sources.tables import Tables, distinct_tickets



def _paid():
    return F.col("payment_status") == "paid"


def _pending():
    return F.col("payment_status") == "pending"


def _order_figures(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(_paid()).alias("paid_count"),
        F.count_if(_pending()).alias("pending_count"),
        revenue_sum(_paid(), F.col("total_amount")).alias("revenue"),
    )


def _per_show_orders(db: Tables) -> DataFrame:
    return _order_figures(db.ticket_orders, "show_id")


def organizer_order_summary(db: Tables, organizer: Viewer) -> DataFrame:
    """One row of order figures over the shows that ``organizer`` organizes.

    Orders are reduced per show first, then only that organizer's shows are
    summed, so the result is exactly one row (zeros when nothing matches).
    """
    shows = db.shows.filter(F.col("organizer_id") == F.lit(organizer.id)).select(F.col("id").alias("sid"))
    per_show = _per_show_orders(db)
    mine = per_show.join(shows, per_show["show_id"] == shows["sid"], "left_semi")
    return mine.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("paid_count"), F.lit(0)).cast("bigint").alias("paid_count"),
        F.coalesce(F.sum("pending_count"), F.lit(0)).cast("bigint").alias("pending_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue"),
    )


def _per_organizer_orders(db: Tables) -> DataFrame:
    per_show = _per_show_orders(db)
    shows = db.shows.filter(F.col("organizer_id").isNotNull()).select(F.col("id").alias("sid"), "organizer_id")
    return (
        per_show.join(shows, per_show["show_id"] == shows["sid"], "inner")
        .groupBy("organizer_id")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum("paid_count").alias("paid_count"),
            F.sum("pending_count").alias("pending_count"),
            F.sum("revenue").cast(REVENUE).alias("revenue"),
        )
    )


def order_summary(db: Tables) -> DataFrame:
    """Order figures for every customer and every organizer, zeros included."""
    cust = _order_figures(db.ticket_orders, "customer_id").select(
        F.col("customer_id").alias("key"), F.lit("customer").alias("via"), "total_orders", "paid_count",
        "pending_count", "revenue",
    )
    org = _per_organizer_orders(db).select(
        F.col("organizer_id").alias("key"), F.lit("organizer").alias("via"), "total_orders", "paid_count",
        "pending_count", "revenue",
    )
    figures = cust.unionByName(org)
    a = db.accounts.filter(F.col("role").isin("customer", "organizer")).select(
        F.col("id").alias("account_id"), "role"
    )
    j = a.join(figures, (a["account_id"] == figures["key"]) & (a["role"] == figures["via"]), "left")
    return j.select(
        "account_id", "role",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("paid_count", F.lit(0)).cast("bigint").alias("paid_count"),
        F.coalesce("pending_count", F.lit(0)).cast("bigint").alias("pending_count"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
    )


def visible_orders(db: Tables) -> DataFrame:
    """``(account_id, order_id, via)`` for every customer and organizer and the orders it sees."""
    a = db.accounts.select(F.col("id").alias("aid"), "role")
    o = db.ticket_orders.select(F.col("id").alias("order_id"), "customer_id", "show_id")
    by_customer = o.join(a.filter(F.col("role") == "customer"), o["customer_id"] == F.col("aid")).select(
        F.col("aid").alias("account_id"), "order_id", F.lit("customer").alias("via")
    )
    shows = db.shows.filter(F.col("organizer_id").isNotNull()).select(F.col("id").alias("sid"), "organizer_id")
    orgs = a.filter(F.col("role") == "organizer").select(F.col("aid").alias("org_id"))
    org_shows = shows.join(orgs, shows["organizer_id"] == orgs["org_id"]).select("sid", "organizer_id")
    by_organizer = o.join(org_shows, o["show_id"] == org_shows["sid"]).select(
        F.col("organizer_id").alias("account_id"), "order_id", F.lit("organizer").alias("via")
    )
    return by_customer.unionByName(by_organizer)


def seat_summary(db: Tables) -> DataFrame:
    """Seats per venue: total, filled by any ticket, and available; zeros included."""
    held = db.tickets.filter(F.col("seat_id").isNotNull()).select(F.col("seat_id").alias("held")).distinct()
    s = db.seats.join(held, db.seats["id"] == held["held"], "left")
    per_venue = s.groupBy(F.col("venue_id").alias("vid")).agg(
        F.count(F.lit(1)).alias("total"), F.count("held").alias("filled")
    )
    v = db.venues.select(F.col("id").alias("venue_id"))
    j = v.join(per_venue, v["venue_id"] == per_venue["vid"], "left")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    filled = F.coalesce("filled", F.lit(0)).cast("bigint")
    return j.select("venue_id", total.alias("total"), filled.alias("filled"), (total - filled).alias("available"))


def promotion_summary(db: Tables) -> DataFrame:
    """Number of codes, summed stored usage and number of percentage codes."""
    return db.promotions.agg(
        F.count(F.lit(1)).alias("total_promos"),
        F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("total_usage"),
        F.count_if(F.col("discount_type") == "percent").alias("percent_count"),
    )


def dashboard_counts(db: Tables) -> DataFrame:
    """Per-account tiles: tickets, orders and shows the role lets it count, and all seats.

    Tickets are reduced to counts per order, orders to counts per customer and
    per show, and only then joined to accounts; the four global totals reach
    the driver as scalars.
    """
    t = distinct_tickets(db.tickets, "order_id")
    tickets_per_order = t.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_tickets"))
    o = db.ticket_orders.select(F.col("id").alias("oid"), "customer_id", "show_id")
    ot = o.join(tickets_per_order, o["oid"] == tickets_per_order["order_id"], "left").select(
        "customer_id", "show_id", F.coalesce("n_tickets", F.lit(0)).alias("n_tickets")
    )
    per_customer = ot.groupBy(F.col("customer_id").alias("key")).agg(
        F.sum("n_tickets").alias("tickets_count"), F.count(F.lit(1)).alias("orders_count")
    )
    per_show = ot.groupBy("show_id").agg(F.sum("n_tickets").alias("n_t"), F.count(F.lit(1)).alias("n_o"))
    shows = db.shows.filter(F.col("organizer_id").isNotNull()).select(F.col("id").alias("sid"), "organizer_id")
    per_org_shows = shows.groupBy(F.col("organizer_id").alias("org")).agg(F.count(F.lit(1)).alias("shows_count"))
    per_org_sales = (
        per_show.join(shows, per_show["show_id"] == shows["sid"])
        .groupBy(F.col("organizer_id").alias("org2"))
        .agg(F.sum("n_t").alias("tickets_count"), F.sum("n_o").alias("orders_count"))
    )
    totals = {
        r["name"]: r["n"]
        for r in t.select(F.lit("tickets").alias("name"))
        .unionByName(db.ticket_orders.select(F.lit("orders").alias("name")))
        .unionByName(db.shows.select(F.lit("shows").alias("name")))
        .unionByName(db.seats.select(F.lit("seats").alias("name")))
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    all_tickets, all_orders, all_shows, all_seats = (
        F.lit(totals.get(k, 0)).cast("bigint") for k in ("tickets", "orders", "shows", "seats")
    )
    a = db.accounts.filter(F.col("role").isin("customer", "organizer", "admin")).select(
        F.col("id").alias("account_id"), "role"
    )
    j = (
        a.join(per_customer, (F.col("role") == "customer") & (F.col("account_id") == F.col("key")), "left")
        .join(per_org_shows, (F.col("role") == "organizer") & (F.col("account_id") == F.col("org")), "left")
        .join(
            per_org_sales.select("org2", F.col("tickets_count").alias("org_t"), F.col("orders_count").alias("org_o")),
            (F.col("role") == "organizer") & (F.col("account_id") == F.col("org2")),
            "left",
        )
    )
    role = F.col("role")
    return j.select(
        "account_id", "role",
        F.when(role == "admin", all_tickets)
        .when(role == "customer", F.coalesce("tickets_count", F.lit(0)))
        .otherwise(F.coalesce("org_t", F.lit(0))).cast("bigint").alias("tickets_count"),
        F.when(role == "admin", all_orders)
        .when(role == "customer", F.coalesce("orders_count", F.lit(0)))
        .otherwise(F.coalesce("org_o", F.lit(0))).cast("bigint").alias("orders_count"),
        F.when(role == "organizer", F.coalesce("shows_count", F.lit(0)))
        .otherwise(all_shows).cast("bigint").alias("shows_count"),
        all_seats.alias("seats_count"),
    )


def show_quota(db: Tables) -> DataFrame:
    """Per show: summed category quota, venue capacity and headroom (NULL: no venue)."""
    q = db.ticket_categories.groupBy(F.col("show_id").alias("qs")).agg(F.sum("quota").alias("tq"))
    v = db.venues.select(F.col("id").alias("vid"), "capacity")
    s = db.shows.select(F.col("id").alias("show_id"), "venue_id")
    j = s.join(q, s["show_id"] == q["qs"], "left").join(v, s["venue_id"] == v["vid"], "left")
    total = F.coalesce("tq", F.lit(0)).cast("bigint")
    return j.select(
        "show_id", total.alias("total_quota"), "capacity",
        (F.col("capacity").cast("bigint") - total).alias("headroom"),
    )


def show_sales(db: Tables) -> DataFrame:
    """Per show: orders by status, paid revenue, and tickets by status and seating."""
    o = db.ticket_orders
    per_show_orders = o.groupBy(F.col("show_id").alias("os")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(_paid()).alias("paid_orders"),
        F.count_if(_pending()).alias("pending_orders"),
        revenue_sum(_paid(), F.col("total_amount")).alias("revenue"),
    )
    t = distinct_tickets(db.tickets, "order_id", "status", "seat_id")
    per_order_tickets = t.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "active").alias("n_active"),
        F.count_if(F.col("status") == "used").alias("n_used"),
        F.count("seat_id").alias("n_seated"),
    )
    per_show_tickets = (
        per_order_tickets.join(o.select(F.col("id").alias("oid"), F.col("show_id").alias("ts_show")),
                               F.col("order_id") == F.col("oid"))
        .groupBy("ts_show")
        .agg(
            F.sum("n").alias("tickets"), F.sum("n_active").alias("active_tickets"),
            F.sum("n_used").alias("used_tickets"), F.sum("n_seated").alias("seated_tickets"),
        )
    )
    s = db.shows.select(F.col("id").alias("show_id"))
    j = s.join(per_show_orders, s["show_id"] == F.col("os"), "left").join(
        per_show_tickets, s["show_id"] == F.col("ts_show"), "left"
    )

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select(
        "show_id", z("orders"), z("paid_orders"), z("pending_orders"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
        z("tickets"), z("active_tickets"), z("used_tickets"), z("seated_tickets"),
    )


def category_sales(db: Tables) -> DataFrame:
    """Per category: distinct tickets by status against the quota."""
    t = distinct_tickets(db.tickets, "category_id", "status")
    st = F.col("status")
    per_cat = t.groupBy(F.col("category_id").alias("cid")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(st == "active").alias("active"),
        F.count_if(st == "used").alias("used"),
        F.count_if(st == "cancelled").alias("cancelled"),
        F.count_if(~st.isin("active", "used", "cancelled")).alias("other_status"),
    )
    c = db.ticket_categories.select(F.col("id").alias("category_id"), "quota")
    j = c.join(per_cat, c["category_id"] == per_cat["cid"], "left")

    def z(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    return j.select(
        "category_id", "quota", z("tickets").alias("tickets"), z("active").alias("active"),
        z("used").alias("used"), z("cancelled").alias("cancelled"), z("other_status").alias("other_status"),
        (F.col("quota").cast("bigint") - (z("tickets") - z("cancelled"))).alias("remaining"),
    )


def promotion_performance(db: Tables) -> DataFrame:
    """Per promotion: orders naming it, paid orders and revenue, against stored usage."""
    o = db.ticket_orders.filter(F.col("promotion_id").isNotNull())
    per_promo = o.groupBy(F.col("promotion_id").alias("pid")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(_paid()).alias("paid_orders"),
        revenue_sum(_paid(), F.col("total_amount")).alias("paid_revenue"),
    )
    p = db.promotions
    j = p.join(per_promo, p["id"] == per_promo["pid"], "left")
    return j.select(
        F.col("id").alias("promotion_id"), "promo_code",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("paid_orders", F.lit(0)).cast("bigint").alias("paid_orders"),
        F.coalesce("paid_revenue", F.lit(0)).cast(REVENUE).alias("paid_revenue"),
        "usage_count", "usage_limit",
        F.greatest(F.col("usage_limit") - F.col("usage_count"), F.lit(0)).alias("remaining"),
    )


def organizer_daily_revenue(db: Tables) -> DataFrame:
    """Paid orders and revenue per organizer per Jakarta business day."""
    paid = db.ticket_orders.filter(_paid()).select(
        "show_id", local_date("order_date").alias("local_date"), "total_amount"
    )
    per_show_day = paid.groupBy("show_id", "local_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amt")
    )
    shows = db.shows.filter(F.col("organizer_id").isNotNull()).select(F.col("id").alias("sid"), "organizer_id")
    return (
        per_show_day.join(shows, per_show_day["show_id"] == shows["sid"])
        .groupBy("organizer_id", "local_date")
        .agg(F.sum("n").cast("bigint").alias("paid_orders"), F.sum("amt").cast(REVENUE).alias("revenue"))
    )


# Above this estimate a show's distinct buyers are only estimated; at or below
# it they are counted exactly. It sits well above 100 so that the estimator's
# error can never hide a show whose exact count is below 100.
EXACT_BELOW = 200


def approx_show_buyers(db: Tables, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per show: HyperLogLog++ estimate, exact for small shows.

    One pass estimates every show. Shows whose estimate is small are then
    counted exactly from the orders of just those shows, so small counts are
    exact and large ones cost no more than the sketch.
    """
    o = db.ticket_orders.select("show_id", "customer_id")
    est = o.groupBy("show_id").agg(F.approx_count_distinct("customer_id", rsd).alias("est"))
    small = est.filter(F.col("est") <= EXACT_BELOW).select(F.col("show_id").alias("small_show"))
    exact = (
        o.join(small, o["show_id"] == small["small_show"], "left_semi")
        .groupBy(F.col("show_id").alias("es"))
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    return est.join(exact, est["show_id"] == exact["es"], "left").select(
        "show_id", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("buyers_estimate")
    )


def listing_order_figures(listing: DataFrame) -> DataFrame:
    """The order page's four figures over an order listing as filtered: one row, zeros when empty."""
    return listing.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(_paid()).alias("paid_count"),
        F.count_if(_pending()).alias("pending_count"),
        revenue_sum(_paid(), F.col("total_amount")).alias("revenue"),
    )


def listing_seat_figures(listing: DataFrame) -> DataFrame:
    """The seat page's figures over a seat listing as filtered: total, filled and available."""
    return listing.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("seat_status") == "filled").alias("filled"),
    ).withColumn("available", F.col("total") - F.col("filled"))


def listing_promotion_figures(listing: DataFrame) -> DataFrame:
    """The promotion page's figures over a promotion listing as filtered."""
    return listing.agg(
        F.count(F.lit(1)).alias("total_promos"),
        F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("total_usage"),
        F.count_if(F.col("discount_type") == "percent").alias("percent_count"),
    )


def show_occupancy(db: Tables) -> DataFrame:
    """Per show at an existing venue: the venue's seats and the seated tickets sold for the show.

    A seated ticket counts when its order is for the show and its seat is at
    the show's venue. Seats are counted per venue and tickets per show before
    the two meet, so neither side is joined row by row with the other.
    """
    shows = db.shows.filter(F.col("venue_id").isNotNull()).select(F.col("id").alias("show_id"), "venue_id")
    venues = db.venues.select(F.col("id").alias("v_id"))
    shows = shows.join(venues, F.col("venue_id") == F.col("v_id"), "left_semi")
    seats_per_venue = db.seats.groupBy(F.col("venue_id").alias("sv")).agg(F.count(F.lit(1)).alias("venue_seats"))
    seated = (
        distinct_tickets(db.tickets.filter(F.col("seat_id").isNotNull()))
        .select(F.col("id").alias("t_id"), "order_id", "seat_id")
        .join(db.ticket_orders.select(F.col("id").alias("o_id"), F.col("show_id").alias("o_show")),
              F.col("order_id") == F.col("o_id"))
        .join(db.seats.select(F.col("id").alias("s_id"), F.col("venue_id").alias("s_venue")),
              F.col("seat_id") == F.col("s_id"))
    )
    sold = (
        seated.join(shows.select(F.col("show_id").alias("ss"), F.col("venue_id").alias("ss_venue")),
                    (F.col("o_show") == F.col("ss")) & (F.col("s_venue") == F.col("ss_venue")))
        .groupBy(F.col("ss").alias("sold_show"))
        .agg(F.countDistinct("t_id").alias("seated_tickets"))
    )
    j = shows.join(seats_per_venue, F.col("venue_id") == F.col("sv"), "left").join(
        sold, F.col("show_id") == F.col("sold_show"), "left"
    )
    total = F.coalesce(F.col("venue_seats"), F.lit(0)).cast("bigint")
    seated_n = F.coalesce(F.col("seated_tickets"), F.lit(0)).cast("bigint")
    return j.select(
        "show_id", "venue_id", total.alias("venue_seats"), seated_n.alias("seated_tickets"),
        F.when(total > 0, seated_n / total).alias("occupancy"),
    )


def viewer_order_figures(db: Tables, q: str = "", status: str = "") -> DataFrame:
    """The order page's four figures, as searched and filtered, for every viewer at once.

    A customer counts its own orders, an organizer the orders of shows it
    organizes, an admin all orders. The searched orders are reduced per
    customer and per show before meeting accounts, and the admins' figures are
    four global scalars.
    """
    from loket.operators.listings import searched_orders

    o = searched_orders(db, q, status)
    per_customer = _order_figures(o, "customer_id").withColumnRenamed("customer_id", "key")
    per_show = _order_figures(o, "show_id")
    shows = db.shows.filter(F.col("organizer_id").isNotNull()).select(F.col("id").alias("sid"), "organizer_id")
    per_org = (
        per_show.join(shows, per_show["show_id"] == shows["sid"])
        .groupBy(F.col("organizer_id").alias("key"))
        .agg(F.sum("total_orders").alias("total_orders"), F.sum("paid_count").alias("paid_count"),
             F.sum("pending_count").alias("pending_count"), F.sum("revenue").alias("revenue"))
    )
    everything = o.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_paid()).alias("p"), F.count_if(_pending()).alias("q"),
        revenue_sum(_paid(), F.col("total_amount")).alias("r"),
    ).first()
    figures = per_customer.select("key", F.lit("customer").alias("via"), "total_orders", "paid_count",
                                  "pending_count", "revenue").unionByName(
        per_org.select("key", F.lit("organizer").alias("via"), "total_orders", "paid_count", "pending_count", "revenue")
    )
    a = db.accounts.filter(F.col("role").isin("customer", "organizer", "admin")).select(
        F.col("id").alias("account_id"), "role"
    )
    j = a.join(figures, (a["account_id"] == figures["key"]) & (a["role"] == figures["via"]), "left")
    admin = F.col("role") == "admin"

    def pick(col: str, total) -> F.Column:
        return F.when(admin, F.lit(total)).otherwise(F.coalesce(F.col(col), F.lit(0)))

    return j.select(
        "account_id", "role",
        pick("total_orders", everything["n"]).cast("bigint").alias("total_orders"),
        pick("paid_count", everything["p"]).cast("bigint").alias("paid_count"),
        pick("pending_count", everything["q"]).cast("bigint").alias("pending_count"),
        pick("revenue", everything["r"]).cast(REVENUE).alias("revenue"),
    )
