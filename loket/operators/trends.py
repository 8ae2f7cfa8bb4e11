"""How shows sell over time, where sales and tickets disagree, and which seats still lie side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loket.functions.ids import canonical_uuid
from loket.functions.labels import local_date
from loket.operators.common import REVENUE, revenue_sum, settle
from loket.sources.tables import Tables, distinct_tickets

PEAK_MINUTES = 10
# Customers with more shows than this are bulk buyers, whose shows aren't paired one by one.
BULK_SHOWS = 200


def booking_curve(db: Tables) -> DataFrame:
    """Orders and paid revenue of each show, accumulated by number of days before it.

    Orders are reduced to one row per show and day first, so the running sums
    of the busiest show cover its days, not its orders.
    """
    paid = F.col("payment_status") == "paid"
    days = db.ticket_orders.groupBy("show_id", local_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), revenue_sum(paid, F.col("total_amount")).alias("revenue"))
    shows = db.shows.select(F.col("id").alias("show_id"), "date")
    days = days.join(shows, "show_id").withColumn("days_before", F.datediff("date", "day"))
    show = Window.partitionBy("show_id")
    so_far = show.orderBy(F.col("days_before").desc())
    return days.select(
        "show_id", "days_before", "orders",
        F.sum("orders").over(so_far).alias("orders_so_far"),
        F.sum("revenue").over(so_far).cast(REVENUE).alias("revenue_so_far"),
        (F.sum("orders").over(so_far) / F.sum("orders").over(show)).alias("share_so_far"),
    )


def customer_cohorts(db: Tables) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each later month."""
    month = F.trunc(local_date("order_date"), "month")
    # A customer's months are few, however many orders they placed.
    months = db.ticket_orders.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    # All of a cohort are active in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"), "cohort_size",
        "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def peak_demand(order_posts: DataFrame, categories: DataFrame, minutes: int = PEAK_MINUTES) -> DataFrame:
    """The interval of ``minutes`` with the most order requests for each show, wherever it begins.

    Time is cut into blocks as long as the interval, and an interval reaches
    into one further block at most. So each block is counted beside a copy of
    the next one, and a show with many requests is spread over all its blocks.
    """
    length = minutes * 60_000_000
    posts = order_posts.select("request_id", "ts", canonical_uuid("category_id").alias("id")).filter(F.col("id").isNotNull())
    posts = posts.dropDuplicates(["request_id"]).join(categories.select("id", "show_id"), "id")
    moments = posts.groupBy("show_id", F.unix_micros("ts").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("at") / length)
    blocks = moments.select("*", F.explode(F.array(own, own - 1)).alias("block"))
    ahead = Window.partitionBy("show_id", "block").orderBy("at").rangeBetween(0, length - 1)
    counted = blocks.withColumn("reached", F.sum("n").over(ahead)).filter(F.col("block") == own)
    best = counted.groupBy("show_id").agg(F.sum("n").alias("requests"), F.max(F.struct("reached", -F.col("at"))).alias("peak"))
    return best.select("show_id", "requests", F.col("peak.reached").alias("peak_requests"),
                       F.timestamp_micros(-F.col("peak.col2")).alias("peak_start"))


def fulfilment_gaps(db: Tables) -> DataFrame:
    """Paid orders without a usable ticket, and cancelled orders whose tickets still admit someone."""
    orders = db.ticket_orders.filter(F.col("payment_status").isin("paid", "cancelled")).select(
        F.col("id").alias("order_id"), "payment_status", "total_amount")
    tickets = distinct_tickets(db.tickets, "order_id", "status", "seat_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("seat_id").alias("seats_held"),
        F.count_if(F.col("status") != "cancelled").alias("usable"), F.count_if(F.col("status") == "active").alias("active"))
    joined = orders.join(tickets, "order_id", "left").fillna(0, ["tickets", "seats_held", "usable", "active"])
    paid = F.col("payment_status") == "paid"
    problem = F.when(paid & (F.col("usable") == 0), "unissued").when(~paid & (F.col("active") > 0), "still_live")
    return joined.select("order_id", problem.alias("problem"), "tickets", "seats_held", "total_amount").filter("problem IS NOT NULL")


def free_seat_blocks(db: Tables) -> DataFrame:
    """Runs of neighbouring free places in every row of every venue; ``07`` and ``7`` are one place."""
    held = db.tickets.filter(F.col("seat_id").isNotNull()).select(F.col("seat_id").alias("id"))
    row = ["venue_id", "section", "row"]
    numbered = db.seats.filter(F.col("number").rlike(r"^[0-9]{1,18}\z"))
    places = numbered.join(held, "id", "left_anti").select(*row, F.col("number").cast("bigint").alias("place")).distinct()
    # Within a run, place and rank grow together.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*row).orderBy("place"))
    return places.withColumn("run", run).groupBy(*row, "run").agg(
        F.min("place").alias("first_place"), F.max("place").alias("last_place"), F.count(F.lit(1)).alias("places")).drop("run")


def shows_bought_together(orders: DataFrame, keep: int = 10, bulk_shows: int = BULK_SHOWS) -> DataFrame:
    """For each show, the ``keep`` others whose paying customers overlap most with its own.

    Customers with few shows give their pairs of shows directly. A bulk buyer would
    pair thousands of shows with each other, nearly all of which have nobody else in common.
    So shows are grouped by the bulk buyers that they have. Within
    such a group, those with the fewest buyers overlap most with a given show, so ``keep``
    of them are enough. All buyers count towards the overlap of every pair that is left.
    """
    bought = orders.filter(F.col("payment_status") == "paid").select("customer_id", "show_id").distinct()
    shows_of = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("shows"))
    bought = settle(bought.join(shows_of, "customer_id"))
    few, many = bought.filter(F.col("shows") <= bulk_shows), bought.filter(F.col("shows") > bulk_shows)
    no_one = F.array().cast("array<string>")
    bulk = many.groupBy("show_id").agg(F.array_sort(F.collect_set("customer_id")).alias("bulk"))
    shows = settle(bought.groupBy("show_id").agg(F.count(F.lit(1)).alias("buyers")).join(bulk, "show_id", "left").withColumn("bulk", F.coalesce("bulk", no_one)))

    other = few.select("customer_id", F.col("show_id").alias("other_show_id"))
    pairs = few.join(other, "customer_id").filter("show_id < other_show_id").groupBy("show_id", "other_show_id").agg(F.count(F.lit(1)).alias("common"))
    pairs = pairs.union(pairs.select("other_show_id", "show_id", "common"))

    smallest = F.row_number().over(Window.partitionBy("bulk").orderBy("buyers", "show_id"))
    # One more than needed, as a show may find itself among them.
    chosen = shows.filter(F.size("bulk") > 0).withColumn("place", smallest).filter(F.col("place") <= keep + 1)
    groups = chosen.select("bulk").distinct()
    by_buyer = groups.select("bulk", F.explode("bulk").alias("buyer"))
    met = by_buyer.join(by_buyer.withColumnRenamed("bulk", "other_bulk"), "buyer").select("bulk", "other_bulk").distinct()
    likely = shows.select("show_id", "bulk").join(met, "bulk").join(
        chosen.select(F.col("bulk").alias("other_bulk"), F.col("show_id").alias("other_show_id")), "other_bulk")
    likely = likely.filter("show_id <> other_show_id").select("show_id", "other_show_id", F.lit(0).cast("long").alias("common"))

    candidates = pairs.union(likely).groupBy("show_id", "other_show_id").agg(F.max("common").alias("common"))
    others = shows.select(F.col("show_id").alias("other_show_id"), F.col("buyers").alias("other_buyers"), F.col("bulk").alias("other_bulk"))
    shared = F.col("common") + F.size(F.array_intersect("bulk", "other_bulk"))
    scored = candidates.join(shows, "show_id").join(others, "other_show_id").withColumn("shared_buyers", shared).withColumn(
        "overlap", F.col("shared_buyers") / (F.col("buyers") + F.col("other_buyers") - F.col("shared_buyers")))
    best = Window.partitionBy("show_id").orderBy(F.desc("overlap"), F.desc("shared_buyers"), "other_show_id")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep).select(
        "show_id", "rank", "other_show_id", "shared_buyers", "overlap")
