"""Where the money of orders belongs: revenue per ticket category, and the payment status of any past day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loket.functions.ids import canonical_uuid
from loket.operators.common import REVENUE, settle
from loket.operators.requests import actor_role, form_log
from loket.sources.tables import Tables, distinct_tickets

CENTS = "decimal(38,0)"


def revenue_by_category(db: Tables) -> DataFrame:
    """Paid revenue per ticket category, each order's total divided among its tickets to the cent.

    Orders store no category, so their tickets share the total by price, or
    equally where all prices are 0. Shares are rounded down, and the cents left
    over go to the tickets with the lowest ids. Paid orders without a ticket of a
    known category stand under an empty ``category_id``. Tickets and windows meet by
    order, so one shuffle serves both and a busy category is summed before its own.
    """
    paid = db.ticket_orders.filter(F.col("payment_status") == "paid").select(
        F.col("id").alias("order"), (F.coalesce("total_amount", F.lit(0)) * 100).cast(CENTS).alias("total"))
    price = F.greatest(F.coalesce("price", F.lit(0)), F.lit(0))
    prices = db.ticket_categories.select(F.col("id").alias("category_id"), (price * 100).cast("decimal(14,0)").alias("price"))
    tickets = distinct_tickets(db.tickets, "order_id", "category_id").join(prices, "category_id")
    order = Window.partitionBy("order")
    by_ticket = order.orderBy("id")
    rows = paid.join(tickets, F.col("order") == F.col("order_id"), "left")
    rows = rows.withColumn("weight", F.when(F.sum("price").over(order) > 0, F.col("price")).otherwise(F.lit(1)).cast("decimal(14,0)"))
    rows = rows.withColumn("all", F.sum("weight").over(order).cast("decimal(18,0)")).withColumn(
        "part", F.col("total").cast("decimal(12,0)") * F.col("weight"))
    # The remainder is never negative, so a negative total is rounded down too.
    rows = rows.withColumn("share", F.expr("(part - pmod(part, all)) div all"))
    left_over = F.col("total") - F.sum("share").over(order)
    rows = rows.withColumn("cents", F.col("share") + F.when(F.row_number().over(by_ticket) <= left_over, 1).otherwise(0))
    first = F.row_number().over(Window.partitionBy("order", "category_id").orderBy("id")) == 1
    return rows.withColumn("first", first).groupBy(F.coalesce("category_id", F.lit("")).alias("category_id")).agg(
        F.count_if("first").alias("orders"), F.count("id").alias("tickets"),
        (F.sum("cents").cast("decimal(22,0)") / 100).cast(REVENUE).alias("revenue"))


def order_status_history(db: Tables, form_posts: DataFrame) -> DataFrame:
    """Which payment status every order had from when to when, by the changes that admins submitted.

    Changes apply in ``seq`` order; a removal ends an order. Orders without a
    request keep their one stored stretch and take no part in the windows.
    """
    log = actor_role(form_log(form_posts, "order_update", "order_delete"), db.accounts).filter(F.col("actor_role") == "admin")
    log = log.select(canonical_uuid("target_id").alias("order_id"), "request_id", "seq", "ts",
                     (F.col("action") == "order_delete").alias("ends"), F.col("form.payment_status").alias("payment_status"))
    log = settle(log.filter(F.col("ends") | F.col("payment_status").isNotNull()))
    stored = db.ticket_orders.select(F.col("id").alias("order_id"), "payment_status")
    named = settle(stored.join(log.select("order_id"), "order_id", "left_semi"))
    untouched = stored.join(log.select("order_id"), "order_id", "left_anti").select(
        "order_id", F.lit(1).alias("version"), "payment_status", F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"))
    # The stored status comes before all requests: NULLs sort first.
    events = log.join(named.select("order_id"), "order_id", "left_semi").unionByName(
        named.withColumn("ends", F.lit(False)), allowMissingColumns=True)
    in_turn = Window.partitionBy("order_id").orderBy("seq", "request_id")
    ended = F.coalesce(F.max("ends").over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    same = F.col("seq").isNotNull() & ~F.col("ends") & F.col("payment_status").eqNullSafe(F.lag("payment_status").over(in_turn))
    stretches = events.withColumn("skip", ended | same).filter(~F.col("skip"))
    stretches = stretches.select(
        "order_id", F.row_number().over(in_turn).alias("version"), "payment_status", F.col("ts").alias("valid_from"),
        F.lead("ts").over(in_turn).alias("valid_to"), "ends").filter(~F.col("ends")).drop("ends")
    return untouched.unionByName(stretches)
