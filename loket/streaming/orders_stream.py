"""Continuous order placement with promotion usage held across micro-batches.

Requests take effect in landing order: micro-batch by micro-batch, and within
a batch by ``(logged_at, seq)``. A redelivered copy of a request already seen
is dropped by Spark's streaming deduplication, whose state lives in the
query checkpoint. Each batch is judged with exactly the rules of the batch
job against the starting tables; promotion usage consumed by earlier batches
comes from the counters those batches wrote, and this batch counts on from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loket.functions.ids import uuid_from_hash
from loket.operators.common import settle
from loket.operators.orders import competing, finish_order_outcomes, judge_order_requests
from loket.operators.redemption import redeem, stored_offers
from loket.sources.snapshots import scratch_path
from loket.sources.tables import read_tables
from loket.streaming.common import read_batch, read_batches, run_stream, stream_table, write_batch

OUTCOME_SCHEMA = (
    "request_id string, seq bigint, reason string, category_id string, promotion_id string, "
    "order_total decimal(12,2)"
)


def place_orders_stream(spark: SparkSession, path: str, run_dir: str | None = None,
                        source_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the order stream over everything available and return all outcomes so far.

    ``path`` holds the starting tables; ``source_root`` the order log files
    (default: ``path``). Rerunning with the same ``run_dir`` resumes from its
    checkpoint: requests already handled are neither lost nor repeated.
    """
    db = read_tables(spark, path)
    run = run_dir or scratch_path(spark, "order-stream")
    src = stream_table(spark, source_root or path, "order_posts", files_per_batch).dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        used = read_batch(spark, f"{run}/counters", "p_id string, used bigint", batch_id - 1).withColumnRenamed("p_id", "u_p")
        judged = settle(judge_order_requests(db, batch).withColumn("_arrival", F.unix_micros("logged_at")))
        offers = stored_offers(db.promotions).join(used, F.col("p_id") == F.col("u_p"), "left")
        offers = offers.withColumn("uses", F.col("uses") + F.coalesce(F.col("used"), F.lit(0))).drop("u_p", "used")
        outcomes = finish_order_outcomes(judged, redeem(competing(judged), offers, ["_arrival", "seq"])).cache()
        write_batch(outcomes.select(*[c.split()[0] for c in OUTCOME_SCHEMA.split(", ")]), f"{run}/outcomes", batch_id)
        accepted = outcomes.filter(F.col("reason").isNull())
        write_batch(
            accepted.select(
                uuid_from_hash(F.lit("order"), F.col("request_id")).alias("id"), F.col("ts").alias("order_date"),
                F.lit("pending").alias("payment_status"), F.col("order_total").alias("total_amount"),
                F.col("actor_id").alias("customer_id"), F.col("c_show").alias("show_id"), "promotion_id",
            ),
            f"{run}/orders", batch_id,
        )
        now = accepted.filter(F.col("promotion_id").isNotNull()).groupBy(F.col("promotion_id").alias("p_id")).agg(
            F.count(F.lit(1)).alias("n")
        )
        total = used.select(F.col("u_p").alias("p_id"), F.col("used").alias("n")).unionByName(now)
        write_batch(total.groupBy("p_id").agg(F.sum("n").alias("used")), f"{run}/counters", batch_id)
        outcomes.unpersist()

    run_stream(src, handle, f"{run}/checkpoint")
    out = read_batches(spark, f"{run}/outcomes", OUTCOME_SCHEMA)
    return out.select("request_id", "seq", "reason", "promotion_id", "order_total")
