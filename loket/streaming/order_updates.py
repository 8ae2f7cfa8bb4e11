"""Payment-status changes applied as they land, the last write of an order winning.

Both form logs are read as streams. The write with the highest ``seq`` of each
order is a streaming aggregation whose state lives in the checkpoint: an older
write that lands later, or a copy of one, changes nothing. So requests need no
deduplication, and the state grows with the orders, not with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loket.functions.ids import canonical_uuid
from loket.operators.edits import overwritten
from loket.sources.snapshots import open_snapshot, publish, scratch_path, snapshot_tables
from loket.sources.tables import read_tables
from loket.streaming.common import read_batches, run_history, run_stream, stream_table, write_batch


def order_updates_stream(spark: SparkSession, path: str, run_dir: str | None = None, source_root: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything available; return and publish the winning status of every changed order.

    Rerunning with the same ``run_dir`` goes on from its checkpoint.
    """
    db = read_tables(spark, path)
    run = run_dir or scratch_path(spark, "order-updates")
    logs = [stream_table(spark, source_root or path, log, files_per_batch) for log in ("form_posts", "desk_posts")]
    writes = [log.filter((F.col("action") == "order_update") & F.col("form.payment_status").isNotNull()).select(
        "actor_id", canonical_uuid("target_id").alias("order_id"), "seq", F.col("form.payment_status").alias("payment_status")) for log in logs]
    admins = db.accounts.filter(F.col("role") == "admin").select(F.col("id").alias("actor_id"))
    orders = db.ticket_orders.select(F.col("id").alias("order_id"))
    winning = F.max(F.struct("seq", "payment_status")).alias("last")
    last = writes[0].unionByName(writes[1]).join(admins, "actor_id").join(orders, "order_id").groupBy("order_id").agg(winning)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("order_id", "last.*"), f"{run}/updates", batch_id)

    run_stream(last, handle, f"{run}/checkpoint", output_mode="update")
    updates = read_batches(spark, f"{run}/updates", "order_id string, seq bigint, payment_status string")
    result = updates.groupBy("order_id").agg(winning).select("order_id", "last.payment_status", "last.seq")
    start = open_snapshot(spark, path, run_history(run))
    new = result.select(F.col("order_id").alias("id"), "payment_status")
    publish(spark, start, {"ticket_orders": overwritten(snapshot_tables(spark, start).ticket_orders, new)})
    return result
