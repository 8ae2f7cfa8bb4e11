"""Running count of distinct submissions per action and Jakarta hour.

Both logs are read as streams and merged. Redelivered copies are dropped by
streaming deduplication on ``request_id`` (state in the checkpoint), and the
per-(action, hour) counts are a streaming aggregation in update mode: a
late row updates the count of its own hour however late it lands, with no
watermark discarding it. Each batch writes the rows it changed; the current
result is the latest written value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loket.functions.labels import local_hour_start
from loket.sources.snapshots import scratch_path
from loket.streaming.common import read_batches, run_stream, stream_table, write_batch


def hourly_requests_stream(spark: SparkSession, path: str, run_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Run the count over everything available; return the current counts."""
    run = run_dir or scratch_path(spark, "hourly-stream")
    orders = stream_table(spark, path, "order_posts", files_per_batch).select(
        "request_id", F.lit("order_create").alias("action"), "ts"
    )
    forms = stream_table(spark, path, "form_posts", files_per_batch).select("request_id", "action", "ts")
    # The key columns get a fixed nullability: while one log has no files yet its
    # branch of the union is pruned, and the state schema must not change when
    # files arrive later.
    counts = (
        orders.unionByName(forms)
        .withColumn("action", F.coalesce(F.col("action"), F.lit("")))
        .dropDuplicates(["request_id"])
        .groupBy("action", local_hour_start("ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{run}/updates", batch_id)

    run_stream(counts, handle, f"{run}/checkpoint", output_mode="update")
    updates = read_batches(spark, f"{run}/updates", "action string, hour_start timestamp, requests bigint")
    latest = Window.partitionBy("action", "hour_start").orderBy(F.col("batch").desc())
    return (
        updates.withColumn("_r", F.row_number().over(latest))
        .filter(F.col("_r") == 1)
        .select("action", "hour_start", F.col("requests").cast("bigint").alias("requests"))
    )
