"""Continuous ticket issue in which no seat is ever sold twice.

Ticket-creation forms are read as a stream. Each micro-batch is judged with
the batch rules against the starting tables plus the seats and codes of
tickets issued by earlier batches, which those batches wrote. After writing
its tickets a batch publishes a snapshot in which the tickets table is the
stored tickets plus the parts that the stream has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loket.operators.tickets import assign_codes, judge_ticket_requests
from loket.sources.snapshots import open_snapshot, publish, scratch_path
from loket.sources.tables import read_tables, table_path
from loket.streaming.common import add_state, read_batches, read_state, run_history, run_stream, state_folders, stream_table, write_batch

TICKET_SCHEMA = "id string, code string, order_id string, category_id string, seat_id string, status string, created_at timestamp"


def issue_tickets_stream(spark: SparkSession, path: str, run_dir: str | None = None,
                         source_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the ticket stream over everything available; return every outcome so far."""
    db = read_tables(spark, path)
    run = run_dir or scratch_path(spark, "ticket-stream")
    src = (
        stream_table(spark, source_root or path, "form_posts", files_per_batch)
        .filter(F.col("action") == "ticket_create")
        .dropDuplicates(["request_id"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        issued = read_state(spark, f"{run}/tickets", TICKET_SCHEMA, batch_id)
        batch = batch.withColumn("_arrival", F.unix_micros("logged_at"))
        out, new = judge_ticket_requests(db, batch, extra_held=issued.filter(F.col("seat_id").isNotNull()),
                                         order="_arrival")
        taken = db.tickets.select("code").unionByName(issued.select("code"))
        coded = assign_codes(new, taken).select(*db.tickets.columns)
        add_state(coded, f"{run}/tickets", TICKET_SCHEMA, batch_id)
        write_batch(out, f"{run}/outcomes", batch_id)
        # The snapshot's tickets are the stored ones plus what the stream has written.
        parts = [table_path(path, "tickets"), *state_folders(f"{run}/tickets", batch_id + 1)]
        publish(spark, open_snapshot(spark, path, run_history(run)), {}, written={"tickets": parts})

    run_stream(src, handle, f"{run}/checkpoint")
    out = read_batches(spark, f"{run}/outcomes", "request_id string, seq bigint, reason string, seat_id string")
    return out.select("request_id", "seq", "reason", "seat_id")
