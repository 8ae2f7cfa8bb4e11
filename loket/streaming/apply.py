"""Applying any batch write operator to a stream of form requests.

Each micro-batch is applied to the current snapshot of the tables (the one
the previous micro-batch published), and the changed tables are published
as the next snapshot together with the batch's outcomes. Because a batch
always starts from the snapshot its predecessor committed, the state is held
in the published tables themselves: a restart resumes from the stream
checkpoint and the latest snapshot, and a replayed batch id republishes from
the same starting point.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loket.sources.snapshots import has_note, history_base, open_snapshot, publish, scratch_path, snapshot_tables
from loket.sources.tables import Edit, Tables
from loket.streaming.common import read_batches, run_history, run_stream, stream_table, write_batch

# An operator takes the tables and a batch of form requests and returns the
# per-request outcomes and the tables it changed, whole or as edits.
Operator = Callable[[Tables, DataFrame], tuple[DataFrame, dict[str, DataFrame | Edit]]]


def stream_apply(spark: SparkSession, path: str, operator: Operator, actions: tuple[str, ...],
                 run_dir: str | None = None, source_root: str | None = None,
                 files_per_batch: int | None = None, history: str | None = None, log: str = "form_posts",
                 outcome_schema: str = "request_id string, seq bigint, reason string") -> DataFrame:
    """Run ``operator`` over the requests of ``actions`` in ``log`` as a stream; return all outcomes so far.

    ``outcome_schema`` is what the operator returns for each request. ``path`` holds the exports; every micro-batch publishes a new snapshot to
    ``history``, by default to one that belongs to the run.
    """
    run = run_dir or scratch_path(spark, "apply-stream")
    history = history or run_history(run)
    src = (
        stream_table(spark, source_root or path, log, files_per_batch)
        .filter(F.col("action").isin(*actions))
        .dropDuplicates(["request_id"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        note = f"{run}#{batch_id}"
        if has_note(spark, history_base(spark, path, history), note):
            return  # this batch already committed its snapshot before a restart
        start = open_snapshot(spark, path, history)
        outcomes, changed = operator(snapshot_tables(spark, start), batch)
        write_batch(outcomes, f"{run}/outcomes", batch_id)
        publish(spark, start, changed, note=note)

    run_stream(src, handle, f"{run}/checkpoint")
    return read_batches(spark, f"{run}/outcomes", outcome_schema).drop("batch")
