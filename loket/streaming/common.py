"""Shared pieces of the streaming jobs: sources, per-batch outputs and state tables.

Every stream writes through ``foreachBatch``. A micro-batch writes its
outputs under ``.../batch=<id>`` with overwrite, so when Spark replays a batch
after a failure the replay replaces the partial output instead of adding to
it. State that must survive restarts and is not kept by Spark's own state
store is written too: running totals (promotion usage) as one table per
batch, of which the next batch reads only the last, and growing tables (seats
already sold) in spans of batches that are merged as they add up, so that
batch 1,000 reads ten folders at most.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loket.sources.schemas import ALL_SCHEMAS


def stream_table(spark: SparkSession, root: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming scan of the files of one table under ``root``.

    Exports are named ``<table>.parquet`` or begin so, and each is a file or a
    folder of part files. All of them are watched.
    """
    reader = spark.readStream.schema(ALL_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{root.rstrip('/')}/{table}*.parquet")


def run_history(run_dir: str) -> str:
    """Name of the history that belongs to a stream's run; a restart in the same folder finds it again."""
    return "stream-" + hashlib.sha1(run_dir.rstrip("/").encode()).hexdigest()[:12]


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the output of one micro-batch."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of all written batches."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Nothing is written yet.
        return spark.createDataFrame([], f"{schema}, batch bigint")


def read_batch(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What one micro-batch wrote; nothing was written before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch={batch_id}")


def _spans(batches: int) -> list[tuple[int, int]]:
    """The first ``batches`` micro-batches as spans, one for each binary digit that is set: 6 is 0-4 and 4-6."""
    spans, start = [], 0
    for digit in reversed(range(batches.bit_length())):
        if batches >> digit & 1:
            spans.append((start, start + (1 << digit)))
            start = spans[-1][1]
    return spans


def state_folders(folder: str, before: int) -> list[str]:
    """Where the rows stand that the micro-batches before ``before`` added."""
    return [f"{folder}/{start}-to-{end}" for start, end in _spans(before)]


def read_state(spark: SparkSession, folder: str, schema: str, before: int) -> DataFrame:
    """All rows that the micro-batches before ``before`` added."""
    places = state_folders(folder, before)
    return spark.read.schema(schema).parquet(*places) if places else spark.createDataFrame([], schema)


def add_state(df: DataFrame, folder: str, schema: str, batch_id: int) -> None:
    """Add the rows of one micro-batch, together with the earlier spans that it completes to a larger one."""
    place = state_folders(folder, batch_id + 1)[-1]
    kept = state_folders(folder, batch_id + 1)[:-1]
    merged = [p for p in state_folders(folder, batch_id) if p not in kept]
    if merged:
        df = df.unionByName(df.sparkSession.read.schema(schema).parquet(*merged))
    df.write.mode("overwrite").parquet(place)


def run_stream(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
               available_now: bool = True) -> None:
    """Run ``handler`` on every micro-batch until the available input is processed.

    A handler uses its batch several times, so the batch is read and
    deduplicated once and kept until the handler is done.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
