"""Publishing a set of tables as one atomic, current snapshot.

Parquet cannot be updated in place, so every write job writes the tables it
changed into a fresh folder, and then a small manifest with the location of
every table. Snapshots are numbered, each one more than the snapshot it builds
on. Renaming the manifest to ``<base>/_manifest/version=<number>`` is the commit: it is
one step, and of several jobs that want the same number only the first gets
it. A job stopped midway leaves the previous snapshot current. Unchanged tables are
referenced by location instead of being copied, and of an edited table only the
files that hold changed rows are written again: the manifest names the files
that readers pass over since.

All locations live under the shared folder named by ``spark.checkpoint.dir``
(the same folder that ``DataFrame.checkpoint`` uses), never a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loket.sources.schemas import ALL_SCHEMAS
from loket.sources.tables import Edit, Tables, table_path

MANIFEST = "_manifest"
# Declared, as a history whose first manifest isn't committed yet has no files to infer it from.
MANIFEST_ROWS = "table_name string, position int, location string, note string, replaced boolean"
# The most parts and replaced files that a snapshot lists for one table. An edit that would
# pass it writes the whole table as one new part, so manifests and filters stay small.
MAX_LISTED = 5_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    That is the configured ``spark.checkpoint.dir`` itself (not the per-context
    subfolder Spark checkpoints into), so snapshots published by one session
    are current for the next; then the context's checkpoint folder. A session on
    one machine that names neither uses a folder inside its table warehouse; on
    a cluster that might be one machine's own disk, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_loket_work"
    return root.rstrip("/")


def history_base(spark: SparkSession, source_root: str, history: str) -> str:
    """Folder of one named history of the data set exported at ``source_root``."""
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/loket/snapshots/{tag}/{history}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run's written intermediates."""
    return f"{shared_root(spark)}/loket/runs/{purpose}-{new_id()}"


def new_id() -> str:
    """A unique name for one run's files: milliseconds since the epoch plus a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _manifest(spark: SparkSession, base: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{MANIFEST_ROWS}, version int").parquet(f"{base}/{MANIFEST}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no snapshot is published yet


def _commit(spark: SparkSession, manifest: DataFrame, base: str, version: int) -> bool:
    """Make ``manifest`` that of ``version``; False if this version has one already.

    A folder moved to the name of an existing folder ends up inside it, under
    its own name, which readers pass over. So the first manifest stays as it was.
    """
    token = new_id()
    attempt, target = f"{base}/{MANIFEST}/_attempt-{token}", f"{base}/{MANIFEST}/version={version}"
    manifest.withColumn("token", F.lit(token)).coalesce(1).write.parquet(attempt)
    path = spark._jvm.org.apache.hadoop.fs.Path
    path(attempt).getFileSystem(spark._jsc.hadoopConfiguration()).rename(path(attempt), path(target))
    return spark.read.parquet(target).first()["token"] == token


def has_note(spark: SparkSession, base: str, note: str) -> bool:
    """Whether any snapshot of the history, not only the newest, was published with this note."""
    manifest = _manifest(spark, base)
    return manifest is not None and not manifest.filter(F.col("note") == note).isEmpty()


@dataclass(frozen=True)
class Snapshot:
    """The tables of one point in a history; ``version`` is 0 while they are still the exports.

    A table may span several locations: rows appended by later jobs are
    written beside the earlier parts instead of rewriting them. ``replaced``
    names the files in them whose rows, changed or not, stand in a later part.
    """

    base: str
    version: int
    locations: dict[str, list[str]]
    replaced: dict[str, list[str]] = field(default_factory=dict)


def open_snapshot(spark: SparkSession, source_root: str, history: str | None = None) -> Snapshot:
    """The newest snapshot of a history, or the exports where it has none yet.

    Jobs that name the same history build on each other. Without a name a job
    gets a history of its own, which begins with the exports.
    """
    base = history_base(spark, source_root, history or f"run-{new_id()}")
    locations = {name: [table_path(source_root, name)] for name in ALL_SCHEMAS}
    manifest = _manifest(spark, base)
    newest = None if manifest is None else manifest.agg(F.max("version")).first()[0]
    if newest is None:
        return Snapshot(base, 0, locations)
    current: dict[str, list[str]] = {}
    replaced: dict[str, list[str]] = {}
    for row in manifest.filter(F.col("version") == newest).orderBy("position").collect():
        (replaced if row["replaced"] else current).setdefault(row["table_name"], []).append(row["location"])
    return Snapshot(base, newest, locations | current, replaced)


class SnapshotConflict(RuntimeError):
    """Another job published to the history after this one had read it."""


def _touched_files(edit: Edit, limit: int) -> list[str] | None:
    """Files that hold rows of an edit, or None if there are more than ``limit``.

    Of the table, only what names the rows is read.
    """
    keys = edit.keys.toDF("_key")
    rows = edit.before.select(edit.key.alias("_held"), F.col("_metadata.file_path").alias("_file"))
    found = rows.join(keys, F.col("_held") == F.col("_key"), "left_semi").select("_file").distinct()
    files = [row["_file"] for row in found.limit(max(limit, 0) + 1).collect()]
    return sorted(files) if len(files) <= limit else None


def publish(
    spark: SparkSession,
    start: Snapshot,
    changed: dict[str, DataFrame | Edit],
    appended: dict[str, DataFrame] | None = None,
    written: dict[str, list[str]] | None = None,
    partition_by: dict[str, list[str]] | None = None,
    note: str | None = None,
) -> Snapshot:
    """Write ``changed`` tables into the snapshot after ``start`` and make it current.

    All other tables stay where ``start`` has them. Of a table given as an
    :class:`Edit` of the one in ``start``, only the files with rows to change are written
    again, as one more part. ``appended`` holds only the
    new rows of tables that grow: they are written as one more part beside the
    table's kept locations, so a job that adds a few orders does not rewrite
    all of them. ``written`` names all parts of tables that the caller has
    written already. ``note`` is kept in the manifest (streams record the micro-batch
    that published the snapshot). If the history has moved on since ``start``
    was read, nothing becomes current and :class:`SnapshotConflict` is raised:
    the job has to run again on the newer tables.
    """
    base, version, folder = start.base, start.version + 1, new_id()
    partition_by = partition_by or {}
    appended = appended or {}
    locations = {name: list(places) for name, places in (start.locations | (written or {})).items()}
    replaced = dict(start.replaced)

    def write(name: str, df: DataFrame) -> str:
        loc = f"{base}/{folder}/{name}"
        writer = df.write.mode("errorifexists")
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(loc)
        return loc

    def change(name: str, table: DataFrame | Edit) -> tuple[list[str], list[str]]:
        """The table's locations and replaced files after the change."""
        if not isinstance(table, Edit):
            return [write(name, table)], []
        parts, gone = start.locations[name], start.replaced.get(name, [])
        files = _touched_files(table, MAX_LISTED - len(parts) - len(gone))
        if files is None:
            return [write(name, table.after)], []
        new = [] if table.added is None else [write(f"{name}_added", table.added)]
        if files:
            held = table.before.filter(F.col("_metadata.file_path").isin(files))
            new.append(write(name, table.change(held)))
        return [*parts, *new], [*gone, *files]

    # The tables are independent, so their write jobs run side by side and
    # the cluster is not left idle between one table's last tasks and the next.
    with ThreadPoolExecutor(max_workers=max(1, min(len(changed) + len(appended), 8))) as pool:
        changes = {name: pool.submit(change, name, table) for name, table in changed.items()}
        additions = {name: pool.submit(write, f"{name}_added", df) for name, df in appended.items()}
        for name, done in changes.items():
            locations[name], replaced[name] = done.result()
        for name, done in additions.items():
            locations[name] = [*locations.get(name, []), done.result()]
    replaced = {name: files for name, files in replaced.items() if files}
    rows = [(name, i, place, note, listed is replaced)
            for listed in (locations, replaced) for name, places in sorted(listed.items()) for i, place in enumerate(places)]
    manifest = spark.createDataFrame(rows, MANIFEST_ROWS)
    if not _commit(spark, manifest, base, version):
        raise SnapshotConflict(f"version {version} was published in {base} after this job had read version {start.version}")
    return Snapshot(base, version, locations, replaced)


def read_locations(spark: SparkSession, locations: list[str], table: str | None = None, replaced: list[str] | None = None) -> DataFrame:
    """Read one published table from all its parts but their ``replaced`` files, with its declared schema when it has one."""
    reader = spark.read.schema(ALL_SCHEMAS[table]) if table in ALL_SCHEMAS else spark.read
    rows = reader.parquet(*locations)
    if replaced:
        # Spark applies this to the list of files, so replaced ones are never opened.
        rows = rows.filter(~F.col("_metadata.file_path").isin(replaced))
    return rows.select(*ALL_SCHEMAS[table].fieldNames()) if table in ALL_SCHEMAS else rows


def snapshot_tables(spark: SparkSession, snapshot: Snapshot) -> Tables:
    """Typed scans of the ten entity tables as one snapshot has them."""
    return Tables(**{name: read_locations(spark, snapshot.locations[name], name, snapshot.replaced.get(name)) for name in Tables.names()})
