"""Join and lookup helpers shared by the operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from loket.sources.snapshots import scratch_path

# Largest row count a side may have to be broadcast explicitly. Above it the
# planner (with adaptive execution) picks the join strategy at run time.
BROADCAST_ROW_LIMIT = 2_000_000

REVENUE = DecimalType(22, 2)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows, so a large table is never
    broadcast by accident and never fully counted.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared checkpoint folder and read it back.

    Write operators derive several tables from the same judged requests; without
    this each derived table would recompute every join and rank, and a lost
    executor would recompute from the scans. Writing a Parquet table computes the
    rows once (an eager RDD checkpoint computes them twice unless cached) and the
    read-back is columnar, so later steps prune what they do not use.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "settled")
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread_null_key(key: Column, row_id: Column) -> Column:
    """A join key in which NULLs are replaced by distinct values that match nothing.

    Outer joins shuffle every NULL key to the same partition; most tickets have
    no seat and most orders no promotion, so the NULLs would otherwise form
    one giant task. A control character prefix keeps the values apart from ids.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), row_id))


def revenue_sum(cond: Column, amount: Column) -> Column:
    """Sum of ``amount`` where ``cond`` holds, 0 when nothing qualifies."""
    return F.coalesce(F.sum(F.when(cond, amount)), F.lit(0)).cast(REVENUE)


@dataclass(frozen=True)
class Viewer:
    """The signed-in account a page is computed for."""

    id: str | None
    role: str | None

    @property
    def is_guest(self) -> bool:
        return self.id is None or self.role not in ("customer", "organizer", "admin")


def lookup_viewer(accounts: DataFrame, username: str | None) -> Viewer:
    """Resolve a username (unique, exact) to its id and role; unknown means guest.

    Only the one matching row reaches the driver, which lets the scope filters
    become literal predicates that Parquet can push down.
    """
    if not username:
        return Viewer(None, None)
    rows = accounts.filter(F.col("username") == username).select("id", "role").limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"username {username!r} is held by more than one account")
    return Viewer(rows[0]["id"], rows[0]["role"]) if rows else Viewer(None, None)


def key_lookup(scoped: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``scoped`` fetched by primary key, with a ``found`` flag.

    ``keys`` has one column ``key`` (already canonical ids). A key outside the
    caller's scope looks exactly like a missing one.
    """
    k = keys.select(F.col("key")).distinct()
    j = k.join(scoped, k["key"] == scoped["id"], "left")
    return j.withColumn("found", F.col("id").isNotNull())
