"""Serial order within a key without gathering the key in one task.

Batch writes must equal applying requests one at a time in ``seq`` order.
Where that reduces to "the k-th request of a key" or "the last value set for
a key so far", a window partitioned by the key would put a hot key (one show
can draw a third of all requests) into a single task. Instead the ``seq``
axis is cut into global ranges (blocks) at approximate quantiles; windows run
per (key, block), and a small per-(key, block) summary carries counts or last
values from earlier blocks. Every window therefore holds at most one block of
one key, and the carried summary has at most one row per block per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"


def block_count(df: DataFrame) -> int:
    """Blocks per batch: a few per shuffle partition, so a hot key spreads over all tasks."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(4, 4 * parts)


def with_blocks(df: DataFrame, order: str = "seq", blocks: int | None = None) -> DataFrame:
    """Adds ``_blk``: the index of the global ``order`` range the row falls in.

    The range between the smallest and the largest value is cut evenly, so a
    row's block is one division, and a lower block always holds earlier rows.
    """
    n = blocks or block_count(df)
    low, high = df.agg(F.min(F.col(order).cast("double")), F.max(F.col(order).cast("double"))).first()
    if low is None or low == high or n == 1:
        return df.withColumn(BLOCK, F.lit(0))
    share = (F.col(order).cast("double") - low) / (high - low)
    return df.withColumn(BLOCK, F.least(F.floor(share * n), F.lit(n - 1)).cast("int"))


def total_within(blocked: DataFrame, key: str, value: Column, order: str | list[str], out: str) -> DataFrame:
    """Sum of ``value`` over the rows of the same ``key`` up to and with each row, by ``order``.

    ``blocked`` comes from :func:`with_blocks` and keeps its blocks.
    """
    b = blocked.withColumn("_v", value)
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    sums = b.groupBy(key, BLOCK).agg(F.sum("_v").alias("_s"))
    offsets = sums.withColumn("_off", F.coalesce(F.sum("_s").over(before), F.lit(0))).drop("_s")
    inner = Window.partitionBy(key, BLOCK).orderBy(*([order] if isinstance(order, str) else order)).rowsBetween(Window.unboundedPreceding, 0)
    return b.join(offsets, [key, BLOCK]).withColumn(out, F.sum("_v").over(inner) + F.col("_off")).drop("_v", "_off")


def rank_within(df: DataFrame, key: str, order: str | list[str] = "seq", out: str = "rank") -> DataFrame:
    """1-based position of each row among rows of the same ``key`` by ``order``.

    ``key`` must be non-null and ``order`` (one numeric column, or several
    whose first is numeric and decides the blocks) unique within a key.
    """
    blocked = with_blocks(df, order if isinstance(order, str) else order[0])
    return total_within(blocked, key, F.lit(1), order, out).drop(BLOCK)


def carry_last(df: DataFrame, key: str, value: Column, order: str = "seq", out: str = "last_value") -> DataFrame:
    """The last non-null ``value`` at or before each row within ``key``, by ``order``."""
    b = with_blocks(df.withColumn("_v", value), order)
    tagged = F.when(F.col("_v").isNotNull(), F.struct(F.col(order).alias("o"), F.col("_v").alias("v")))
    per_block = b.groupBy(key, BLOCK).agg(F.max(tagged).alias("_bl"))
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_in", F.last("_bl", ignorenulls=True).over(before)).drop("_bl")
    inner = Window.partitionBy(key, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        b.join(carry, [key, BLOCK], "inner")
        .withColumn(out, F.coalesce(F.last("_v", ignorenulls=True).over(inner), F.col("_in.v")))
        .drop("_v", "_in", BLOCK)
    )


def first_per_key(df: DataFrame, key: str | list[str], order: str = "seq", out: str = "is_first") -> DataFrame:
    """Flags the earliest row of every key. ``min`` aggregates partially, so hot keys are cheap."""
    keys = [key] if isinstance(key, str) else list(key)
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first"))
    return df.join(firsts, keys, "left").withColumn(out, F.col(order) == F.col("_first")).drop("_first")
