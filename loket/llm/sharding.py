"""Sharding records over fixed virtual slots.

Records are hashed into a fixed number of slots, far more than there are
shards. Sizes are added up per slot, and a stored, versioned map says which
shard holds a slot. Rebalancing edits the map and moves whole slots; a
record never changes its slot. Everything is done with DataFrame functions,
and only the slots, whose number is fixed, ever meet in one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loket.operators.common import settle

SLOTS = 8192
# A rebalancing leaves shards within this share of their mean size.
TOLERANCE = 0.02


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, decided by its key alone."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """``slots_rows`` and ``slot_bytes`` of every slot in use; records: ``virtual_slot``, ``size``."""
    return records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("slot_rows"), F.sum("size").alias("slot_bytes"))


def _ordered(sizes: DataFrame, *columns: str) -> DataFrame:
    """All slots in one row, the largest first."""
    return sizes.agg(F.sort_array(F.collect_list(F.struct("slot_bytes", "virtual_slot", *columns)), asc=False).alias("slots"))


def new_slot_map(sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of a map: every slot in turn, the largest first, goes to the smallest shard so far.

    Columns: ``version``, ``virtual_slot``, ``shard``.
    """
    none = F.array_repeat(F.lit(0).cast("long"), shards)
    start = F.struct(none.alias("load"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))

    def place(done: Column, slot: Column) -> Column:
        to = F.array_position(done["load"], F.array_min(done["load"])).cast("int") - 1
        load = F.transform(done["load"], lambda x, i: F.when(i == to, x + slot["slot_bytes"]).otherwise(x))
        return F.struct(load.alias("load"), F.concat(done["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), to.alias("shard")))).alias("placed"))

    placed = _ordered(sizes).select(F.explode(F.aggregate("slots", start, place)["placed"]).alias("p"))
    return placed.select(F.lit(1).alias("version"), "p.virtual_slot", "p.shard")


def rebalanced(slot_map: DataFrame, sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """The next version of a map for new sizes or another number of shards.

    A slot moves only out of a shard that is larger than the mean by more than
    ``tolerance`` or no longer exists, and into the smallest shard. Slots that
    the map doesn't know are placed likewise.
    """
    known = sizes.join(slot_map.select("virtual_slot", "shard"), "virtual_slot", "full").select(
        "virtual_slot", F.coalesce("slot_bytes", F.lit(0).cast("long")).alias("slot_bytes"),
        F.when(F.col("shard") < shards, F.col("shard")).otherwise(-1).alias("shard"))
    one = _ordered(known, "shard")
    load = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        "slots", F.lit(0).cast("long"), lambda t, x: t + F.when(x["shard"] == s, x["slot_bytes"]).otherwise(0)))
    mean = F.aggregate("slots", F.lit(0).cast("long"), lambda t, x: t + x["slot_bytes"]) / shards
    one = settle(one.select("slots", load.alias("load"), (mean * (1 + tolerance)).alias("most")))
    start = F.struct(F.col("load").alias("load"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))

    def place(done: Column, slot: Column) -> Column:
        least = F.array_min(done["load"])
        own = F.when(slot["shard"] >= 0, F.get(done["load"], slot["shard"]))
        # Moving pays only if the receiving shard stays smaller than the giving one was.
        moves = own.isNull() | ((own > F.col("most")) & (least + slot["slot_bytes"] < own))
        to = F.when(moves, F.array_position(done["load"], least).cast("int") - 1).otherwise(slot["shard"])
        load = F.transform(done["load"], lambda x, i: x + F.when(moves & (i == to), slot["slot_bytes"]).otherwise(0)
                           - F.when(moves & (i == slot["shard"]), slot["slot_bytes"]).otherwise(0))
        return F.struct(load.alias("load"), F.concat(done["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), to.alias("shard")))).alias("placed"))

    placed = one.select(F.explode(F.aggregate("slots", start, place)["placed"]).alias("p"))
    version = slot_map.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).alias("v")).first()["v"]
    return placed.select(F.lit(version).alias("version"), "p.virtual_slot", "p.shard")


def save_slot_map(slot_map: DataFrame, folder: str) -> None:
    """Add a version of the map to those stored in ``folder``."""
    slot_map.coalesce(1).write.mode("append").parquet(folder)


def load_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame | None:
    """A stored version of the map, the newest one by default; None if the folder has none yet."""
    try:
        stored = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = version if version is not None else stored.agg(F.max("version").alias("v")).first()["v"]
    return stored.filter(F.col("version") == version)


def assign_shards(records: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slots: int = SLOTS,
                  map_folder: str | None = None) -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``place`` of every record.

    ``size`` is the text's UTF-8 length plus 16; a null text has no bytes. Shards
    get nearly equal sizes. ``place`` numbers the records of a shard from 0
    without gaps, by slot and key. Repeated rows and rows without a key are
    records like any other.

    ``map_folder`` holds the versions of the slot map. The newest is edited where
    shards have become too large, their number has changed or slots are new, and
    saved if that changed anything; other records keep their shard. Without a folder, or with an
    empty one, a new map is made.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # Records without a key would all meet in one slot, so their text decides.
    slot = virtual_slot(F.coalesce(F.col(key).cast("string"), F.concat(F.lit("null "), F.coalesce(F.col(text), F.lit("")))), slots)
    sized = settle(records.select(F.col(key).alias("_key"), (F.length(body).cast("long") + 16).alias("size"),
                                  F.crc32(body).alias("text_crc32"), slot.alias("virtual_slot")))
    sizes = settle(slot_sizes(sized))
    stored = None if map_folder is None else load_slot_map(records.sparkSession, map_folder)
    placed = settle(new_slot_map(sizes, shards) if stored is None else rebalanced(stored, sizes, shards))
    if map_folder is not None and (stored is None or not placed.select("virtual_slot", "shard").exceptAll(stored.select("virtual_slot", "shard")).isEmpty()):
        save_slot_map(placed, map_folder)
    # A few thousand rows at most from here to the join: one for each slot.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(F.broadcast(placed), "virtual_slot").withColumn("first", F.coalesce(F.sum("slot_rows").over(before), F.lit(0).cast("long")))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("_key", "text_crc32", "size"))
    return (sized.withColumn("within", within).join(F.broadcast(starts.select("virtual_slot", "shard", "first")), "virtual_slot")
            .select(F.col("_key").alias(key), "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("within") - 1).alias("place")))
