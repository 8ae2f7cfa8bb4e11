"""A weighted budget per key where rejected requests consume nothing.

A show's ticket categories may not sum above its venue capacity. A request is
accepted when its quota still fits in the room left by the requests accepted
before it; a rejected request leaves the room unchanged, so a later, smaller
request can still fit. This is a serial fold per show: a running sum would
be wrong (capacity 100 with quotas 60, 50, 30 accepts 60 and 30).

Most shows receive few requests, and their fold runs as one small pandas
group holding only ``(request_id, seq, quota, room)``. A show with more than
``group_rows`` requests is decided by running sums instead. While its room is
at least 2^k, and below twice that, every quota below 2^k fits. This lasts
until small quotas or the first larger one that fits bring the room below 2^k.
Every pass finds that point for all such shows at once, so 31 passes decide
any number of requests.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from loket.operators.common import broadcast_if_small, settle
from loket.operators.ordering import total_within, with_blocks

# Requests of one show folded in one task at most.
GROUP_ROWS = 50_000

FOLD_SCHEMA = StructType([
    StructField("request_id", StringType()),
    StructField("fits", BooleanType()),
])


def fold_room(pdf: pd.DataFrame) -> pd.DataFrame:
    """Serial check for one key: accept while the quota fits in the room left."""
    pdf = pdf.sort_values("seq")
    room = int(pdf["room"].iloc[0])
    fits = []
    for q in pdf["quota"].astype("int64"):
        fits.append(q <= room)
        if fits[-1]:
            room -= q
    return pd.DataFrame({"request_id": pdf["request_id"].values, "fits": fits})


def fit_by_phases(requests: DataFrame) -> DataFrame:
    """``(request_id, fits)`` of keys with any number of requests; quotas are positive.

    A phase of a key is known by ``low`` (its power of two), the request after
    which it begins and the one that ends it. The phases of a key are few, so
    they travel in one row, and the requests meet them once, at the end.
    """
    requests = settle(with_blocks(requests))
    power = F.when(F.col("room") > 0, F.pow(F.lit(2), F.length(F.bin("room")) - 1).cast("bigint"))
    none = F.array().cast("array<struct<low:bigint,after:bigint,last:bigint>>")
    state = settle(requests.groupBy("key").agg(F.first("room").alias("room"), (F.min("seq") - 1).alias("after")).withColumn("phases", none))
    while not state.filter("room > 0").isEmpty():
        now = state.filter("room > 0").select("key", "room", "after", power.alias("low"))
        small = F.col("quota") < F.col("low")
        rows = requests.drop("room").join(broadcast_if_small(now), "key").filter((F.col("seq") > F.col("after")) & (F.col("quota") < 2 * F.col("low")))
        rows = total_within(rows, "key", F.when(small, F.col("quota")).otherwise(0), "seq", "spent")
        left = F.col("room") - F.col("spent") - F.when(small, 0).otherwise(F.col("quota"))
        ends = rows.withColumn("left", left).filter(F.when(small, F.col("left") < F.col("low")).otherwise(F.col("left") >= 0))
        ends = ends.groupBy("key").agg(F.min(F.struct("seq", "left")).alias("end"))
        phase = F.when(F.col("room") > 0, F.array(F.struct(power.alias("low"), "after", F.col("end.seq").alias("last")))).otherwise(none)
        # A key without such a point has no more requests to decide.
        state = settle(state.join(ends, "key", "left").select(
            "key", F.when(F.col("room") > 0, F.coalesce("end.left", F.lit(0))).otherwise(0).cast("bigint").alias("room"),
            F.coalesce("end.seq", "after").alias("after"), F.concat("phases", phase).alias("phases")))
    within = F.exists("phases", lambda p: (F.col("seq") == p["last"]) | (
        (F.col("quota") < p["low"]) & (F.col("seq") > p["after"]) & (p["last"].isNull() | (F.col("seq") < p["last"]))))
    known = requests.join(broadcast_if_small(state.select("key", "phases")), "key")
    return known.select("request_id", F.coalesce(within, F.lit(False)).alias("fits"))


def capacity_fold(requests: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(request_id, fits)`` for requests ``(request_id, seq, key, quota, room)``.

    ``room`` is the key's starting room (the same on every row of the key).
    """
    requests = settle(requests)
    # A key whose requests all fit together needs no fold: every one is accepted.
    sizes = settle(requests.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("quota") <= F.first("room")).alias("roomy")))
    easy = requests.join(sizes.filter("roomy"), "key", "left_semi").select("request_id", F.lit(True).alias("fits"))
    tight = sizes.filter(~F.col("roomy"))
    few = requests.join(tight.filter(F.col("n") <= group_rows), "key", "left_semi")
    out = easy.unionByName(few.groupBy("key").applyInPandas(fold_room, FOLD_SCHEMA))
    many = tight.filter(F.col("n") > group_rows)
    if many.isEmpty():
        return out
    return out.unionByName(fit_by_phases(requests.join(many, "key", "left_semi")))
