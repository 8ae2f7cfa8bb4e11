"""Which promotion serves each request for a code, when promotions may share codes.

Of the promotions with the code that are valid on the request's day and have a
use left, the first by code and id serves it. So which one does depends on all
earlier requests for the code. They are not counted one by one in a single task:
requests that follow each other on one day have the same choice, and such a run
of them is served at once. Runs are found in blocks (see
:mod:`loket.operators.ordering`), and only they, not the requests, meet their promotions.
"""

from __future__ import annotations

from bisect import insort
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loket.functions.text import fold_ascii
from loket.operators.common import settle
from loket.operators.ordering import BLOCK, with_blocks

LARGEST_TOTAL = Decimal("9999999999.99")
RUN = ["code_key", BLOCK, "_run"]
SERVED = pa.schema([("code_key", pa.string()), (BLOCK, pa.int32()), ("_run", pa.int64()), ("_after", pa.int64()), ("_upto", pa.int64()),
                    ("p_id", pa.string()), ("discount_type", pa.string()), ("discount_value", pa.decimal128(12, 2))])


def stored_offers(promotions: DataFrame) -> DataFrame:
    """The stored promotions as offers for :func:`redeem`."""
    return promotions.select(
        F.col("id").alias("p_id"), fold_ascii("promo_code").alias("code_key"), "promo_code", "discount_type", "discount_value",
        "start_date", "end_date", F.col("usage_limit").cast("long"), F.col("usage_count").cast("long").alias("uses"))


class Offers:
    """Promotions by code, first come by code and id, with their uses so far."""

    def __init__(self) -> None:
        self.uses: dict[str, int] = {}
        self.key_of: dict[str, str] = {}
        self.open: dict[str, list[dict]] = defaultdict(list)

    def put(self, offer: dict) -> None:
        """Add a promotion, or give it new terms; without a code it goes. Its uses stay."""
        row, key = offer["p_id"], offer["code_key"]
        if row in self.key_of:
            held = self.key_of.pop(row)
            self.open[held] = [o for o in self.open[held] if o["p_id"] != row]
        self.uses.setdefault(row, offer["uses"] or 0)
        if key is not None and None not in (offer["start_date"], offer["end_date"], offer["usage_limit"]):
            self.key_of[row] = key
            insort(self.open[key], offer, key=lambda o: (o["promo_code"], o["p_id"]))

    def serve(self, run: dict) -> Iterator[tuple]:
        """The promotions that serve a run, each with the places from ``_after`` (exclusive) to ``_upto``."""
        key, done = run["code_key"], 0
        for offer in self.open[key]:
            row, room = offer["p_id"], offer["usage_limit"] - self.uses[offer["p_id"]]
            if done == run["n"] or room <= 0 or not offer["start_date"] <= run["day"] <= offer["end_date"]:
                continue
            # An order that can't be stored uses nothing up.
            refused = run["large"] is not None and _too_large(run["large"], offer)
            count = run["n"] - done if refused else min(room, run["n"] - done)
            self.uses[row] += 0 if refused else count
            yield key, run[BLOCK], run["_run"], done, done + count, row, offer["discount_type"], offer["discount_value"]
            done += count
        if done:
            self.open[key] = [o for o in self.open[key] if self.uses[o["p_id"]] < o["usage_limit"]]


def _too_large(subtotal: Decimal, offer: dict) -> bool:
    value = offer["discount_value"]
    discount = subtotal * value / 100 if offer["discount_type"] == "percent" else value
    return (subtotal - discount).quantize(Decimal("0.01")) > LARGEST_TOTAL


def _serve_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, offers = None, Offers()
    for batch in batches:
        served = []
        for event in batch.to_pylist():
            if event["group"] != group:
                group, offers = event["group"], Offers()
            if event["p_id"] is not None:
                offers.put(event)
            else:
                served += offers.serve(event)
        yield pa.RecordBatch.from_pylist([dict(zip(SERVED.names, row)) for row in served], SERVED)


def redeem(requests: DataFrame, offers: DataFrame, order: list[str] | None = None, changed: Column | None = None) -> DataFrame:
    """The promotion (``p_id``) and discount of every request that one serves.

    ``requests`` has ``request_id``, ``code_key``, ``day``, ``subtotal`` and the
    columns of ``order`` (``seq``), of which the first is numeric. ``offers`` is like
    :func:`stored_offers`. It may also hold later terms of promotions, with the ``seq``
    from which they hold; then ``changed`` gives for each request the last change of
    its code before it, and both tables have a ``group`` that codes share if a promotion moved between them.
    """
    order = order or ["seq"]
    if "group" not in offers.columns:
        requests, offers = (df.withColumn("group", F.col("code_key")) for df in (requests, offers))
    large = F.when(F.col("subtotal") > F.lit(LARGEST_TOTAL), F.col("subtotal"))
    asked = requests.select("request_id", "group", "code_key", *order, "day", large.alias("large"), (F.lit(None).cast("long") if changed is None else changed).alias("changed"))
    same = F.struct("day", "large", "changed")
    in_block = Window.partitionBy("code_key", BLOCK).orderBy(*order)
    runs = with_blocks(asked, order[0]).withColumn("_new", F.when(F.lag(same).over(in_block).eqNullSafe(same), 0).otherwise(1))
    runs = runs.withColumn("_run", F.sum("_new").over(in_block))
    placed = settle(runs.withColumn("_place", F.row_number().over(Window.partitionBy(*RUN).orderBy(*order))))
    events = placed.groupBy("group", *RUN, "day", "large").agg(F.min(F.struct(*order)).alias("_first"), F.count(F.lit(1)).alias("n")).select("*", "_first.*").drop("_first")
    events = events.unionByName(offers, allowMissingColumns=True).repartition("group").sortWithinPartitions("group", *order)
    served = settle(events.mapInArrow(_serve_all, f"code_key string, {BLOCK} int, _run long, _after long, _upto long, p_id string, discount_type string, discount_value decimal(12,2)"))
    return placed.join(served, RUN).filter((F.col("_place") > F.col("_after")) & (F.col("_place") <= F.col("_upto"))).select(
        "request_id", "p_id", "discount_type", "discount_value")
