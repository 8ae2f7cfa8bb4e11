"""What each of several document filters removes, under every order in which they can run.

A document fails some of the filters; which ones is its mask. For each mask a
big integer says what happens to such a document at every step of every order:
with five filters, 120 orders of five steps make 600 fields of 64 bits, each 0
or 1. The integers of all documents of a part, multiplied by how often their
mask occurs and added up, hold all counts of that part at once. No field can
run over into the next, since no part has 2**64 documents.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_BITS = 64
BLANKS = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails each filter: too short, repetitive, shouting, or with symbols of markup and code."""
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals.cast("long") > 10 * F.length(text), "D": text.rlike("[#$%&*|]")}


def count_masks(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """How many documents of each part fail which filters, good and toxic ones apart.

    The filters are those of ``text_filters`` and, last, E: the text is that of
    a document with a smaller id. Among rows of equal texts exactly one passes
    E: one with the smallest id, or without id if none has one. A null text is
    empty, a null part ``''``. Rows of ``labels`` (``doc_id``, ``quality``,
    ``toxic``) without a document don't count, and a document without a label
    is neither good nor toxic.

    Equal texts are counted before they meet, so a text that a third of all
    documents have reaches its task as a few rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    mask = sum((fails.cast("int") * (1 << i) for i, fails in enumerate(text_filters(text).values())), F.lit(0))
    judged = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                         F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    groups = ["part", "mask", "good", "toxic"]
    known = judged.join(marks, "doc_id", "left").select(
        "doc_id", "part", "mask", "content", *(F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")))
    equal = known.groupBy("content", *groups).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least"))
    first = F.expr("row_number() over (partition by content order by least nulls last, part, good, toxic)") == 1
    later = 1 << len(text_filters(text))
    split = equal.select(*groups, "n", first.cast("long").alias("first")).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct("mask", F.col("first").alias("n")),
            F.struct((F.col("mask") + later).alias("mask"), (F.col("n") - F.col("first")).alias("n")))).alias("m"))
    return split.filter("m.n > 0").groupBy("part", "good", "toxic", "m.mask").agg(F.sum("m.n").alias("n"))


def _outcomes(names: str) -> dict[str, list[int]]:
    """For each outcome, every mask's big integer: one field per step of each order, the first step lowest."""
    out = {c: [0] * (1 << len(names)) for c in ("kept", "removed", "redundant", "unique_fails")}
    for mask in range(1 << len(names)):
        fields = {c: bytearray() for c in out}
        for order in permutations(range(len(names))):
            gone = False
            for i in order:
                fails = bool(mask >> i & 1)
                now = {"removed": fails and not gone, "redundant": fails and gone, "unique_fails": mask == 1 << i}
                gone |= fails
                now["kept"] = not gone
                for c, holds in now.items():
                    fields[c] += int(holds).to_bytes(FIELD_BITS // 8, "little")
        for c in out:
            out[c][mask] = int.from_bytes(fields[c], "little")
    return out


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter does at each step of every order, for each part of the documents.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and counts of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but gone already), ``unique_fails`` (failing no other
    filter), ``good_lost`` and ``toxic_lost`` (removed here, by label) and
    ``shapley`` (what this filter removes, added up over all orders). Every
    part has a row for each step of each order; an empty table gives none.
    """
    names = "".join(text_filters(F.lit(""))) + "E"
    orders = ["".join(o) for o in permutations(names)]
    steps = len(orders) * len(names)
    letters = np.array(list("".join(orders)))

    def unpack(total: int) -> np.ndarray:
        return np.frombuffer(total.to_bytes(steps * FIELD_BITS // 8, "little"), "<i8")

    def add_up(masks: pd.DataFrame) -> pd.DataFrame:
        outcomes = _outcomes(names)

        def total(outcome: str, rows: pd.DataFrame) -> np.ndarray:
            return unpack(sum(outcomes[outcome][m] * n for m, n in zip(rows["mask"].tolist(), rows["n"].tolist())))

        table = pd.DataFrame({"part": masks["part"].iloc[0], "filter_order": np.repeat(orders, len(names)),
                              "step": np.tile(np.arange(1, len(names) + 1), len(orders))})
        for c in outcomes:
            table[c] = total(c, masks)
        table["good_lost"], table["toxic_lost"] = total("removed", masks[masks["good"]]), total("removed", masks[masks["toxic"]])
        table["shapley"] = table["removed"].groupby(letters).transform("sum")
        return table

    return count_masks(docs, labels, part).groupBy("part").applyInPandas(
        add_up, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
