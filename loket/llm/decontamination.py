"""Finding benchmark passages in documents by winnowed fingerprints.

From every run of nine consecutive five-word hashes the smallest is kept as a
fingerprint, in documents and benchmark items alike. Two texts that share 13
consecutive words share such a run and therefore a fingerprint, so no shared
passage of that length is missed although only a fifth of the hashes is
looked up. Around each common fingerprint the match is extended to the
13-word windows that contain it, and these are joined with the items'.

An item of fewer than 13 words is one window of its own length. Winnowing
promises nothing for those, so their lengths are looked up word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loket.llm.filters import bit_filter, known_keys
from loket.llm.texts import ALPHANUMERIC, Block, Words, blocks, signed, windows, words
from loket.operators.common import broadcast_if_small, settle

WINDOW = 13
GRAM = 5
# Benchmark windows (two longs each) up to this number are sent to every executor.
BROADCAST_WINDOWS = 1_000_000


def fingerprints(found: Words, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the five-word windows that winnowing keeps."""
    at, key = windows(found, gram)
    span = window - gram + 1
    n = len(key) - span + 1
    if n <= 0:
        return at[:0], key[:0]
    # The least of ``span`` neighbours, by doubling the reach.
    least, reach = key, 1
    while reach * 2 <= span:
        least = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[span - reach : span - reach + n])
    whole = np.flatnonzero(at[:n] + span - 1 == at[span - 1 :])
    whole = whole[found.text[at[whole]] == found.text[at[whole + span - 1]]]
    kept = np.zeros(len(key), bool)
    for j in range(span):
        kept[whole[key[whole + j] == least[whole]] + j] = True
    return at[kept], key[kept]


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id``, ``size``, ``key``, ``kind`` of every item's windows and fingerprints (``kind`` w or f)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found, ids = words(block, ALPHANUMERIC), batch.column(0)[block.rows.start : block.rows.stop]
                count = np.diff(found.first)
                rows = [(WINDOW, "w", *windows(found, WINDOW)), (GRAM, "f", *fingerprints(found))]
                for n in range(1, WINDOW):
                    if (count == n).any():
                        at, key = windows(found, n)
                        own = count[found.text[at]] == n
                        rows.append((n, "w", at[own], key[own]))
                for size, kind, at, key in rows:
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(found.text[at])), pa.array(np.full(len(at), size, np.int32)), pa.array(signed(key)),
                         pa.array([kind] * len(at), pa.string())], names=["item_id", "size", "key", "kind"])

    kind = items.schema[item_id].dataType.simpleString()
    return items.select(item_id, text).mapInArrow(run, f"item_id {kind}, size int, key long, kind string").distinct()


def _candidates(found: Words, prints: np.ndarray, known: np.ndarray, short: list[int]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Windows that may be an item's: those around a known fingerprint, and all of the short lengths."""
    out = []
    at, key = fingerprints(found)
    at = at[known_keys(prints, key)]
    if len(at):
        starts = np.unique((at[:, None] - np.arange(WINDOW - GRAM + 1)).ravel())
        begins, key = windows(found, WINDOW)
        pick = np.searchsorted(begins, starts)
        pick = pick[(pick < len(begins))]
        pick = pick[np.isin(begins[pick], starts)]
        out.append((WINDOW, begins[pick], key[pick]))
    out += [(n, *windows(found, n)) for n in short]
    return [(n, at[own], key[own]) for n, at, key in out if len(own := np.flatnonzero(known_keys(known, key)))]


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                   item_text: str = "text") -> DataFrame:
    """One row per document id: ``n_words``, ``n_hit``, ``item_ids`` (sorted) and ``hit_spans``.

    A word is hit when it lies in a window that also occurs in an item;
    ``hit_spans`` lists the hit stretches as first word and length. Words are
    runs of letters and digits, with A-Z lower-cased. A null text has no words.
    Rows that repeat a document id are one document, measured by its longest
    row. Documents without an id are left out.
    """
    known = settle(item_windows(items, item_id, item_text))
    own = known.filter("kind = 'w'")
    spark = docs.sparkSession
    short = [r["size"] for r in own.filter(F.col("size") < WINDOW).select("size").distinct().collect()]
    filters = spark.sparkContext.broadcast((bit_filter(known.filter("kind = 'f'")), bit_filter(own)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, windows_known = filters.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = words(block, ALPHANUMERIC)
                hits = _candidates(found, prints, windows_known, short)
                at = np.concatenate([a for _, a, _ in hits]) if hits else np.zeros(0, np.int64)
                key = np.concatenate([k for _, _, k in hits]) if hits else np.zeros(0, np.uint64)
                size = np.concatenate([np.full(len(a), n) for n, a, _ in hits]) if hits else at
                order = np.lexsort((size, at))
                at, key, size = at[order], key[order], size[order]
                ends = pa.array(np.searchsorted(at, found.first), pa.int32())
                start = at - found.first[found.text[at]]
                lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                    [pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(signed(key))], ["start", "size", "key"]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.rows.start : block.rows.stop], pa.array(np.diff(found.first), pa.int64()), lists],
                                                 names=["doc_id", "n_words", "found"])

    kind = docs.schema[doc_id].dataType.simpleString()
    scanned = settle(docs.filter(F.col(doc_id).isNotNull()).select(doc_id, text)
                     .mapInArrow(run, f"doc_id {kind}, n_words long, found array<struct<start:long,size:long,key:long>>"))
    places = scanned.filter("size(found) > 0").select("doc_id", "n_words", F.explode("found").alias("w")).select("doc_id", "n_words", "w.*")
    keys = broadcast_if_small(own.select("key", "size").distinct(), BROADCAST_WINDOWS)
    places = settle(places.join(keys, ["key", "size"], "left_semi"))

    # A stretch begins where a window starts beyond everything before it.
    spans = places.select("doc_id", "start", (F.col("start") + F.col("size")).alias("end")).distinct()
    spans = spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("w"))
    merged = F.expr("""
        aggregate(w, cast(array() AS array<struct<start:bigint,end:bigint>>), (done, x) ->
            CASE WHEN size(done) > 0 AND element_at(done, -1).end >= x.start
                 THEN concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start AS start, greatest(element_at(done, -1).end, x.end) AS end)))
                 ELSE concat(done, array(struct(x.start AS start, x.end AS end))) END)""")
    spans = spans.select("doc_id", F.transform(merged, lambda x: F.struct(x["start"].alias("start"), (x["end"] - x["start"]).alias("length"))).alias("hit_spans"))
    whose = broadcast_if_small(own.select("key", "size", "item_id").distinct(), BROADCAST_WINDOWS)
    items_of = (places.select("doc_id", "key", "size").distinct().join(whose, ["key", "size"]).select("doc_id", "item_id").distinct()
                .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.col("item_id").cast("string"))).alias("item_ids")))
    counted = scanned.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    found = counted.join(spans, "doc_id", "left").join(items_of, "doc_id", "left")
    n_hit = F.coalesce(F.aggregate("hit_spans", F.lit(0).cast("long"), lambda t, x: t + x["length"]), F.lit(0).cast("long"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                        F.coalesce("hit_spans", F.array().cast("array<struct<start:bigint,length:bigint>>")).alias("hit_spans"))


def contaminated():
    """At least one word in twenty is a benchmark's."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def clean_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with their own columns; those without an id stay."""
    bad = benchmark_hits(docs, items, doc_id, text).filter(contaminated()).select(F.col("doc_id").alias("_bad"))
    return docs.join(broadcast_if_small(settle(bad)), docs[doc_id] == F.col("_bad"), "left_anti")
