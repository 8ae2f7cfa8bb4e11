"""Removing passages that occur in several documents, by content-defined chunks.

A gear hash rolls over the bytes of a text. A chunk ends where the hash is
the smallest within ``RADIUS`` bytes on either side, so the cuts depend on
nearby bytes alone: an insertion moves no cut but those beside it, and a
passage is cut alike wherever it stands. Chunks are compared by digest. The
document with the smallest id keeps a shared chunk, the others lose it.

Where a run of lost chunks begins and ends, the passage goes on for part of a
chunk. There the text is compared with the keeper's, byte by byte, to find the
passage's true ends. The keeper may have an altered copy; where the text goes on
as in another earlier document, the one that agrees longest counts. Only passages of at least ``MIN_WORDS`` words go.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loket.llm.filters import bit_filter, known_keys
from loket.llm.texts import NOT_BLANK, Block, Hasher, blocks, mix, runs, signed
from loket.operators.common import settle

MIN_WORDS = 50
RADIUS = 24
# Bytes beside a chunk, or the whole next chunk if it is longer, in which a passage's end is looked for.
BESIDE = 128
_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_NONE = np.iinfo(np.uint16).max
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _least_within(x: np.ndarray, reach: int) -> np.ndarray:
    """For each place, the least of the ``reach`` values from it on."""
    padded = np.append(x, np.full(reach, _NONE, x.dtype))
    width = 1
    while width < reach:
        step = min(width, reach - width)
        padded[: len(padded) - step] = np.minimum(padded[: len(padded) - step], padded[step:])
        width += step
    return padded[: len(x)]


def cuts(block: Block) -> np.ndarray:
    """Where the chunks of a block begin; every text begins a chunk."""
    rolling, width = _GEAR[block.data], 1
    while width < 16:  # the hash of 16 bytes: each byte's value, doubled with every byte after it
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint16(width))
        width *= 2
    at, size = block.offsets[:-1], np.diff(block.offsets)
    for k in range(16):  # at the head of a text the hash starts anew
        here = at[size > k] + k
        rolling[here] = _GEAR[block.data[here]] + (rolling[here - 1] << np.uint16(1) if k else np.uint16(0))
    after = _least_within(np.append(rolling[1:], np.uint16(_NONE)), RADIUS)
    before = _least_within(np.append(rolling[::-1][1:], np.uint16(_NONE)), RADIUS)[::-1]
    found = np.flatnonzero((rolling < before) & (rolling <= after))
    of = np.searchsorted(block.offsets, found, "right") - 1
    # Near the ends of a text a neighbour's bytes would have a say, so there is no cut.
    found = found[(found - block.offsets[of] >= RADIUS) & (block.offsets[of + 1] - found > RADIUS)] + 1
    starts = np.union1d(found, block.offsets[:-1])
    return starts[starts < len(block.data)]


def _chunks(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and digest of every chunk."""
    start = cuts(block)
    end = np.append(start[1:], len(block.data))
    return start, end, np.searchsorted(block.offsets, start, "right") - 1, Hasher(block, lower=False).spans(start, end)


def _later_in_text(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which chunks repeat an earlier chunk of their own text."""
    later = np.ones(len(key), bool)
    later[np.unique(mix(key + text.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)), return_index=True)[1]] = False
    return later


def shared_chunks(docs: DataFrame) -> DataFrame:
    """``key`` and ``keeper`` of every chunk that two documents or more have; docs: ``_id``, ``_text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                _, _, text, key = _chunks(block)
                own = ~_later_in_text(text, key)
                yield pa.RecordBatch.from_arrays([pa.array(signed(key[own])), batch.column(0)[block.rows.start : block.rows.stop].take(pa.array(text[own]))],
                                                 names=["key", "doc"])

    found = docs.select("_id", "_text").mapInArrow(run, "key long, doc long")
    return found.groupBy("key").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last")).filter("keeper < last").drop("last")


def _chunk_rows(docs: DataFrame, keys: DataFrame, beside: bool) -> DataFrame:
    """The chunks whose key ``keys`` may have: ``doc``, ``version``, ``n`` (its number), ``key``, ``later``, and either the
    chunk's place in bytes or, with ``beside``, the text before and after it."""
    known = docs.sparkSession.sparkContext.broadcast(bit_filter(keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                start, end, text, key = _chunks(block)
                at = np.flatnonzero(known_keys(known.value, key))
                of, later = text[at], _later_in_text(text, key)[at]
                begin, stop = block.offsets[of], block.offsets[of + 1]
                if beside:
                    data = block.data.tobytes()
                    low = np.maximum(begin, np.minimum(start[np.maximum(at - 1, 0)], start[at] - BESIDE))
                    high = np.minimum(stop, np.maximum(end[np.minimum(at + 1, len(key) - 1)], end[at] + BESIDE))
                    last = [pa.array([data[x:y] for x, y in zip(a.tolist(), b.tolist())], pa.binary()) for a, b in ((low, start[at]), (end[at], high))]
                else:
                    last = [pa.array(start[at] - begin), pa.array(end[at] - begin)]
                ids = [batch.column(c)[block.rows.start : block.rows.stop].take(pa.array(of)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(at - np.searchsorted(text, of)), pa.array(signed(key[at])), pa.array(later), *last],
                                                 names=["doc", "version", "n", "key", "later", *names])

    names = ("before", "after") if beside else ("start", "end")
    kind = "binary" if beside else "long"
    return docs.select("_id", "_version", "_text").mapInArrow(
        run, f"doc long, version long, n long, key long, later boolean, {names[0]} {kind}, {names[1]} {kind}")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """For each document with lost chunks, their places; docs: ``_id``, ``_version``, ``_text``.

    ``lost`` lists ``start`` and ``end`` of the chunks in bytes, and ``left`` and
    ``right``, the bytes before and after that an earlier document has there as well.
    """
    shared = settle(shared_chunks(docs))
    one = Window.partitionBy("doc", "version").orderBy("n")
    found = _chunk_rows(docs, shared, beside=False).distinct().join(shared, "key").filter("doc <> keeper")
    lost = settle(found.select("doc", "version", "n", "key", "start", "end",
                               (F.coalesce(F.lag("n").over(one) != F.col("n") - 1, F.lit(True))
                                | F.coalesce(F.lead("n").over(one) != F.col("n") + 1, F.lit(True))).alias("edge")))

    # Text is fetched only for chunks with which a run begins or ends somewhere. The keeper is the first to have a chunk.
    texts = settle(_chunk_rows(docs, lost.filter("edge"), beside=True))
    kept = texts.filter(~F.col("later")).groupBy("key").agg(F.min_by(F.struct("before", "after"), F.struct("doc", "version")).alias("k"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, a, b, c, d = (batch.column(x).to_pylist() for x in ("key", "before", "kept_before", "after", "kept_after"))
            a, b = [x[::-1] for x in a], [x[::-1] for x in b]
            left, right = [_common_start(x, y) for x, y in zip(a, b)], [_common_start(x, y) for x, y in zip(c, d)]
            onward = [[h for side, text, n in ((0, x, m), (1, y, o)) if n < len(text)
                       for h in [next((h for end, h in _beginnings(text, k, side) if end > n), None)] if h is not None]
                      for k, x, m, y, o in zip(key, a, left, c, right)]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("doc", "version", "n", "key")), pa.array(left, pa.int64()),
                                              pa.array(right, pa.int64()), pa.array(onward, pa.list_(pa.int64()))],
                                             names=["doc", "version", "n", "key", "left", "right", "onward"])

    ends = texts.join(kept, "key").select(
        "doc", "version", "n", "key", "before", F.col("k.before").alias("kept_before"), "after", F.col("k.after").alias("kept_after"))
    ends = settle(ends.mapInArrow(extend, "doc long, version long, n long, key long, left long, right long, onward array<long>").distinct())
    longer = _longer_ends(texts, ends)
    none = F.lit(0).cast("long")
    whole = lost.join(ends.drop("key", "onward"), ["doc", "version", "n"], "left").join(longer, ["doc", "version", "n"], "left").select(
        "doc", "version", F.struct("start", "end", F.greatest("left", "longer_left", none).alias("left"),
                                   F.greatest("right", "longer_right", none).alias("right")).alias("chunk"))
    return whole.groupBy("doc", "version").agg(F.array_sort(F.collect_list("chunk")).alias("lost"))


def _longer_ends(texts: DataFrame, ends: DataFrame) -> DataFrame:
    """``longer_left`` and ``longer_right`` of the chunks beside which an earlier document agrees for longer than the keeper.

    Documents that leave the keeper's text with the same word are found by the
    hash up to that word (``onward``). Only theirs is the text hashed word by word.
    """
    met = settle(ends.select("doc", "key", F.explode("onward").alias("beginning")).groupBy("key", "beginning")
                 .agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last").select("key", "beginning"))
    known = texts.sparkSession.sparkContext.broadcast((bit_filter(met), bit_filter(met.select(F.col("beginning").alias("key")))))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, beginnings = known.value
        for batch in batches:
            batch = batch.filter(pa.array(known_keys(keys, batch.column("key").to_numpy().view(np.uint64))))
            rows, sides, lengths, hashes = [], [], [], []
            for i, (key, before, after) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("key", "before", "after")))):
                for side, text in enumerate((before[::-1], after)):
                    found = np.array(list(_beginnings(text, key, side)), np.int64).reshape(-1, 2)
                    # What comes before the first known beginning agrees with the keeper.
                    found = found[np.logical_or.accumulate(known_keys(beginnings, found[:, 1].copy().view(np.uint64)))]
                    rows += [i] * len(found)
                    sides += [side] * len(found)
                    lengths += found[:, 0].tolist()
                    hashes += found[:, 1].tolist()
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(x).take(at) for x in ("doc", "version", "n")), pa.array(sides, pa.int32()),
                                              pa.array(lengths, pa.int64()), pa.array(hashes, pa.int64())],
                                             names=["doc", "version", "n", "side", "length", "beginning"])

    spelt = settle(texts.select("doc", "version", "n", "key", "before", "after").mapInArrow(
        spell, "doc long, version long, n long, side int, length long, beginning long"))
    first = spelt.groupBy("beginning").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last").drop("last")
    return spelt.join(first, "beginning").filter("first < doc").groupBy("doc", "version", "n").agg(
        F.max(F.when(F.col("side") == 0, F.col("length"))).alias("longer_left"), F.max(F.when(F.col("side") == 1, F.col("length"))).alias("longer_right"))


def _beginnings(text: bytes, key: int, side: int) -> Iterator[tuple[int, int]]:
    """Length and hash of the text up to the end of each word; texts beside other chunks, or on their other side, get other hashes."""
    hasher, done = hashlib.blake2b(b"%d %d " % (key, side), digest_size=8), 0
    for word in _WORD.finditer(text):
        hasher.update(text[done : word.end()])
        done = word.end()
        yield done, int.from_bytes(hasher.digest(), "big", signed=True)


def _common_start(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` begin with in common."""
    if a == b:
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _removed(data: bytes, lost: list[dict], min_words: int) -> list[tuple[int, int]]:
    """The stretches of a text to remove: whole words, at least ``min_words`` of them."""
    spans: list[list[int]] = []
    for chunk in lost:
        if spans and chunk["start"] <= spans[-1][3]:
            spans[-1][1] = max(spans[-1][1], chunk["end"] + chunk["right"])
            spans[-1][3] = chunk["end"]
        else:
            spans.append([chunk["start"] - chunk["left"], chunk["end"] + chunk["right"], 0, chunk["end"]])
    start, end = runs(NOT_BLANK[np.frombuffer(data, np.uint8)], np.array([0, len(data)]))
    out: list[tuple[int, int]] = []
    for low, high, _, _ in spans:
        # Words that lie in the stretch as a whole.
        first, last = np.searchsorted(start, low), np.searchsorted(end, high, "right")
        if out and first < last and start[first] < out[-1][1]:
            first = np.searchsorted(start, out[-1][1])
        if last - first >= min_words:
            out.append((int(start[first]), int(end[last - 1])))
    return out


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages that a document of smaller id has too, and with ``removed``.

    ``removed`` lists ``start`` and ``length`` of the removed passages in characters
    of the old text. What a document repeats of itself stays. Each row of ``docs`` comes back once: a copy of a whole
    document keeps its row with an empty text or what little differs, null and
    short texts stay as they are, and so do rows without an id. Ids are whole numbers.
    """
    docs = docs.drop("removed")
    # The row travels as one value, so its column names can't clash with others.
    marked = docs.select(F.struct("*").alias("_row"), F.col(doc_id).cast("long").alias("_id"), F.xxhash64(text).alias("_version"), F.col(text).alias("_text"))
    lost = repeated_passages(marked.filter(F.col("_id").isNotNull()).select("_id", "_version", "_text"))
    joined = marked.drop("_text").join(lost, (F.col("_id") == F.col("doc")) & (F.col("_version") == F.col("version")), "left").select("_row", "lost")
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
    names, at = docs.columns, docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, lists = batch.column(0).flatten(), batch.column(1)
            texts = columns[at]
            new, removed = texts.to_pylist(), [[] for _ in range(len(batch))]
            for i in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
                data, pieces, done, chars = new[i].encode(), [], 0, 0
                for low, high in _removed(data, lists[i].as_py(), min_words):
                    pieces.append(data[done:low].decode())
                    chars += len(pieces[-1])
                    removed[i].append({"start": chars, "length": len(data[low:high].decode())})
                    chars += removed[i][-1]["length"]
                    done = high
                new[i] = "".join(pieces) + data[done:].decode()
            columns[at] = pa.array(new, texts.type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.list_(span))], names=[*names, "removed"])

    schema = docs.withColumn("removed", F.array().cast("array<struct<start:long,length:long>>")).schema
    return joined.mapInArrow(run, schema)
