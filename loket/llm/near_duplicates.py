"""Exact Jaccard self-join of documents over word shingles, by groups of similar documents.

1. *Group.* A document's shingle hashes are cut into segments of hash space,
   so many that two documents above the threshold must agree in one whole
   segment. Documents that agree in a segment get into one group, directly or
   over others: every link lies inside a group, and most documents are alone.
   Shingles that many documents have are set aside there.
2. *Matrix.* A group is dealt into blocks of documents of similar size. A
   block stores its members as rows of a token matrix and the union of their
   tokens.
3. *Bound.* Blocks of one group meet in pairs. A member of one block needs a
   share of its own size in common with the other's union; only the members
   that reach it are compared, all at once, by a matrix product.

Identical shingle sets are joined before that and compared once. Links come
out as a spanning set, never as all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loket.llm.filters import bit_filter, known_keys
from loket.llm.texts import NOT_BLANK, Block, blocks, mix, shingles, signed, words
from loket.operators.common import settle
from loket.operators.ties import smallest_reachable

# Members of a block; a comparison of two blocks takes a matrix of this many rows on either side.
BLOCK_MEMBERS = 512
BLOCK_TOKENS = 1 << 21
# Signature rows that a task gathers before it links the equal ones and passes them on.
# Sorting them takes some 100 bytes each, in every task of an executor.
GATHERED = 1 << 19
# Shingles among which a task looks for common ones.
COUNTED = 1 << 22


def _classes(threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Largest set size of each size class, and the segments that its documents are cut into.

    Sizes of linked sets differ by the factor ``threshold`` at most, so a
    partner is in the same class or in the next. The segments of a class
    outnumber the largest possible difference of such a pair.
    """
    top, parts, low = [], [], 1
    while low < 1 << 40:
        high = max(low, int(low / threshold))
        top.append(high)
        # For sizes a <= b, a <= high: the difference is at most (1-t)/(1+t) * (a + b), b at most a/t.
        parts.append(int((1 - threshold) / (1 + threshold) * (high + int(high / threshold))) + 1)
        low = high + 1
    return np.array(top), np.array(parts)


def token_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of the distinct shingles, sorted by text and hash; and where each text begins."""
    text, key = shingles(words(block, NOT_BLANK), size)
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    text, key = text[new], key[new]
    return text, key, np.searchsorted(text, np.arange(len(block) + 1))


def common_shingles(docs: DataFrame, size: int) -> DataFrame:
    """``key`` of shingles that many documents have, such as those of licence lines and quoted passages.

    A shingle counts as common if it is frequent among the documents of some
    task. Whatever is in every thousandth document is so somewhere.
    """

    def frequent(held: list[np.ndarray], docs: int) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(signed(keys[times >= max(4, docs // 2000)]))], names=["key"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs = [], 0
        for batch in batches:
            for block in blocks(batch.column(1)):
                held.append(token_sets(block, size)[1])
                docs += len(block)
                if sum(map(len, held)) > COUNTED:
                    yield frequent(held, docs)
                    held, docs = [], 0
        if held:
            yield frequent(held, docs)

    return docs.mapInArrow(run, "key long")


def _segments(text: np.ndarray, key: np.ndarray, cut: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number and hash of every segment with shingles, where text i is cut into ``cut[i]`` segments."""
    # Hashes are sorted within a text, so each segment is one stretch.
    segment = ((key >> np.uint64(32)) * cut[text].astype(np.uint64)) >> np.uint64(32)
    begin = np.ones(len(key), bool)
    begin[1:] = (segment[1:] != segment[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(begin)
    total = np.add.reduceat(mix(key + np.uint64(0x5851F42D4C957F2D)), at) if len(at) else key[:0]
    of, number = text[at], segment[at]
    return of, number, mix(total + mix(label[of] + number))


def _signatures(text: np.ndarray, key: np.ndarray, first: np.ndarray, top: np.ndarray, parts: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the segments of every set, under its own size class and the one below.

    Common shingles stay out, so that a shared passage alone makes no segment
    equal. Linked sets agree in more segments than the ``spare`` ones. A set
    with more empty segments than that might agree in empty ones only; it is
    cut once more with all its shingles, and if even then too much is empty,
    the empty segments count as agreement too.
    """
    size = np.diff(first)
    texts, keys = [text[:0]], [key[:0]]
    own, rare = np.searchsorted(top, size), ~known_keys(common, key)
    for kind in (own, own - 1):
        # A class whose sets can't differ needs no segments: equal sets are found by their digest.
        usable = (kind >= 0) & (size > 0) & (parts[np.maximum(kind, 0)] > 1)
        spare = 2 + parts[np.maximum(kind, 0)] // 8
        cut = np.where(usable, parts[np.maximum(kind, 0)] + spare, 1)
        crowded = usable
        for salt, chosen in ((1, rare), (2, np.ones(len(key), bool))):
            label = (np.maximum(kind, 0).astype(np.uint64) * np.uint64(4) + np.uint64(salt)) << np.uint64(40)
            taken = chosen & crowded[text]
            of, number, mark = _segments(text[taken], key[taken], cut, label)
            texts.append(of)
            keys.append(mark)
            crowded = crowded & (cut - np.bincount(of, minlength=len(size)) > spare)
        for t in np.flatnonzero(crowded):
            empty = np.setdiff1d(np.arange(cut[t]), number[of == t].astype(np.int64)).astype(np.uint64)
            texts.append(np.full(len(empty), t))
            keys.append(mix(mix(label[t] + empty)))
    return np.concatenate(texts), np.concatenate(keys)


def _link_equal(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys with their smallest node, and links from the other nodes of a key to it."""
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    low = node[new][np.cumsum(new) - 1] if len(key) else node
    far = node != low
    pairs = np.unique(np.stack([node[far], low[far]]), axis=1) if far.any() else np.zeros((2, 0), np.int64)
    return key[new], node[new], pairs[0], pairs[1]


def _rows(kind: int, node: np.ndarray, key: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Kind 0: a document's digest and set size; 1: a mark and its document; 2: a link."""
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(node), kind, np.int8)), pa.array(node, pa.int64()), pa.array(key, pa.int64()),
                                       pa.array(count, pa.int64())], names=["kind", "node", "key", "n"])


def _marked(batches: Iterator[pa.RecordBatch], size: int, top: np.ndarray, parts: np.ndarray, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The set size and digest of every document of a task, its marks, and links between those that agree in one."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def passed_on() -> Iterator[pa.RecordBatch]:
        key, node, a, b = _link_equal(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held]))
        held.clear()
        yield _rows(1, node, signed(key), np.zeros(len(key), np.int64))
        yield _rows(2, a, b, np.zeros(len(a), np.int64))

    for batch in batches:
        ids = batch.column(0).to_numpy()
        for block in blocks(batch.column(1)):
            node = ids[block.rows]
            text, key, first = token_sets(block, size)
            total = np.zeros(len(key) + 1, np.uint64)
            np.cumsum(mix(key + np.uint64(7)), out=total[1:])
            yield _rows(0, node, signed(mix(total[first[1:]] - total[first[:-1]])), np.diff(first))
            of, mark = _signatures(text, key, first, top, parts, common)
            held.append((mark, node[of]))
            if sum(len(k) for k, _ in held) > GATHERED:
                yield from passed_on()
    if held:
        yield from passed_on()


def _agreeing(docs: DataFrame, size: int, threshold: Fraction) -> tuple[DataFrame, DataFrame]:
    """Set size and digest of every document, and links between documents that agree in a segment."""
    top, parts = _classes(threshold)
    common = docs.sparkSession.sparkContext.broadcast(bit_filter(common_shingles(docs, size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _marked(batches, size, top, parts, common.value)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turns marks into links from every node of a key to the key's first one; the rows come sorted by key."""
        last_key, last_node = None, None
        for batch in batches:
            marks = batch.column(0).to_numpy() == 1
            yield batch.filter(pa.array(~marks))
            node, key = batch.column(1).to_numpy()[marks], batch.column(2).to_numpy()[marks]
            if not len(key):
                continue
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            low = node[new]
            if key[0] == last_key:
                low[0] = last_node
            last_key, last_node = key[-1], low[-1]
            low = low[np.cumsum(new) - 1]
            far = node != low
            pairs = np.unique(np.stack([node[far], low[far]]), axis=1) if far.any() else np.zeros((2, 0), np.int64)
            yield _rows(2, pairs[0], pairs[1], np.zeros(pairs.shape[1], np.int64))

    columns = "kind byte, node long, key long, n long"
    scanned = docs.mapInArrow(run, columns)
    # Marks meet by key; the other rows only travel along, spread by document.
    met = scanned.repartition(F.when(F.col("kind") == 1, F.col("key")).otherwise(F.col("node"))).sortWithinPartitions("key")
    found = settle(met.mapInArrow(chain, columns))
    return (found.filter("kind = 0").select("node", F.col("key").alias("digest"), "n"),
            found.filter("kind = 2").select(F.col("node").alias("a"), F.col("key").alias("b")))


def _linked(left: list[np.ndarray], right: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Which sets of ``left`` (rows) link with which of ``right`` (columns); both may be the same list."""
    out = np.zeros((len(left), len(right)), bool)
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    union, times = np.unique(np.concatenate(left), return_counts=True)
    # What two sets of one block share occurs at least twice in it.
    common = union[times > 1] if left is right else np.intersect1d(union, np.concatenate(right))
    if not len(common):
        return out
    rows = []
    for side, size in zip((left, right), sizes):
        flat, of = np.concatenate(side), np.repeat(np.arange(len(side)), size)
        at = np.minimum(np.searchsorted(common, flat), len(common) - 1)
        own = common[at] == flat
        # Linked sets share at least ``threshold`` of the larger one, and all they share is in both unions.
        shared = np.bincount(of[own], minlength=len(side))
        open_ = np.flatnonzero(shared * threshold.denominator >= size * threshold.numerator)
        rows.append((open_, of[own], at[own]))
    (a, of_a, at_a), (b, of_b, at_b) = rows
    if not len(a) or not len(b):
        return out
    overlap = np.zeros((len(a), len(b)), np.float32)
    for low in range(0, len(common), 4096):  # columns at a time, to bound the matrices
        matrix = []
        for keep, of, at in ((a, of_a, at_a), (b, of_b, at_b)):
            m = np.zeros((len(keep), min(4096, len(common) - low)), np.float32)
            row = np.full(of.max() + 1 if len(of) else 1, -1)
            row[keep[keep < len(row)]] = np.flatnonzero(keep < len(row))
            here = (at >= low) & (at < low + 4096) & (row[of] >= 0)
            m[row[of[here]], at[here] - low] = 1
            matrix.append(m)
        overlap += matrix[0] @ matrix[1].T
    overlap = overlap.astype(np.int64)
    union_size = sizes[0][a][:, None] + sizes[1][b][None, :] - overlap
    out[np.ix_(a, b)] = overlap * threshold.denominator >= union_size * threshold.numerator
    return out


def _spanning(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``linked`` connects, at most one for each node."""
    n, m = linked.shape
    label = np.arange(n + m)
    a, b = np.nonzero(linked)
    b = b + n
    while True:  # hand on the smallest label until nothing changes
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            break
        label = after
    node = np.concatenate([left, right])
    far = node != node[label]
    return node[far], node[label][far]


def _compare_blocks(members: DataFrame, docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Links (``a``, ``b``) between the members of each group; members: ``node``, ``family``, ``n``."""
    # Large groups are dealt by size: linked sets are in the same class of sizes or in neighbouring ones.
    step = float(np.log(1 / float(threshold)))
    level = F.when(F.col("members") <= BLOCK_MEMBERS, 0).otherwise(F.floor(F.log(F.col("n").cast("double")) / step + 1e-9)).cast("int")
    members = members.withColumn("level", level)
    cuts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("n") / BLOCK_TOKENS)).cast("int")
    count = members.groupBy("family", "level").agg(cuts.alias("cuts"))
    members = members.join(count, ["family", "level"]).withColumn("cut", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"))
    beside = count.select("family", (F.col("level") - 1).alias("level"), F.col("cuts").alias("next_cuts"))
    below = count.select("family", (F.col("level") + 1).alias("level"), F.col("cuts").alias("last_cuts"))
    members = members.join(beside, ["family", "level"], "left").join(below, ["family", "level"], "left")
    # A block meets the later blocks of its class and all blocks of the next class. Each meeting is one task group.
    same = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda o: F.struct(
        F.col("level").alias("l1"), F.least("cut", o).alias("c1"), F.col("level").alias("l2"), F.greatest("cut", o).alias("c2")))
    up = F.when(F.col("next_cuts").isNotNull(), F.transform(F.sequence(F.lit(0), F.col("next_cuts") - 1), lambda o: F.struct(
        F.col("level").alias("l1"), F.col("cut").alias("c1"), (F.col("level") + 1).alias("l2"), o.alias("c2"))))
    down = F.when(F.col("last_cuts").isNotNull(), F.transform(F.sequence(F.lit(0), F.col("last_cuts") - 1), lambda o: F.struct(
        (F.col("level") - 1).alias("l1"), o.alias("c1"), F.col("level").alias("l2"), F.col("cut").alias("c2"))))
    none = F.array().cast("array<struct<l1:int,c1:int,l2:int,c2:int>>")
    meetings = F.concat(same, F.coalesce(up, none), F.coalesce(down, none))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                _, key, first = token_sets(block, size)
                kept = [batch.column(c)[block.rows.start : block.rows.stop] for c in ("node", "family", "level", "cut", "meetings")]
                yield pa.RecordBatch.from_arrays([*kept, pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(signed(key)))],
                                                 names=["node", "family", "level", "cut", "meetings", "tokens"])

    found = docs.join(members.select("node", "family", "level", "cut", meetings.alias("meetings")), "node")
    found = found.mapInArrow(sets, "node long, family long, level int, cut int, meetings array<struct<l1:int,c1:int,l2:int,c2:int>>, tokens array<long>")
    met = found.select("node", "family", "level", "cut", "tokens", F.explode("meetings").alias("m")).select("node", "family", "level", "cut", "tokens", "m.*")

    def compare(block: pa.Table) -> pa.Table:
        node, level, cut, l1, c1, l2, c2 = (block.column(c).to_numpy() for c in ("node", "level", "cut", "l1", "c1", "l2", "c2"))
        tokens = block.column("tokens").combine_chunks()
        flat, ends = tokens.flatten().to_numpy(), np.append(0, np.cumsum(tokens.value_lengths().to_numpy()))
        first, second = (np.flatnonzero((level == x) & (cut == y)) for x, y in ((l1, c1), (l2, c2)))
        left = [flat[ends[i] : ends[i + 1]] for i in first]
        right = left if len(first) == len(second) and (first == second).all() else [flat[ends[i] : ends[i + 1]] for i in second]
        a, b = _spanning(_linked(left, right, threshold), node[first], node[second]) if left and right else (node[:0], node[:0])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return met.groupBy("family", "l1", "c1", "l2", "c2").applyInArrow(compare, "a long, b long")


def duplicate_classes(docs: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when the Jaccard similarity of their sets of word
    shingles reaches ``threshold``; ``component_id`` is the smallest id that
    links lead to. Words are parted by ASCII white space, A-Z is lower-cased, a
    text with fewer words than a shingle is one shingle. A text without words
    has an empty set and links with nothing. Rows repeating an id are one
    document, and come back as one row; rows without an id are left out.
    """
    t = Fraction(threshold).limit_denominator(1000)
    own = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))
    sizes, links = _agreeing(own, words_per_shingle, t)
    # Equal sets are one set from here on, known by its smallest document.
    same = sizes.filter("n > 0").groupBy("digest", "n").agg(F.min("node").alias("low"))
    sizes_known = sizes.join(same, ["digest", "n"], "left")
    lead = settle(sizes_known.groupBy("node").agg(F.max("n").alias("n"), F.min(F.coalesce("low", "node")).alias("low")))
    families = smallest_reachable(links)
    alike = families.withColumnRenamed("smallest", "family").join(lead.filter("node = low").select("node", "n"), "node")
    crowded = alike.groupBy("family").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    members = settle(alike.join(crowded, "family"))
    near = _compare_blocks(members, own, words_per_shingle, t)
    classes = smallest_reachable(near.union(lead.filter("node <> low").select("node", "low")))
    return lead.join(classes, "node", "left").select(F.col("node").alias(doc_id), F.col("n").alias("n_shingles"),
                                                     F.coalesce("smallest", "node").alias("component_id"))


def first_of_each_class(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of every class of near duplicates: the one with the smallest id."""
    classes = duplicate_classes(docs, doc_id=doc_id, **options)
    dropped = settle(classes.filter(F.col(doc_id) != F.col("component_id")).select(F.col(doc_id).alias("_dropped")))
    return docs.join(dropped, docs[doc_id] == F.col("_dropped"), "left_anti")
