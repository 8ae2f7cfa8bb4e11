"""Exact duplicates, found by inserting whole texts into compressed radix tries.

First, each task puts its own texts into a trie, so that of many copies only
one travels on. Those texts are dealt out by length and content hash, and each
task merges its share in a second trie, whose end nodes know who owns a text.
Texts come there in byte order. Once one turns off to the right, nothing can
follow in the subtrees to its left: these are written out and freed, so a trie
holds little more than one text, however many pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loket.operators.common import settle

# Bytes of different texts, and number of rows, that a task's first trie holds before it starts anew.
TRIE_BYTES = 1 << 25
TRIE_ROWS = 1 << 19


def _better(a: tuple, b: tuple, largest: bool) -> bool:
    """Whether row ``a`` (id, row number) rather than ``b`` keeps a text; a row without id only if there is no other."""
    if a[0] == b[0]:
        return a[1] < b[1]
    if a[0] is None or b[0] is None:
        return b[0] is None
    return (a[0] > b[0]) == largest


class Node:
    """The end of an edge. ``owner`` is set where a text ends: the id and number of the row that keeps it."""

    __slots__ = ("label", "children", "owner", "copies", "members")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.owner: tuple | None = None
        self.copies = 0
        self.members: list[int] = []

    def add(self, row: tuple, copies: int, largest: bool) -> None:
        """Count copies of this text, the best of which is ``row``."""
        self.copies += copies
        if self.owner is None or _better(row, self.owner, largest):
            self.owner = row


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PrefixTrie:
    """A Patricia trie over byte strings.

    With ``ordered``, strings must come in byte order, and subtrees that no
    further string can enter move to ``complete``.
    """

    def __init__(self, ordered: bool = False):
        self.root = Node(b"")
        self.ordered = ordered
        self.complete: list[Node] = []

    def insert(self, text: bytes) -> Node:
        """The node at which ``text`` ends."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                self._close(node)
                child = node.children[text[at]] = Node(text[at:])
                return child
            if not text.startswith(child.label, at):
                shared = _common(child.label, text[at : at + len(child.label)])
                fork = node.children[text[at]] = Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.children[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        return node

    def _close(self, node: Node) -> None:
        if self.ordered:
            self.complete += node.children.values()
            node.children = {}

    def take_complete(self) -> Iterator[Node]:
        """The end nodes of all complete subtrees, which are then forgotten."""
        left, self.complete = self.complete, []
        while left:
            node = left.pop()
            left += node.children.values()
            if node.owner is not None:
                yield node


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[]] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, columns.values())], names=list(columns))


def _first_tries(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """Rows with the number of the first row of their text in this trie; only that row carries text, owner and count."""
    def rows() -> pa.RecordBatch:
        return _batch([(doc_id, digest, row, node.members[0], *((None,) * 4 if text is None else (*node.owner, node.copies, text)))
                       for doc_id, digest, row, node, text in seen],
                      {"doc_id": id_type, "digest": pa.binary(), "row": pa.int64(), "local": pa.int64(), "owner": id_type,
                       "owner_row": pa.int64(), "copies": pa.int64(), "text": pa.binary()})

    number = TaskContext.get().partitionId() << 33
    trie, size, seen = PrefixTrie(), 0, []
    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        for doc_id, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
            node = trie.insert(text)
            new = node.owner is None
            if new:
                node.members.append(number)
                size += len(text)
            node.add((doc_id, number), 1, largest)
            seen.append((doc_id, digest, number, node, text if new else None))
            number += 1
            if size > TRIE_BYTES or len(seen) >= TRIE_ROWS:
                yield rows()
                trie, size, seen = PrefixTrie(), 0, []
    if seen:
        yield rows()


def _merged_tries(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """The owner of every text, once for each trie that it comes from."""
    def owners() -> pa.RecordBatch:
        return _batch([(local, *node.owner, node.copies) for node in trie.take_complete() for local in node.members],
                      {"local": pa.int64(), "keep_id": id_type, "keep_row": pa.int64(), "group_size": pa.int64()})

    trie, id_type = PrefixTrie(ordered=True), None
    for batch in batches:
        id_type = batch.schema.field("owner").type
        for text, local, owner, row, copies in zip(*(c.to_pylist() for c in batch.columns)):
            node = trie.insert(text)
            node.members.append(local)
            node.add((owner, row), copies, largest)
        yield owners()
    if id_type is not None:
        trie.complete.append(trie.root)
        yield owners()


def mark_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Every document with the one that stays of all that have exactly its text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one
    row per row of ``docs``. The row with the smallest (or, by ``keep``, the
    largest) id stays; of rows that repeat this id, one. A null text counts as
    empty, and a row without id stays only where no equal text has one.

    The table of rows is written once to the shared folder with one text per
    trie, so copies are neither shuffled nor gathered, and a lost executor
    costs only its tasks.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    largest = keep == "largest"
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = settle(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")).mapInArrow(
        lambda batches: _first_tries(batches, largest),
        f"doc_id {kind}, digest binary, row long, local long, owner {kind}, owner_row long, copies long, text binary"))
    texts = rows.filter(F.col("text").isNotNull()).repartition(F.octet_length("text"), F.col("digest")).sortWithinPartitions("text")
    owners = texts.select("text", "local", "owner", "owner_row", "copies").mapInArrow(
        lambda batches: _merged_tries(batches, largest), f"local long, keep_id {kind}, keep_row long, group_size long")
    return rows.select("doc_id", "digest", "row", "local").join(owners, "local").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
