"""Packing tokenised documents into sequences of fixed length, in their order.

The tokens of a partition form one stream. A sequence may end after a
document or a sentence, and, where neither comes for a long time, anywhere.
Dynamic programming picks the ends that minimise padding plus a penalty for
every document that is cut. With p the position of an end, the cost of ending
at j is

    cost(j) = penalty(j) + length - p(j) + min(cost(i) + p(i)),  p(j) - length <= p(i) < p(j)

and the minimum over that sliding range comes from a monotone queue.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loket.llm.texts import Block, Hasher, blocks

LENGTH = 4096
# Bytes of text packed together; larger blocks leave fewer sequences partly filled.
PACKED_BYTES = 1 << 21
# Padding tokens that one cut may save: more padding than this is worth a cut.
SENTENCE_PENALTY = 24
FORCED_PENALTY = 96
# Where neither a document nor a sentence ends for so many tokens, a cut is allowed.
FORCED_EVERY = 256
# Tokens after which the sequences so far are settled and passed on.
SETTLED_AFTER = 1 << 19
# Pieces of text that a task remembers the tokens of.
REMEMBERED = 3_000_000

# What a byte of text may be. Letters are those of ASCII and, with both of their bytes, of Latin-1.
_BLANK, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _OTHER = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    for code in range(128):
        c = chr(code)
        kinds[code] = (_BLANK if c in "\t\n\r " else _LETTER if c.isalpha() else _DIGIT if c.isdigit() else
                       _APOSTROPHE if c == "'" else _MARK if 32 < code < 127 else _OTHER)
    return kinds


def _borders() -> np.ndarray:
    """For two neighbouring kinds, as 8 * first + second: 1 white space begins or ends, 2 a piece may end."""
    out = np.zeros(64, np.uint8)
    for a in range(6):
        for b in range(6):
            parted = a != b and {a, b} <= {_LETTER, _DIGIT, _MARK}
            out[8 * a + b] = 1 if (a == _BLANK) != (b == _BLANK) else 2 if parted or (_DIGIT in (a, b) and a and b) else 0
    return out


_KIND, _BORDER = _byte_kinds(), _borders()


class PieceTokens:
    """Token ids of texts, by looking up each distinct piece of text once.

    The vocabulary drops white space and starts a new token at every word, so a
    text's ids are those of its pieces in a row. Pieces end at white space, and
    inside plain words also between letters, digits and punctuation. A text
    of other scripts is cut at white space alone, where letters can't affect
    each other.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        # Where the text of an added token stands, the tokenizer gives that token, whatever is beside it.
        self.added = re.compile("|".join(map(re.escape, added)).encode()) if added else None
        # Byte-level vocabularies spell the bytes that don't print with the characters from 256 on.
        printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printing]
        self.spelling = {b: 256 + i for i, b in enumerate(hidden)}
        self.forget()

    def forget(self) -> None:
        self.keys, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every piece, and whether it is plain."""
        data = block.data
        kind = _KIND[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)
        lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]  # the signs for times and division
        kind[lead] = kind[lead + 1] = _LETTER
        border = _BORDER[kind[:-1] * np.uint8(8) + kind[1:]]
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = border == 1
        edge[block.offsets] = True
        added = np.array([m.span() for m in self.added.finditer(data.tobytes())] if self.added else [], np.int64).reshape(-1, 2)
        # Not those that the end of one text and the beginning of the next make up together.
        added = added[np.searchsorted(block.offsets, added[:, 0], "right") == np.searchsorted(block.offsets, added[:, 1], "left")]
        edge[added.ravel()] = True
        edges = np.flatnonzero(edge)
        strange = np.zeros(len(edges), bool)
        strange[np.searchsorted(edges, np.flatnonzero(kind == _OTHER), "right") - 1] = True
        strange[np.searchsorted(edges, added[:, 0])] = True
        cut = np.flatnonzero(border == 2) + 1
        edge[cut[~strange[np.searchsorted(edges, cut, "right") - 1]]] = True
        starts = np.flatnonzero(edge)
        starts, ends = starts[:-1], starts[1:]
        filled = kind[starts] != _BLANK
        starts, ends = starts[filled], ends[filled]
        return starts, ends, ~strange[np.searchsorted(edges, starts, "right") - 1]

    def _learn(self, keys: np.ndarray, pieces: list[bytes], plain: np.ndarray) -> None:
        """Look up new pieces: those that are one word or one run of punctuation go straight to the vocabulary's merges."""
        ids: list[list[int]] = [[]] * len(pieces)
        rest = []
        for i, (piece, simple) in enumerate(zip(pieces, plain.tolist())):
            if simple and b"'" not in piece:
                ids[i] = [t.id for t in self.tokenizer.model.tokenize(piece.decode().lower().encode().decode("latin-1").translate(self.spelling))]
            else:
                rest.append(i)
        found = self.tokenizer.encode_batch_fast([pieces[i].decode() for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, found, strict=True):
            ids[i] = encoding.ids
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        begin = len(self.pool) + np.cumsum(count) - count
        self.pool = np.append(self.pool, np.fromiter((t for own in ids for t in own), np.uint32, count.sum()))
        all_keys = np.concatenate([self.keys, keys])
        order = np.argsort(all_keys, kind="stable")
        self.keys, self.begin, self.count = all_keys[order], np.concatenate([self.begin, begin])[order], np.concatenate([self.count, count])[order]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts in a row, and where each text's ids begin."""
        if not len(block.data):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        start, end, plain = self._pieces(block)
        key, first, back = np.unique(Hasher(block, lower=True).spans(start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, key)
        new = np.ones(len(key), bool)
        new[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] != key[at < len(self.keys)]
        if new.any():
            if len(self.keys) + new.sum() > REMEMBERED:
                self.forget()
                new[:] = True
            data, where = block.data.tobytes(), first[new]
            self._learn(key[new], [data[a:b] for a, b in zip(start[where].tolist(), end[where].tolist())], plain[where])
            at = np.searchsorted(self.keys, key)
        count, begin = self.count[at][back], self.begin[at][back]
        ends = np.append(0, np.cumsum(count))
        ids = self.pool[np.repeat(begin - ends[:-1], count) + np.arange(ends[-1])] if len(start) else np.zeros(0, np.uint32)
        return ids, ends[np.searchsorted(start, block.offsets)]


def encode_in_parts(tokens: PieceTokens, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :meth:`PieceTokens.encode` for a column of texts, with the arrays of one small block at a time in memory."""
    ids, counts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
    for block in blocks(texts):
        found, first = tokens.encode(block)
        ids.append(found)
        counts.append(np.diff(first))
    return np.concatenate(ids), np.cumsum(np.concatenate(counts))


def best_ends(position: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Indices of the chosen ends, the last one included; ``position`` rises by at most ``length`` a step."""
    places, penalties = position.tolist(), penalty.tolist()
    total, came = [0.0] * len(places), [-1] * len(places)
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, -1)])
    for j, p in enumerate(places):
        while queue[0][1] < p - length:
            queue.popleft()
        total[j] = penalties[j] + length - p + queue[0][0]
        came[j] = queue[0][2]
        value = total[j] + p
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, p, j))
    out, j = [], len(places) - 1
    while j >= 0:
        out.append(j)
        j = came[j]
    return out[::-1]


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH, end_token: int = 2) -> DataFrame:
    """One row per piece of a document that stands in one sequence.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset`` (the place in the
    sequence). Documents keep the order of their rows; each partition of
    ``docs`` is packed for itself and leaves at most one sequence short. A
    document is its ids and ``end_token``; a null or empty text has only that. Rows
    repeating an id or a text are packed as often as they occur.
    ``tokenizer_path`` defaults to word_bpe_49k.json in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens_of(path)
        stops = _sentence_ends(tokens)
        sequence = TaskContext.get().partitionId() << 33
        held_ids, held = np.zeros(0, np.uint32), []  # the stream that isn't packed yet: ids, and (doc id, tokens before, tokens here, all tokens)

        def settle_sequences(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held_ids, held
            size = np.array([h[2] for h in held])
            doc_end = np.cumsum(size)
            if not len(size):
                return
            penalty = np.full(len(held_ids) + 1, np.inf)
            sentence = np.flatnonzero(stops[held_ids]) + 1
            penalty[sentence] = SENTENCE_PENALTY
            penalty[doc_end] = 0
            ends = np.flatnonzero(penalty < np.inf)
            gaps = np.diff(np.append(0, ends))
            for i in np.flatnonzero(gaps > FORCED_EVERY):
                penalty[np.arange(ends[i] - gaps[i] + FORCED_EVERY, ends[i], FORCED_EVERY)] = FORCED_PENALTY
            ends = np.flatnonzero(penalty < np.inf)
            chosen = ends[best_ends(ends, penalty[ends], length)]
            if not last:
                chosen = chosen[:-1]  # the last one is short for want of tokens
            if not len(chosen):
                return
            edges = np.union1d(np.append(0, chosen), doc_end[doc_end <= chosen[-1]])
            begin, end = edges[:-1], edges[1:]
            of = np.searchsorted(doc_end, begin, "right")
            seq = np.searchsorted(chosen, begin, "right")
            before = np.array([h[1] for h in held]) - (doc_end - size)
            bounds = np.append(0, chosen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([held[i][0] for i in of], ids_type), pa.array(before[of] + begin), pa.array(end - begin),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(held_ids[: edges[-1]].view(np.int32))),
                 pa.array(np.array([h[3] for h in held])[of]), pa.array(sequence + seq), pa.array(begin - bounds[seq])],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(chosen)
            done = chosen[-1]
            rest = int(np.searchsorted(doc_end, done, "right"))
            held_ids, held = held_ids[done:], held[rest:]
            if held:
                cut = int(done - (doc_end[rest] - size[rest]))
                d, start, here, total = held[0]
                held[0] = (d, start + cut, here - cut, total)

        ids_type = None
        for batch in batches:
            ids_type = batch.schema.field(0).type
            names = batch.column(0).to_pylist()
            for block in blocks(batch.column(1), PACKED_BYTES):
                ids, first = encode_in_parts(tokens, batch.column(1)[block.rows])
                ids = np.insert(ids, first[1:], end_token)
                count = np.diff(first) + 1
                held_ids = np.concatenate([held_ids, ids])
                held += [(d, 0, n, n) for d, n in zip(names[block.rows], count.tolist())]
                if len(held_ids) > SETTLED_AFTER:
                    yield from settle_sequences(False)
        yield from settle_sequences(True)

    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long")


def ids_crc32(ids: str) -> Column:
    """CRC-32 of an array of token ids as little-endian unsigned 32-bit numbers."""
    @F.pandas_udf("long")
    def checksum(column: pd.Series) -> pd.Series:
        return column.map(lambda x: zlib.crc32(np.asarray(x, "<i4").tobytes()))

    return checksum(F.col(ids))


_loaded: dict[str, PieceTokens] = {}


def _tokens_of(path: str) -> PieceTokens:
    """The tokenizer of this process; what it has learnt serves the next task too."""
    if path not in _loaded:
        _loaded[path] = PieceTokens(path)
    return _loaded[path]


def _sentence_ends(tokens: PieceTokens) -> np.ndarray:
    """For every token id, whether it ends a sentence."""
    out = np.zeros(tokens.tokenizer.get_vocab_size() + 1, bool)
    for token, i in tokens.tokenizer.get_vocab().items():
        out[i] = token.endswith("</w>") and token.removesuffix("</w>")[-1:] in tuple(".!?")
    return out
