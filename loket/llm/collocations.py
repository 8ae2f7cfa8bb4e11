"""Phrases whose words stand together more often than their parts' counts suggest.

A phrase can only be frequent if its first and its last words are. So phrases
are counted by length: tries with all frequent phrases of one length go to
every task, which follows them from all word positions at once. Where one ends
and the phrase that starts a word later may be frequent too, the two together
are a candidate of the next length. Tasks count their candidates, and Spark
adds up the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loket.llm.filters import bit_filter, known_keys
from loket.llm.phrase_trie import PhraseTrie
from loket.llm.texts import blocks, mix, signed, words
from loket.operators.common import settle

MIN_COUNT = 30
MAX_LENGTH = 4
# Phrases in one trie, about 30 MB; with more, the texts are read once for each trie.
TRIE_PHRASES = 1_000_000
# Word positions whose candidates a task counts together.
POSITIONS = 1 << 21

_codes = np.arange(256)
SEPARATOR = np.isin(_codes, [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
IN_WORD = ~SEPARATOR & (_codes != 32) & (_codes != 9)
_LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
_TURN = 21


def _joined(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of its first words and that of its last."""
    return (head << np.uint64(_TURN) | head >> np.uint64(64 - _TURN)) ^ tail


def _joined_column(head: str, tail: str) -> Column:
    return (F.shiftleft(head, _TURN).bitwiseOR(F.shiftrightunsigned(head, 64 - _TURN))).bitwiseXOR(F.col(tail))


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each block of texts: the block, its words, their hashes and the piece of text that each stands in."""
    languages = batch.column(1).to_numpy().view(np.uint64)
    for block in blocks(batch.column(0)):
        found = words(block, IN_WORD)
        piece = np.cumsum(SEPARATOR[block.data])[found.start] + found.text
        yield block, found, mix(found.key ^ mix(languages[block.rows][found.text])), piece


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, found, token, _ in _tokens(batch):
            key, at, n = np.unique(token, return_index=True, return_counts=True)
            lower = _LOWER[block.data].tobytes()
            spelt = [lower[a:b].decode() for a, b in zip(found.start[at].tolist(), found.end[at].tolist())]
            lang = batch.column(2).take(pa.array(found.text[at] + block.rows.start))
            yield pa.RecordBatch.from_arrays([lang, pa.array(spelt, pa.string()), pa.array(signed(key)), pa.array(n)], ["lang", "phrase", "key", "n"])


def _count_longer(batches: Iterator[pa.RecordBatch], trie: PhraseTrie, keys: np.ndarray, known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Candidates one word longer than the phrases of ``trie``, as the hashes of the phrase and of the word after it."""
    def counted() -> pa.RecordBatch:
        head, tail = (np.concatenate(x) for x in zip(*held))
        _, at, n = np.unique(_joined(head, tail), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(signed(head[at])), pa.array(signed(tail[at])), pa.array(n)], ["head", "tail", "n"])

    held, size = [], 0
    for batch in batches:
        for _, _, token, piece in _tokens(batch):
            starts = np.flatnonzero(piece[: -trie.length] == piece[trie.length :]) if len(piece) > trie.length else np.zeros(0, np.int64)
            later = token[starts + 1]
            for i in range(2, trie.length + 1):
                later = _joined(later, token[starts + i])
            starts, phrase = trie.find(token, starts[known_keys(known, later)])
            held.append((keys[phrase], token[starts + trie.length]))
            size += len(starts)
            if size >= POSITIONS:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_length: int = MAX_LENGTH,
                     trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_length`` words that occur ``min_count`` times in a language, and the words of each language.

    The first table has ``lang``, ``phrase`` (joined by spaces), ``length`` and
    ``n``, the second ``lang`` and ``n``. Occurrences may overlap but don't
    reach over punctuation or line ends. A null language is ``und``, a null
    text empty. Words are told apart by hashes of 64 bits.
    """
    lang = F.coalesce(F.col("lang"), F.lit("und"))
    texts = docs.select("text", F.xxhash64(lang).alias("lang_key"), lang.alias("lang"))
    counts = settle(texts.mapInArrow(_count_words, "lang string, phrase string, key long, n long")
                    .groupBy("lang", "phrase").agg(F.min("key").alias("key"), F.sum("n").alias("n")))
    found = [settle(counts.filter(F.col("n") >= min_count).withColumn("tokens", F.array("key")))]
    spelling = found[0].select(F.col("key").alias("tail"), F.col("phrase").alias("last"))
    for _ in range(1, max_length):
        found.append(_longer(texts.select("text", "lang_key"), found[-1], spelling, min_count, trie_phrases))
    every = [f.select("lang", "phrase", F.size("tokens").alias("length"), "n") for f in found]
    for more in every[1:]:
        every[0] = every[0].unionByName(more)
    return every[0], counts.groupBy("lang").agg(F.sum("n").alias("n"))


def _longer(texts: DataFrame, shorter: DataFrame, spelling: DataFrame, min_count: int, trie_phrases: int) -> DataFrame:
    """The frequent phrases that are one word longer than those of ``shorter``."""
    spark = texts.sparkSession
    parts = max(1, -(-shorter.count() // trie_phrases))
    known = bit_filter(shorter)
    found = []
    for part in range(parts):
        rows = shorter.filter(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).select("key", "tokens").toArrow()
        tokens = rows["tokens"].combine_chunks().flatten().to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast((PhraseTrie(tokens.reshape(len(rows), -1 if len(rows) else 1)), rows["key"].to_numpy().view(np.uint64), known))
        counted = texts.mapInArrow(lambda batches, shared=shared: _count_longer(batches, *shared.value), "head long, tail long, n long")
        frequent = counted.groupBy("head", "tail").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
        found.append(settle(frequent.join(shorter.select(F.col("key").alias("head"), "lang", "phrase", "tokens"), "head").join(spelling, "tail").select(
            "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), _joined_column("head", "tail").alias("key"), "n",
            F.concat("tokens", F.array("tail")).alias("tokens"))))
        shared.unpersist()
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_length: int = MAX_LENGTH, per_language: int = 2000,
                 absorbed: int = 80, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The best phrases of each language, by how often their words stand together rather than apart.

    A phrase that occurs ``a`` times is cut in two where ``a / (l + r)`` is
    lowest, with ``l`` and ``r`` the counts of its parts; ``score`` is that
    ratio in two-millionths, rounded down. Phrases of which a longer one covers
    ``absorbed`` percent of all occurrences are left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``; ties go to the more frequent phrase, then by spelling.
    """
    every, sizes = frequent_phrases(docs, min_count, max_length, trie_phrases)
    phrases = every.filter("length > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    counts = lambda name, n: every.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    exact = F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(19)) div (cast(l as decimal(19)) + r)")
    scored = cut.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
    inside = phrases.filter(F.size("words") > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("k")).select(
        "lang", "a", "words", "k", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("k") + 1)).alias("at")).groupBy(
        "lang", part(F.col("at"), F.col("k")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = scored.join(inside, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19)") * 100 < F.col("a").cast("decimal(19)") * absorbed))
    ranked = left.select("lang", F.expr("row_number() over (partition by lang order by cut.score desc, a desc, phrase)").alias("rank"),
                         "phrase", "a", "cut.l", "cut.r", "cut.score").filter(F.col("rank") <= per_language)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
