"""Quality rules applied to documents and to the hosts they come from.

Each document is measured and held against simple rules. The failures are
counted per host, and each host's failure rate is drawn towards the rate of
all hosts with a beta prior estimated from the hosts themselves, so that a
host with three documents is not condemned by two of them. A host whose rate
stays above the limit loses all its documents. From every other host go the
documents that are too short, repeat themselves or are full of symbols.
Repeated lines count against the host alone: good lists and tables have them too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loket.llm.texts import NOT_BLANK, Block, Hasher, blocks, mix, windows, words
from loket.operators.common import broadcast_if_small, settle

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUPLICATE_LINES = 0.3
HOST_LIMIT = 0.5
# Documents that the prior may count for at most.
STRONGEST_PRIOR = 1000.0
# Rejected hosts up to this number are sent to every executor; more are joined by a shuffle.
BROADCAST_HOSTS = 200_000

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def _repeated(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own text, and whether this is a later occurrence."""
    own = mix(key + text.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    _, first, back, count = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(key), bool)
    later[first] = False
    return count[back], later


def measure(block: Block) -> dict[str, np.ndarray]:
    """The counts of every text of a block."""
    hasher = Hasher(block, lower=False)
    found = words(block, NOT_BLANK, hasher=hasher)
    inside = NOT_BLANK[block.data]
    out = {
        "n_words": np.diff(found.first),
        "word_chars": block.sums(inside & ((block.data & 0xC0) != 0x80)),
        "n_symbols": block.sums(_SYMBOL[block.data]),
    }
    breaks = np.flatnonzero(block.data == 10)
    start = np.union1d(block.offsets[:-1], breaks + 1)
    start = start[start < len(block.data)]
    end = np.minimum(np.append(start[1:], len(block.data)), np.append(breaks, len(block.data))[np.searchsorted(breaks, start)])
    text = np.searchsorted(block.offsets, start, "right") - 1
    filled = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    text = text[filled]
    _, later = _repeated(text, hasher.spans(start[filled], end[filled]))
    out["n_lines"] = np.bincount(text, minlength=len(block))
    out["n_dup_lines"] = np.bincount(text[later], minlength=len(block))
    at, key = windows(found, 3)
    times, _ = _repeated(found.text[at], key)
    covered = np.zeros(len(found.key), bool)
    for j in range(3):
        covered[at[times > 1] + j] = True
    out["n_repeat_words"] = np.bincount(found.text[covered], minlength=len(block))
    return out


def add_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of ``COUNTS``; columns of those names are replaced."""
    kept = docs.drop(*COUNTS)
    schema = StructType(kept.schema.fields + [StructField(c, LongType()) for c in COUNTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(b) for b in blocks(batch.column(text))]
            counts = [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.int64()) for c in COUNTS]
            yield pa.RecordBatch.from_arrays([*batch.columns, *counts], names=[*batch.schema.names, *COUNTS])

    return kept.mapInArrow(run, schema)


def base_failed() -> Column:
    """Too short, or more than half of its words in repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > F.col("n_words") * MAX_REPEATED_SHARE)


def symbols_failed() -> Column:
    """More than one symbol to two words."""
    return F.col("n_symbols") > F.col("n_words") * MAX_SYMBOLS_PER_WORD


def failures() -> dict[str, Column]:
    """The rules whose failures are counted per host."""
    return {
        "base": base_failed(),
        "symbols": symbols_failed(),
        "lines": F.col("n_dup_lines") > F.col("n_lines") * MAX_DUPLICATE_LINES,
    }


def host_verdicts(counted: DataFrame, host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """One row per host: documents, shrunken failure rate of each rule, and ``host_rejected``.

    The prior of a rule is the beta distribution with the mean and variance
    of the hosts' own rates, weighted by their documents; where the hosts
    do not differ, it counts as much as ``STRONGEST_PRIOR`` documents.
    """
    rules = failures()
    hosts = settle(counted.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("host_docs"), *[F.sum(c.cast("long")).alias(f"{r}_failed") for r, c in rules.items()]))
    n = F.col("host_docs")
    mean = {r: F.sum(f"{r}_failed") / F.sum(n) for r in rules}
    priors = hosts.agg(*[mean[r].alias(f"{r}_mean") for r in rules],
                       *[(F.sum(F.pow(F.col(f"{r}_failed"), 2) / n) / F.sum(n) - F.pow(mean[r], 2)).alias(f"{r}_var") for r in rules])
    prior = priors.first()
    for r in rules:
        m, v = prior[f"{r}_mean"] or 0.0, prior[f"{r}_var"] or 0.0
        strength = min(STRONGEST_PRIOR, max(1.0, m * (1 - m) / v - 1)) if v > 0 else STRONGEST_PRIOR
        hosts = hosts.withColumn(f"{r}_rate", (F.col(f"{r}_failed") + strength * m) / (n + strength))
    return hosts.select("host", "host_docs", *[f"{r}_rate" for r in rules],
                        (F.greatest(*[F.col(f"{r}_rate") for r in rules]) > limit).alias("host_rejected"))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source", limit: float = HOST_LIMIT) -> DataFrame:
    """``docs`` with its counts, ``base_failed``, ``symbols_failed``, ``host_rejected`` and ``kept``.

    Every row comes back once: repeated rows are judged alike, a null text has
    no words and fails, and documents without a host are judged as one host.
    The texts are measured twice, once for the hosts and once for the result,
    which is cheaper than shuffling or storing them.
    """
    added = ("base_failed", "symbols_failed", "host_rejected", "kept")
    docs = docs.drop(*added)
    verdicts = host_verdicts(add_counts(docs.select(text, host), text), host, limit)
    bad = verdicts.filter("host_rejected").select(F.coalesce(F.concat(F.lit("="), "host"), F.lit("")).alias("_host"), F.lit(True).alias("_bad"))
    bad = broadcast_if_small(settle(bad), BROADCAST_HOSTS)
    counted = add_counts(docs, text).withColumn("_host", F.coalesce(F.concat(F.lit("="), F.col(host)), F.lit("")))
    judged = counted.join(bad, "_host", "left")
    failed, symbols = base_failed(), symbols_failed()
    rejected = F.coalesce("_bad", F.lit(False))
    return judged.select(*docs.drop(*COUNTS).columns, *COUNTS, failed.alias("base_failed"), symbols.alias("symbols_failed"),
                         rejected.alias("host_rejected"), (~failed & ~symbols & ~rejected).alias("kept"))


def passing_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge_documents(docs, **options).filter("kept").select(*docs.columns)
