"""What one task of the corpus jobs holds in memory. All texts are made up."""

from __future__ import annotations

import os
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa

from loket.llm import near_duplicates, packing


def made_up_texts(count: int, words: int) -> pa.Array:
    numbers = np.random.default_rng(5).integers(0, 50_000, (count, words))
    return pa.array([" ".join(map("w{}".format, row)) for row in numbers.tolist()])


def peak_mb(job) -> float:
    tracemalloc.start()
    try:
        job()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_marks_of_a_large_batch_are_passed_on_in_parts():
    texts = made_up_texts(6000, 500)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], names=["node", "text"])
    top, parts = near_duplicates._classes(Fraction(4, 5))
    common = np.zeros(1 << 22, np.uint8)
    found = []

    def scan():
        for rows in near_duplicates._marked(iter([batch]), 5, top, parts, common):
            found.append((rows.column("kind")[0].as_py() if len(rows) else None, len(rows)))

    assert peak_mb(scan) < 100
    assert sum(n for kind, n in found if kind == 0) == len(texts)
    assert max(n for kind, n in found if kind == 1) < 700_000 < sum(n for kind, n in found if kind == 1)


def test_texts_packed_together_are_encoded_in_parts():
    texts = made_up_texts(600, 500)
    tokens = packing.PieceTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    block, = packing.blocks(texts, 1 << 22)
    ids, first = tokens.encode(block)
    own, begins = packing.encode_in_parts(tokens, texts)
    assert (own == ids).all() and (begins == first).all()
    assert peak_mb(lambda: packing.encode_in_parts(tokens, texts)) < peak_mb(lambda: tokens.encode(block)) / 2
