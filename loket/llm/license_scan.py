"""Finding licences in documents by templates with optional and replaceable regions.

A template is a licence's wording in words. ``[[ ... ]]`` may be left out, and
``{n}`` stands for up to n words of any kind, such as a holder's name. Each
template is compiled into an automaton over words. It starts wherever the
template's first words stand, and accepts only if all other words of the
template follow exactly. Plain mentions of a licence's name are found too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loket.llm.texts import ALPHANUMERIC, blocks, windows, words

# Names whose every mention counts, and the licence each one means.
MENTIONS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Wording of common licences and of the notices that refer to them.
TEMPLATES = {
    "apache-2.0": """licensed under the apache license version 2 0 [[the license you may not use this file except in compliance with the
        license you may obtain a copy of the license at {12} unless required by applicable law or agreed to in writing software distributed
        under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied]]""",
    "mit-notice": "released under [[the terms of]] the mit license",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
        files the software to deal in the software without restriction including without limitation the rights to use copy modify merge
        publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so
        subject to the following conditions the above copyright notice and this permission notice [[including the next paragraph]] shall be
        included in all copies or substantial portions of the software""",
    "gpl-3.0": "licensed under [[the terms of]] the gnu general public license [[as published by the free software foundation]] version 3",
    "gpl-2.0": "licensed under [[the terms of]] the gnu general public license [[as published by the free software foundation]] version 2",
    "gpl-or-later": """this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
        as published by the free software foundation either version {1} of the license or at your option any later version""",
    "bsd": """redistribution and use in source and binary forms with or without modification are permitted provided that the following
        conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of conditions and the
        following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the
        following disclaimer in the documentation and or other materials provided with the distribution""",
    "isc": """permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is hereby granted provided
        that the above copyright notice and this permission notice appear in all copies""",
    "cc-by-nc-4.0": "licensed under [[a]] [[creative commons]] cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under [[a]] [[creative commons]] cc by sa 4 0",
    "cc-by-4.0": "licensed under [[a]] [[creative commons]] cc by 4 0",
}
# Every template begins with this many words that can't be left out.
ANCHOR = 2


class Automaton:
    """States are places in the template; ``steps`` has the word that leads on, None for any word."""

    def __init__(self, template: str):
        self.steps: list[tuple[str | None, int]] = []
        self.free: dict[int, list[int]] = {}  # moves that take no word
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|\{\d+\}|\w+", template):
            if part == "[[":
                opened.append(len(self.steps))
            elif part == "]]":
                self.free.setdefault(opened.pop(), []).append(len(self.steps))
            elif part[0] == "{":
                first, n = len(self.steps), int(part[1:-1])
                self.steps += [(None, first + i + 1) for i in range(n)]
                for i in range(n):
                    self.free.setdefault(first + i, []).append(first + n)
            else:
                self.steps.append((part, len(self.steps) + 1))
        self.end = len(self.steps)

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for to in self.free.get(todo.pop(), ()):
                if to not in states:
                    states.add(to)
                    todo.append(to)
        return states

    def match(self, tokens: Iterator[str]) -> int | None:
        """The most words from the first on that the template accepts, or None."""
        states, taken, found = self._reach({0}), 0, None
        for token in tokens:
            states = self._reach({self.steps[s][1] for s in states if s < self.end and self.steps[s][0] in (None, token)})
            taken += 1
            if self.end in states:
                found = taken
            if not states - {self.end}:
                break
        return found


def _phrase_key(phrase: str) -> np.uint64:
    block = next(blocks(pa.array([phrase])))
    return windows(words(block, ALPHANUMERIC), len(phrase.split()))[1][0]


@cache
def _compiled() -> tuple[list[tuple[str, int, np.uint64]], list[tuple[str, np.uint64, Automaton]]]:
    mentions = [(label, len(p.split()), _phrase_key(p)) for p, label in MENTIONS.items()]
    return mentions, [(label, _phrase_key(" ".join(t.split()[:ANCHOR])), Automaton(t)) for label, t in TEMPLATES.items()]


_PLACES = "array<struct<license:string,first:long,length:long>>"


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``mentions``, ``texts`` and ``score`` of every row.

    ``mentions`` lists every place where a licence's name stands, ``texts`` every
    place where a template's whole wording does: licence, first word (from 0)
    and length in words. Words are runs of letters and digits, with A-Z
    lower-cased. ``score`` is 1 where a template fits, 0.5 where there are only
    mentions, else 0. A null text has no words; repeated rows come back alike.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mentions, templates = _compiled()
        place = pa.list_(pa.struct([("license", pa.string()), ("first", pa.int64()), ("length", pa.int64())]))
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = words(block, ALPHANUMERIC)
                named, worded = [[] for _ in range(len(block))], [[] for _ in range(len(block))]
                by_size = {n: windows(found, n) for n in {ANCHOR, *(n for _, n, _ in mentions)}}

                def places(size: int, key: np.uint64) -> Iterator[tuple[int, int, int]]:
                    at, keys = by_size[size]
                    for i in at[keys == key].tolist():
                        t = int(found.text[i])
                        yield i, t, i - int(found.first[t])

                for label, size, key in mentions:
                    for _, t, first in places(size, key):
                        named[t].append({"license": label, "first": first, "length": size})
                for label, key, automaton in templates:
                    for i, t, first in places(ANCHOR, key):
                        rest = range(i, int(found.first[t + 1]))
                        length = automaton.match(block.data[found.start[j] : found.end[j]].tobytes().decode().lower() for j in rest)
                        if length:
                            worded[t].append({"license": label, "first": first, "length": length})
                score = [1.0 if w else 0.5 if m else 0.0 for m, w in zip(named, worded)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows.start : block.rows.stop], pa.array(np.diff(found.first), pa.int64()),
                     pa.array(named, place), pa.array(worded, place), pa.array(score)],
                    names=["doc_id", "n_words", "mentions", "texts", "score"])

    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, n_words long, mentions {_PLACES}, texts {_PLACES}, score double")
