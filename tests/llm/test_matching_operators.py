"""Operators that compare texts with each other, against brute force."""

from __future__ import annotations

import random
import re

import pytest

from loket.llm import decontamination, near_duplicates, substring_dedup
from loket.operators.ties import smallest_reachable
from test_text_operators import BLANKS, LETTERS, lowered


def plain_hits(text: str | None, items: list[tuple[int, str | None]]) -> tuple:
    words, hit, found = re.findall(LETTERS, lowered(text or "")), set(), set()
    for item, wording in items:
        own = re.findall(LETTERS, lowered(wording or ""))
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                found.add(str(item))
                hit |= set(range(i, i + size))
    return len(words), len(hit), sorted(found)


def test_benchmark_hits_equal_brute_force(spark, corpus):
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(pick.choice([1, 4, 12, 13, 14, 30, 60])))) for i in range(30)]
    items += [(40, items[5][1]), (41, None), (42, ""), (43, "zz " * 20), (44, "é ß É")]
    rows = list(corpus[0])
    for i in range(200, 320):
        words = [word() for _ in range(pick.randint(0, 60))]
        for _ in range(pick.randint(0, 3)):
            passage = (pick.choice(items)[1] or "").split()
            low = pick.randrange(len(passage) + 1)
            words += [word()] + passage[low : low + pick.choice([12, 13, 14, 60])]
        rows.append((i, ", ".join(words).upper() if i % 3 else " ".join(words)))
    found = decontamination.benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
                                           spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == {i: plain_hits(t, items) for i, t in rows}


def test_decontamination_of_empty_tables(spark, corpus, empty):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.clean_documents(corpus[1], none).count() == len(corpus[0])
    assert decontamination.clean_documents(empty, none).columns == empty.columns


def shingle_set(text: str | None, size: int) -> set:
    words = re.findall(BLANKS, lowered(text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def plain_classes(rows: list[tuple[int, str | None]], size: int, num: int, den: int) -> dict:
    sets, low = {i: shingle_set(t, size) for i, t in rows}, {i: i for i, _ in rows}
    while True:
        before = dict(low)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and len(sets[a] & sets[b]) * den >= len(sets[a] | sets[b]) * num:
                    low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return {i: (len(sets[i]), low[i]) for i in sets}


@pytest.mark.parametrize("members", [512, 5])
@pytest.mark.parametrize("size,threshold,num,den", [(3, 0.9, 9, 10), (5, 0.8, 4, 5)])
def test_duplicate_classes_equal_brute_force(spark, corpus, monkeypatch, members, size, threshold, num, den):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
    pick, rows = random.Random(5), list(corpus[0])
    for _ in range(25):
        base = [f"w{pick.randrange(400)}" for _ in range(pick.choice([1, 3, 5, 9, 12, 20, 40, 80]))]
        for _ in range(pick.choice([1, 2, 12])):
            words = list(base)
            for _ in range(pick.randint(0, len(words) // 12)):
                words[pick.randrange(len(words))] = f"w{pick.randrange(400)}"
            rows.append((1000 + len(rows), " ".join(words)))
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), size, threshold)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == plain_classes(rows, size, num, den)


def test_first_of_each_class_keeps_columns_and_rows_without_id(spark, corpus, empty):
    rows = spark.createDataFrame([(3, "a b c d e f", 1), (2, "a b c d e f", 2), (None, "a b c d e f", 3), (9, None, 4), (8, None, 5)], "doc_id long, text string, n long")
    assert sorted(r["n"] for r in near_duplicates.first_of_each_class(rows).collect()) == [2, 3, 4, 5]
    assert near_duplicates.first_of_each_class(empty).columns == empty.columns


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["smallest"] for r in found} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert len(found) == 63


def test_repeated_passages_stay_once(spark, corpus):
    pick = random.Random(3)
    word = lambda: "".join(pick.choice(["th", "er", "é", "on", "an", "re", "la", "st", "ou"]) for _ in range(pick.randint(1, 5)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages, short = [text(n) for n in (51, 55, 60, 80, 200)], text(30)
    rows = list(corpus[0])
    clean = [i for i, t in rows if i not in (60, 61, 62)]
    for i in range(200, 400):
        parts = [text(pick.randint(5, 120))]
        for _ in range(pick.randint(0, 2)):
            parts += [pick.choice([*passages, short]), text(pick.randint(1, 60))]
        rows.append((i, "\n".join(parts[pick.random() < 0.2 :] or parts)))
    rows.append((500, rows[100][1]))
    table = spark.createDataFrame([*rows, (None, passages[0])], "doc_id long, text string").repartition(6)
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeats(table).collect()}
    before, left = dict(rows), [r["text"] or "" for i, r in found.items() if i is not None]
    for passage in passages:
        assert sum(t.count(passage) for t in left) == 1
    assert sum(t.count(short) for t in left) == sum((t or "").count(short) for i, t in rows if i != 500)
    assert found[500]["text"] == "" and found[None]["text"] == passages[0]
    for i, old in before.items():
        for gone in reversed(found[i]["removed"]):
            old = old[: gone["start"]] + old[gone["start"] + gone["length"] :]
        assert old == found[i]["text"]
        assert i not in clean or not found[i]["removed"]


def test_passages_end_where_the_closest_earlier_copy_does(spark):
    pick = random.Random(8)
    text = lambda n: " ".join("".join(pick.choice("abcdefghij") for _ in range(7)) for _ in range(n))
    rows, passages = [], []
    for k, changed in enumerate((1, 1, 2, 48, 49, 49)):
        passage = text(51).split()
        altered = [*passage[:changed], "altered", *passage[changed + 1 :]]
        passages.append(" ".join(passage))
        rows += [(10 * k + i, f"{text(30)} {' '.join(p)} {text(30)}") for i, p in enumerate((altered, passage, passage))]
    found = {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in enumerate(passages):
        assert [passage in found[10 * k + i] for i in range(3)] == [False, True, False]
        assert len(found[10 * k + 2].split()) == 60
        assert all(found[10 * k + i] == dict(rows)[10 * k + i] for i in range(2))


def test_repeats_in_an_empty_table(empty):
    assert substring_dedup.remove_repeats(empty).collect() == []


def test_passages_within_one_document_and_columns_of_any_name(spark):
    pick = random.Random(12)
    passage = lambda: " ".join("".join(pick.choice("abcdefgh") for _ in range(6)) for _ in range(80))
    shared, own = passage(), passage()
    texts = [f"{shared} between {shared}", f"start {shared} end", f"{own} again {own}"]
    names = ["doc", "lost", "version", "_id", "_version", "_text", "_row", "key", "n"]
    rows = [(i, *range(len(names)), t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", *(f"{n} long" for n in names), "text string"]))
    got = sorted(map(tuple, substring_dedup.remove_repeats(docs).drop("removed").collect()))
    # Only what an earlier document has goes, not what a document repeats of itself.
    assert got == [rows[0], (*rows[1][:-1], "start  end"), rows[2]]
