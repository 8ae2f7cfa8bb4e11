"""Operators that look at one text at a time, against plain versions of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter

from loket.llm import license_scan, quality_model, quality_rules

BLANKS = r"[^\x20\x09-\x0D]+"
LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(BLANKS, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(BLANKS, x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_ones(corpus):
    rows, table = corpus
    got = {r["doc_id"]: tuple(r[c] for c in quality_rules.COUNTS) for r in quality_rules.add_counts(table).collect()}
    assert got == {i: plain_counts(t) for i, t in rows}


def test_hosts_with_a_bad_record_lose_all_documents(spark):
    pick = random.Random(2)
    good = lambda: " ".join(f"w{pick.randrange(10**6)}" for _ in range(60))
    rows = [(i, good() if i % 10 else "short", "fine") for i in range(300)]
    rows += [(1000 + i, good() if i % 10 == 0 else "short", "bad") for i in range(300)]
    rows += [(2000, good(), None), (2001, good(), "new"), (2002, None, "fine"), (2002, None, "fine")]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(judged) == len(rows)
    kept = {r["doc_id"] for r in judged if r["kept"]}
    assert kept == {i for i in range(300) if i % 10} | {2000, 2001}


def test_documents_full_of_symbols_go_from_good_hosts(spark):
    pick = random.Random(5)
    words = lambda end: " ".join(f"w{pick.randrange(10**6)}{end}" for _ in range(60))
    # Made-up junk, spread evenly so that no host has a bad record.
    rows = [(i, words(" ||" if i % 10 == 0 else ""), f"host{i % 3}") for i in range(300)]
    rows.append((300, words("") + "\nsame line" * 3, "host0"))
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert not any(r["host_rejected"] or r["base_failed"] for r in judged)
    assert {r["doc_id"] for r in judged if r["kept"]} == {i for i in range(301) if i % 10} | {300}


def test_rules_pass_empty_tables(empty):
    assert quality_rules.passing_documents(empty).collect() == []
    assert quality_rules.passing_documents(empty).columns == empty.columns


def test_license_mentions_equal_plain_ones(spark, corpus):
    rows = corpus[0] + [
        (500, "Released under the MIT License. See the mit-license, MIT LICENSE and MITlicense."),
        (501, "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not"),
        (502, "licensed under the GNU General Public License, version 3."),
        (503, "released under the terms of the MIT license"), (504, "released under the terms the MIT license"), (505, "Licensed under CC BY-NC 4.0.")]
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        words = re.findall(LETTERS, lowered(text or ""))
        want = {(label, k) for phrase, label in license_scan.MENTIONS.items() for k in range(len(words))
                if words[k : k + len(phrase.split())] == phrase.split()}
        assert found[i]["n_words"] == len(words)
        assert {(m["license"], m["first"]) for m in found[i]["mentions"]} == want
    texts = lambda i: [(t["license"], t["first"], t["length"]) for t in found[i]["texts"]]
    assert texts(500) == [("mit-notice", 0, 5)] and texts(501) == [("apache-2.0", 0, 8)] and texts(502) == [("gpl-3.0", 0, 9)]
    assert texts(503) == [("mit-notice", 0, 8)] and texts(504) == [] and texts(505) == [("cc-by-nc-4.0", 0, 7)]


def test_template_regions():
    automaton = license_scan.Automaton("a b [[c d]] {2} e")
    assert automaton.match(iter("a b e".split())) == 3
    assert automaton.match(iter("a b c d x y e z".split())) == 7
    assert automaton.match(iter("a b c x y e".split())) is None


def test_model_separates_held_out_junk(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 8)))
    clean = lambda: ". ".join(" ".join(word() for _ in range(8)).capitalize() for _ in range(8))
    junk = lambda: pick.choice([lambda: " ".join(word() + "***" for _ in range(60)), lambda: "BUY NOW!! " * 30, lambda: " | ".join(word() for _ in range(60))])()
    rows = [(i, junk() if i % 4 == 0 else clean()) for i in range(800)] + [(900, None), (900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(500, None)], "doc_id long, quality int")
    scores = quality_model.score_quality(docs, labels).collect()
    assert len(scores) == len(rows) and all(0 <= r["score"] <= 1 for r in scores)
    right = [(r["score"] > 0.5) == (r["doc_id"] % 4 > 0) for r in scores if 400 <= r["doc_id"] < 800]
    assert sum(right) / len(right) > 0.97


def test_model_without_labels_is_constant(spark, corpus, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality_model.score_quality(corpus[1], labels).collect()} == {0.5}
    assert quality_model.score_quality(empty, labels).collect() == []
