"""Filter interactions, phrase counts and exact copies, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from loket.llm import collocations, exact_dedup, filter_audit
from loket.llm.phrase_trie import PhraseTrie
from test_text_operators import BLANKS, lowered


def plain_phrases(rows: list[tuple], min_count: int, keep: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in candidates.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if not any(100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:keep], 1)]
    return sorted(out)


def made_up_speech(pick: random.Random) -> list[tuple]:
    """Made-up texts of few words, so that many phrases repeat, and odd rows."""
    vocabulary = ["ab", "Ab", "c", "dé", "漢", "e-f", "g'", "|", "hh"]
    rows = []
    for i in range(150):
        text = "".join(pick.choice(vocabulary) + pick.choice([" ", " ", " ", "\t", ", ", "\n", "  ", " c dé "]) for _ in range(pick.choice([0, 1, 5, 60])))
        rows.append((pick.choice(["en", "en", "fr", None]), text))
    return rows + [(None, None), ("en", ""), ("en", "ab c dé " * 3000), ("xx", "rare words")]


@pytest.mark.parametrize("trie_phrases", [1000, 5])
def test_collocations_equal_brute_force(spark, trie_phrases):
    rows = made_up_speech(random.Random(4))
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "lang string, text string, n int, phrase string").repartition(3)
    got = collocations.collocations(docs, min_count=8, per_language=25, trie_phrases=trie_phrases).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, 8, 25)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_trie_finds_exactly_its_phrases():
    pick = np.random.default_rng(3)
    text = pick.zipf(1.3, 60000).astype(np.uint64) % 5000
    starts = np.arange(len(text) - 2)
    windows = np.stack([text[starts + i] for i in range(2)], 1)
    phrases = np.unique(windows[::3], axis=0)
    trie = PhraseTrie(phrases)
    at, row = trie.find(text, starts)
    assert (phrases[row] == windows[at]).all()
    held = set(map(tuple, phrases.tolist()))
    assert set(at.tolist()) == {i for i, w in enumerate(windows.tolist()) if tuple(w) in held}


def plain_audit(rows: list[tuple], labels: dict) -> dict:
    """Runs the filters one after the other, for every order."""
    seen, failing = {}, []
    for doc_id, lang, text in sorted(rows):
        text = text or ""
        words = re.findall(BLANKS, text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen[text] = True
        failing.append((lang or "", {k for k, v in fails.items() if v}, *labels.get(doc_id, (0, 0))))
    out = {}
    for part in {f[0] for f in failing}:
        shapley, mine = Counter(), [f for f in failing if f[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = list(mine)
            for step, name in enumerate(order, 1):
                lost = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                out[part, order, step] = [len(left), len(lost), sum(name in f[1] for f in mine) - len(lost), sum(f[1] == {name} for f in mine),
                                          sum(f[2] == 1 for f in lost), sum(f[3] == 1 for f in lost)]
                shapley[name] += len(lost)
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_interactions_equal_single_runs(spark):
    pick = random.Random(7)
    word = lambda: "".join(pick.choice("abcdefgABC") if pick.random() < 0.3 else pick.choice("hijklm") for _ in range(4))
    texts = [pick.choice([" ", "\n"]).join(word() for _ in range(pick.choice([5, 99, 100, 130]))) + pick.choice(["", "", " | "]) for _ in range(40)]
    texts += ["same " * 120, "  x", "", None]
    rows = [(i, pick.choice(["en", "fr", None, ""]), pick.choice(texts)) for i in range(400)]
    labels = {i: (pick.randrange(2), pick.randrange(2)) for i in range(0, 500, 3)}
    docs = spark.createDataFrame([(*r, True, "k") for r in rows], "doc_id long, lang string, text string, good boolean, content string").repartition(4)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(docs, marks).collect()
    assert len(got) == 3 * 600
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in filter_audit.COUNTS) for r in got} == plain_audit(rows, labels)
    assert filter_audit.filter_interactions(docs.limit(0), marks).collect() == []


def test_repeated_ids_and_rows_without_id_count_once(spark):
    docs = spark.createDataFrame([(None, "x"), (None, "x"), (1, "y"), (1, "y"), (2, "y")], "doc_id long, text string").selectExpr("*", "'en' lang")
    masks = filter_audit.count_masks(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect()
    assert sum(r["n"] for r in masks) == 5 and sum(r["n"] for r in masks if not r["mask"] & 16) == 2


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_equal_brute_force(spark, corpus, monkeypatch, keep):
    rows = corpus[0] + [(500 + i, "copied") for i in range(40)] + [(600, "cop"), (601, "copier"), (602, "copied "), (None, "copied"), (None, "only here")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    choose = min if keep == "smallest" else max
    expected = Counter()
    for text, ids in groups.items():
        best = choose((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[i, best, len(ids), i == best, hashlib.sha256(text.encode()).hexdigest()] += 1
    docs = spark.createDataFrame([(i, t, 9, "o") for i, t in rows], "doc_id long, text string, row int, owner string").repartition(3)
    assert Counter(map(tuple, exact_dedup.mark_copies(docs, keep).collect())) == expected
    assert exact_dedup.mark_copies(docs.limit(0), keep).collect() == []


def test_of_rows_that_repeat_an_id_one_stays(spark):
    docs = spark.createDataFrame([("b", "t"), ("b", "t"), ("a", "t"), ("c", None)], "doc_id string, text string")
    got = exact_dedup.mark_copies(docs, "largest").collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == [("a", "b", 3), ("b", "b", 3), ("b", "b", 3), ("c", "c", 1)]
    assert sum(r["kept"] for r in got) == 2


def test_ordered_trie_frees_what_is_complete():
    trie, found = exact_dedup.PrefixTrie(ordered=True), []
    pick = random.Random(1)
    texts = sorted(bytes(pick.choice(b"ab\xff") for _ in range(pick.randrange(9))) for _ in range(3000))
    for i, text in enumerate(texts):
        trie.insert(text).add((i, i), 1, False)
        found += [node.copies for node in trie.take_complete()]
        held = [trie.root]
        for node in held:
            held += node.children.values()
        assert len(held) <= 10
    trie.complete.append(trie.root)
    found += [node.copies for node in trie.take_complete()]
    assert sorted(found) == sorted(Counter(texts).values())
