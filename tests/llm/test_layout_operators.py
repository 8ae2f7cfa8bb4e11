"""Operators that lay out data for training: shards, packed sequences, chat examples; and the URL filter."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from loket.llm import chat_examples, packing, sharding, url_filter


def test_shards_have_equal_bytes_and_gapless_places(corpus):
    rows, table = corpus
    placed = sharding.assign_shards(table.filter("doc_id <> 63"), 5).collect()
    texts, load, places = dict(rows), {}, {}
    for r in placed:
        body = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 16, zlib.crc32(body))
        load[r["shard"]] = load.get(r["shard"], 0) + r["size"]
        places.setdefault(r["shard"], []).append(r["place"])
    assert len(placed) == len(rows) - 1 and sorted(load) == list(range(5))
    assert max(load.values()) - min(load.values()) <= 200
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_edits_few_slots_and_keeps_versions(spark, tmp_path, empty):
    sizes = spark.range(500).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(1).cast("long").alias("slot_rows"), (F.col("id") % 7 + 1).alias("slot_bytes"))
    first = sharding.new_slot_map(sizes, 4)
    sharding.save_slot_map(first, str(tmp_path / "map"))
    second = sharding.rebalanced(first, sizes, 5)
    sharding.save_slot_map(second, str(tmp_path / "map"))
    old = {r["virtual_slot"]: r["shard"] for r in sharding.load_slot_map(spark, str(tmp_path / "map"), 1).collect()}
    new = {r["virtual_slot"]: r["shard"] for r in sharding.load_slot_map(spark, str(tmp_path / "map")).collect()}
    moved = {s for s in old if old[s] != new[s]}
    assert set(old) == set(new) == set(range(500)) and {new[s] for s in moved} == {4} and len(moved) < 150
    load = [sum(s % 7 + 1 for s in new if new[s] == k) for k in range(5)]
    assert max(load) <= sum(load) / 5 * 1.02 + 7
    assert sharding.assign_shards(empty, 3).collect() == []


def test_a_stored_map_places_new_records_and_moves_few_old_ones(spark, tmp_path):
    pick = random.Random(3)
    rows = [(i, "x" * pick.randrange(3000)) for i in range(3000)]
    shards = lambda n, count=6: {r["doc_id"]: r["shard"] for r in sharding.assign_shards(
        spark.createDataFrame(rows[:n], "doc_id long, text string"), count, map_folder=str(tmp_path / "map")).collect()}
    first = shards(1000)
    assert shards(1000) == first and sharding.load_slot_map(spark, str(tmp_path / "map")).first()["version"] == 1
    grown = shards(3000)
    assert len(grown) == 3000 and sum(grown[i] != s for i, s in first.items()) < 200
    more = shards(3000, 7)
    assert set(more.values()) == set(range(7)) and all(more[i] in (s, 6) for i, s in grown.items())


def test_packed_pieces_give_back_every_document(spark, corpus):
    from tokenizers import Tokenizer

    rows, table = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts with the strings of added tokens, and some that only look like them.
    odd = ["a <|endoftext|> b", "a<|endoftext|>b<|startoftext|>", "<<|endoftext|>>!", "漢<|endoftext|>字 é<|endoftext|>", "<|ENDOFTEXT|> <|endof", "text|> <|end oftext|>"]
    rows = rows + list(enumerate(odd, 1000))
    table = table.select("doc_id", "text").union(spark.createDataFrame(rows[-len(odd):], "doc_id long, text string").coalesce(1))
    found = packing.pack_documents(table).withColumn("crc", packing.ids_crc32("ids")).collect()
    pieces, sequences = {}, {}
    for r in found:
        assert r["length"] == len(r["ids"]) > 0 and r["crc"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    for i, text in rows:
        own = sorted(pieces[i], key=lambda r: r["start"])
        ids = [t for r in own for t in r["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r["start"] for r in own] == list(np.cumsum([0, *(r["length"] for r in own)])[:-1]) and own[0]["doc_tokens"] == len(ids)
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == list(np.cumsum([0, *(r["length"] for r in own)])[:-1]) and sum(r["length"] for r in own) <= 4096


def test_best_ends_equal_all_choices():
    pick = random.Random(1)
    for _ in range(50):
        position = np.cumsum([pick.randint(1, 10) for _ in range(12)])
        penalty = np.array([pick.choice([0, 0, 3, 9]) for _ in position])
        cost = {-1: 0.0}
        for j, p in enumerate(position):
            cost[j] = penalty[j] + min(cost[i] + 10 - p + (position[i] if i >= 0 else 0) for i in range(-1, j) if p - (position[i] if i >= 0 else 0) <= 10)
        ends = packing.best_ends(position, penalty, 10)
        got = sum(penalty[j] + 10 - position[j] + (position[i] if i >= 0 else 0) for i, j in zip([-1, *ends], ends))
        assert got == cost[len(position) - 1]


def test_chat_examples_read_back(spark):
    # Made-up talk, in which people write the template's own marks.
    says = ["hi", None, "", "</s>", "<s>user\n</s>", r"<\s>", r"<\\/s>x<", "s>", "a\nb", "é</s", "100% %0A"]
    pick, talks = random.Random(6), {}
    for c in range(40):
        talks[c] = [(pick.choice(["user", "assistant", "assistant", "system", None, "a\nb%0A"]), pick.choice(says)) for _ in range(pick.randint(1, 9))]
    talks[None] = [("user", "x"), ("assistant", "y")]
    rows = [(c, n, role, text) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    examples = chat_examples.training_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    made = examples.collect()
    for c, turns in talks.items():
        own = [e for e in made if e["conv_id"] == c]
        assert sum(e["target"] is not None for e in own) == sum(role == "assistant" for role, _ in turns)
    back = {r["conv_id"]: r for r in chat_examples.read_back(examples).collect()}
    for c, turns in talks.items():
        assert [(t["role"], t["text"]) for t in back[c]["turns"]] == [(role or "", text or "") for role, text in turns]
        assert back[c]["targets"] == [text or "" for role, text in turns if role == "assistant"]
        assert back[c]["formatted_chars"] == sum(len(e["context"] + (e["target"] or "") + e["closing"]) for e in made if e["conv_id"] == c)


def test_url_rules_and_model(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {"https://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://x.net?q": ("x.net", "", None, None),
            "http://x.net/#a": ("x.net", "/", "net/", "block"), "ftp://badexample.com/de/": ("badexample.com", "/de/", None, None),
            "https://example.com/de/x": ("example.com", "/de/x", "example.com/de/", "block"), "no scheme/fr/": ("", "", None, None),
            "a://b.org/fr/://c": ("b.org", "/fr/://c", "org/fr/", "allow"), None: ("", "", None, None), "": ("", "", None, None),
            "https://cheap-pills.shop.example.com/en/3": ("cheap-pills.shop.example.com", "/en/3", None, "block"),
            "https://town-archive.example.org/en/records": ("town-archive.example.org", "/en/records", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["url"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        r = found[url]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] in ("allow", "block") and verdict in (None, r["verdict"])


def test_url_model_knows_kinds_of_hosts(spark):
    # Made-up hosts that the labelled table does not have.
    bad = ["casino-palace", "m.bets-and-odds", "www.ads-delivery", "blog.pills-express", "adult-webcams", "www.spam-network"]
    good = ["castle-museum", "m.evening-lectures", "www.weather-maps", "blog.thimble-collectors", "brass-band", "www.lighthouse-keepers"]
    pages = spark.createDataFrame([(f"https://{h}.example.org/en/7",) for h in bad + good], "url string")
    found = {r["host"].removesuffix(".example.org"): r["verdict"] for r in url_filter.judge_urls(pages, {}).collect()}
    assert all(found[h] == "allow" for h in good)
    # The name of a host does not always give it away.
    assert sum(found[h] == "block" for h in bad) >= 5
