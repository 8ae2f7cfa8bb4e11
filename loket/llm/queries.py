"""The corpus jobs over a folder of tables, each with its settings and the columns it reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loket.llm import (collocations, decontamination, exact_dedup, filter_audit, license_scan, near_duplicates, packing, quality_model,
                       quality_rules, sharding, substring_dedup, url_filter)
from loket.sources.snapshots import history_base
from loket.sources.tables import table_path

# Hosts, or parts of them, that are judged by rule.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 40
GOOD_SCORE = 0.7


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _held_out() -> Column:
    """A quarter of all documents, by id, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones that aren't held out."""
    labels = _table(spark, root, "labels").filter(~_held_out())
    scored = quality_model.score_quality(_table(spark, root, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into shards of nearly equal bytes, by a slot map that later runs over the same folder go on with."""
    placed = sharding.assign_shards(_table(spark, root, "documents"), SHARDS, map_folder=f"{history_base(spark, root, 'documents')}/slot_map")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    hits = decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                       decontamination.contaminated().alias("contaminated"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    packed = packing.pack_documents(_table(spark, root, "documents"))
    return packed.select("doc_id", "start", "length", packing.ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the passages that an earlier document has as well."""
    return substring_dedup.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))


def documents_by_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The counts behind the quality rules, and which documents pass them and their host's record."""
    judged = quality_rules.judge_documents(_table(spark, root, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to block by their URL."""
    judged = url_filter.judge_urls(_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licences each document names or carries."""
    found = license_scan.scan_licenses(_table(spark, root, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named, firsts = F.transform("mentions", lambda m: m["license"]), F.transform("mentions", lambda m: m["first"])
    return found.select("doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"), F.array_min(firsts).alias("first_word"),
                        F.array_max(firsts).alias("last_word"), joined(named).alias("base_labels"),
                        joined(F.concat(named, F.transform("texts", lambda t: t["license"]))).alias("labels"), "score")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Documents in classes of near duplicates: nine tenths of the three-word shingles in common."""
    return near_duplicates.duplicate_classes(_table(spark, root, "documents"), words_per_shingle=3, threshold=0.9)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each language, under every order in which they can run."""
    return filter_audit.filter_interactions(_table(spark, root, "documents").select("doc_id", "lang", "text"), _table(spark, root, "labels"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of all documents with exactly the same text stays: the newest, that with the largest id."""
    return exact_dedup.mark_copies(_table(spark, root, "documents"), keep="largest")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.collocations(_table(spark, root, "documents").select("lang", "text"))
