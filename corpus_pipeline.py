"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before wrote, so a failed run can go on from
the last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loket.llm import decontamination, near_duplicates, packing, quality_rules, substring_dedup
from loket.operators.common import settle
from loket.sources.tables import table_path


def drop_failing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, and whose host does."""
    return quality_rules.passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.first_of_each_class(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return substring_dedup.remove_repeats(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    return decontamination.clean_documents(docs, spark.read.parquet(table_path(root, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 4096 tokens, as pieces of documents in their order."""
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_failing),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", drop_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
