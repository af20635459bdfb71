"""Preparing a training corpus: clean, deduplicate, decontaminate and mix documents.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps, in all
their columns. ``run`` writes each stage's result before the next one reads it, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelens.llm import decontamination, exact_dedup, mixing, near_duplicates, toxicity
from farelens.session import settled
from farelens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels table, doesn't reject."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    learnt = docs.where(~toxicity.held_out()).select("doc_id", "text").join(labels, "doc_id")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(learnt), drop_toxic=True)
    return scored.select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that differs in white space at most."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by similar wording."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.find_benchmark_passages(docs, benchmark, drop_contaminated=True).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in an order that interleaves the sources, small ones more often than their share."""
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, tables_dir), name)
    return docs
