"""Prepares a training corpus: quality, toxicity, near duplicates, benchmark text, source weights.

Each stage takes the documents that the stage before kept and returns those
that it keeps, with all their columns; each result is written as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm.decontamination import without_benchmark_text
from tickflow.llm.mixing import mixed_documents
from tickflow.llm.near_duplicates import without_near_duplicates
from tickflow.llm.quality import good_documents
from tickflow.llm.storage import stored, table
from tickflow.llm.toxicity import harmless_documents


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts whose perplexity is unlike that of trusted ones."""
    return good_documents(docs, table(spark, sf_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are likelier toxic than not."""
    return harmless_documents(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles overlap by 80 % or more."""
    return without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of the benchmark."""
    return without_benchmark_text(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes whole documents, some repeatedly, until sources have their share of words."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
