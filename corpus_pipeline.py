"""From raw documents to a training mixture, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage
before it kept.  :func:`run` writes each stage's result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import decontamination, exact_dedup, mixing, near_duplicates, toxicity
from logweave.llm.queries import MIXTURE, source_tree
from logweave.llm.tables import keep, read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the labelled ones does not find toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), F.lit(False))
    return toxicity.drop_toxic(docs, model)


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of similar texts."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def training_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target proportions of domains, languages and sources, with their epoch."""
    return mixing.mix(docs, source_tree(), MIXTURE)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact dedup", without_exact_copies),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("mixing", training_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
