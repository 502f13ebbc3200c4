"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import decontamination, exact_dedup, importance, lexical_search, license_rules, mixing, near_duplicates, packing, quality, repeated_passages, toxicity, url_rules
from logweave.llm.labels import fold
from logweave.llm.tables import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that benchmark passages cover, with a digest of the items' ids."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays."""
    return exact_dedup.copy_groups(read_table(spark, data_dir, "documents"))


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of texts that share most of their five-word sequences."""
    return near_duplicates.similarity_classes(read_table(spark, data_dir, "documents"))


#: Hosts and paths that the page filter allows or blocks.
PAGE_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, and by which rule."""
    return url_rules.judge_pages(read_table(spark, data_dir, "pages"), PAGE_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return license_rules.find_licenses(read_table(spark, data_dir, "documents"))


#: Target weights of the training mixture; all languages that are not listed share the last one.
MIXTURE = {
    "domain": {"crawl": 0.4, "forums": 0.1, "news": 0.2, "books": 0.3},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, None: 0.05},
}


def source_tree() -> dict[str, Column]:
    """Domain, language and source of a document; sources are numbered by domain, five each."""
    number = F.regexp_extract("source", "(\\d+)$", 1).try_cast("int")
    domain = F.when(number < 5, "crawl").when(number < 10, "forums").when(number < 15, "news").otherwise("books")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the training mixture, once for each epoch that takes them."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"), source_tree(), MIXTURE)
    return mixed.select("doc_id", "lang", "source", "epoch", mixing.count_tokens(F.col("text")).alias("n_tokens"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document earlier ones hold too, with a digest of the rest."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document; a third of them takes no part in the fitting."""
    documents, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    model = quality.fit_quality(documents, read_table(spark, data_dir, "labels"), held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document; a quarter of them takes no part in the fitting."""
    documents, held_out = read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels"), held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents, at least 20 words long, drawn for their likeness to the benchmark's texts."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighed = importance.weigh(documents, read_table(spark, data_dir, "benchmark")).drop("text")
    return importance.draw(weighed, seed=2024).select("doc_id", "n_features", "weight", "score", "rank")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of a document lies in sequences of 2048 tokens, with a checksum of its token ids.

    ``tokenizer_dir`` holds the tokenizer's file and defaults to the variable TOKENIZER_DIR.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), file)
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark item."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"))
