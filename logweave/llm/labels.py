"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int, seed: int = 0) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents that are not held out, drawn by hash.

    Documents without a label or with a null one are left out, and of repeated ids one row
    is taken, so that copies of a label don't multiply a text.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).select("text", "label")
