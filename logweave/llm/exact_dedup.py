"""Exact deduplication with a Bloom filter of repeated hashes.

The first pass counts, for every text, a few cells of a Bloom filter and keeps the
cells hit more than once.  The second pass looks each text up: one with a cell hit only
once cannot have a copy and passes straight through.  Only the others, copies
and a few false positives, are shuffled and grouped by their full SHA-256.

The filter never exceeds ``max_filter_bits``, whatever the number of rows.  A full
filter lets more texts into the shuffle but never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import join_groups, keep

_BLOCK_BITS = 32_768  # of one value of bitmap_construct_agg
_BITS_PER_ROW = 16
_CELLS = 2


def normalized_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text without its ASCII whitespace; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", "").cast("binary"), 256)


def _cells(digest: Column, blocks: int) -> tuple[Column, Column]:
    """The filter block of a digest, and its cells in that block."""
    h = F.xxhash64(digest)
    cells = [F.shiftrightunsigned(h, 15 * i).bitwiseAND(_BLOCK_BITS - 1).cast("long") for i in range(1, _CELLS + 1)]
    return F.pmod(F.xxhash64(digest, F.lit("block")), F.lit(blocks)), F.array_distinct(F.array(*cells))


def repeated_cells(digests: DataFrame, blocks: int, least: int = 2) -> DataFrame:
    """The Bloom filter: per block, a bitmap of the cells that at least ``least`` rows hit."""
    block, cells = _cells(F.col("digest"), blocks)
    return (
        digests.select(block.alias("block"), F.explode(cells).alias("cell"))
        .groupBy("block", "cell").count().where(F.col("count") >= least)
        .groupBy("block").agg(F.bitmap_construct_agg("cell").alias("bits"))
    )


def with_repeat_flag(rows: DataFrame, filter_blocks: DataFrame, blocks: int) -> DataFrame:
    """``rows`` (with a column ``digest``) and ``may_repeat``: false only for digests that occur once."""
    block, cells = _cells(F.col("digest"), blocks)

    def is_set(cell: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("bits"), (F.shiftright(cell, 3) + 1).cast("int"), F.lit(1))), 16, 10)
        return F.call_function("shiftright", byte.cast("int"), cell.bitwiseAND(7).cast("int")).bitwiseAND(1) == 1

    return (
        rows.withColumns({"block": block, "cells": cells})
        .join(F.broadcast(filter_blocks), "block", "left")
        .withColumn("may_repeat", F.coalesce(F.forall("cells", is_set), F.lit(False)))
        .drop("block", "cells", "bits")
    )


def filter_size(rows: int, max_filter_bits: int = 1 << 29) -> int:
    """Blocks of a filter for ``rows`` keys."""
    return max(1, min(rows * _BITS_PER_ROW, max_filter_bits) // _BLOCK_BITS)


def _first(rows: DataFrame, *tie: str) -> DataFrame:
    """Per digest that occurs more than once: its number of rows and the row that stays."""
    order = F.struct(
        (-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("no_id"), "doc_id", *tie
    )
    return (
        rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
        .where("group_size > 1")
    )


def copy_groups(documents: DataFrame, max_filter_bits: int = 1 << 29) -> DataFrame:
    """One row per document: the document of its group of equal texts that stays.

    Texts are equal when they differ only in ASCII whitespace.  The longest original text
    stays, then the smallest ``doc_id`` (null last).  Of rows that tie in all of this,
    repeated rows for example, exactly one is marked ``kept``.  A null text counts as empty.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    rows = keep(
        documents.select(
            "doc_id", normalized_digest(F.col("text")).alias("digest"),
            F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text_digests",
    )
    blocks = filter_size(rows.count(), max_filter_bits)
    flagged = with_repeat_flag(rows, keep(repeated_cells(rows, blocks), "repeated_cells"), blocks)
    alone = flagged.where("not may_repeat").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"),
    )
    possible = flagged.where("may_repeat")
    groups = keep(_first(possible, "row"), "copy_groups")
    grouped = join_groups(possible, groups, "digest", "group_size", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
    return alone.unionByName(grouped)


def drop_copies(documents: DataFrame, max_filter_bits: int = 1 << 29) -> DataFrame:
    """``documents`` without copies: the rows that :func:`copy_groups` marks as kept, all columns.

    Texts without a copy are not shuffled.
    """
    digests = keep(
        documents.select("doc_id", normalized_digest(F.col("text")).alias("digest"),
                         F.length(F.coalesce("text", F.lit(""))).alias("n_chars")),
        "text_digests",
    )
    blocks = filter_size(digests.count(), max_filter_bits)
    cells = keep(repeated_cells(digests, blocks), "repeated_cells")
    groups = keep(
        _first(with_repeat_flag(digests, cells, blocks).where("may_repeat"))
        .select("digest", F.col("first.doc_id").alias("keep_id"), (-F.col("first.order")).alias("keep_chars")),
        "copy_groups",
    )
    rows = documents.select(
        F.struct("*").alias("document"), normalized_digest(F.col("text")).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
    )
    flagged = with_repeat_flag(rows, cells, blocks)
    possible = flagged.where("may_repeat").join(groups, "digest", "left")
    single = possible.where("keep_chars is null")
    first = possible.where("keep_chars = n_chars and keep_id <=> document.doc_id").dropDuplicates(["digest"])
    return (
        flagged.where("not may_repeat").select("document.*")
        .unionByName(single.select("document.*")).unionByName(first.select("document.*"))
    )
