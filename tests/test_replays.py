"""Replays: delivering records again leaves keyed tables, keyless documents and counts unchanged."""

import os

from pyspark.sql import functions as F

from logweave.plans.changes import DOCUMENT_ORDER, usable_documents
from logweave.plans.words import running_word_counts, word_totals
from logweave.sinks import keyed
from logweave.sources.logs import read_log


def _documents(spark, table):
    docs = keyed.read_documents(spark, table, ["topic", "key"], DOCUMENT_ORDER)
    return sorted(map(tuple, docs.select("topic", "key", "value", "offset").collect()))


def test_upsert_table_ignores_a_replayed_batch(spark, data_root, tmp_path):
    log = read_log(spark, os.path.join(data_root, "odd", "change_log.parquet"))
    docs = usable_documents(log, allow_tombstones=True).select(
        "topic", "key", "value", "partition", "offset", "timestamp")
    table = str(tmp_path / "docs")
    early, late = docs.where(F.col("offset") % 2 == 0), docs.where(F.col("offset") % 2 == 1)
    keyed.write_changes(early, table, 0)
    keyed.write_changes(late, table, 1)
    once = _documents(spark, table)
    keyed.write_changes(early, table, 2)   # the first batch delivered again, later
    keyed.write_changes(late, table, 1)    # a batch retried under its own id
    assert _documents(spark, table) == once


def test_keyless_documents_ignore_duplicate_deliveries(spark, data_root):
    from logweave.plans.changes import keyless_sink

    data_dir = os.path.join(data_root, "odd")
    docs = keyless_sink(spark, data_dir)
    assert docs.count() == docs.select("doc_id").distinct().count()
    log = read_log(spark, os.path.join(data_dir, "change_log.parquet"))
    objects = log.where(F.col("value").isNotNull()).dropDuplicates(["topic", "partition", "offset"])
    assert docs.count() <= objects.count()


def test_last_running_count_equals_total(spark, data_root):
    log = read_log(spark, os.path.join(data_root, "odd", "text_log.parquet"))
    last = running_word_counts(log).groupBy("word").agg(F.max("count").alias("count"))
    totals = word_totals(log)
    assert last.exceptAll(totals).count() == 0 and totals.exceptAll(last).count() == 0
