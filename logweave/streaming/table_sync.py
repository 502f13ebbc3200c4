"""Keeping keyed document tables in step with the database: polls feed a log, a stream merges it.

A repeatable batch poll appends each new slice of the telemetry tables to the
telemetry log (see :mod:`logweave.sources.ingest`).  This restartable stream
picks up every new slice, routes its topic, keys each record by its insert
time (epoch milliseconds, as the sync is configured) and upserts it into one
keyed table per topic, compacting every few micro-batches.  Replaying a
micro-batch rewrites its own folder, so the tables do not change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.records import extract_key_field, route_by_regex, value_to_key
from logweave.session import job_dir
from logweave.sinks import keyed
from logweave.sources.ingest import TimestampPoller
from logweave.sources.tables import TABLE_NAMES
from logweave.streaming.runs import run_available
from logweave.streaming.word_counts import COMPACT_EVERY

POLL_LOG_SCHEMA = "topic string, created_at timestamp, value string, poll int"
TOPIC_PREFIX = "pg_topic_"            # topic of a table's records: prefix + table name
ROUTED_PREFIX = "postgres_debezium_"  # prefix the router puts before every topic
DOCUMENT_ORDER = ["value"]            # among records with one key, which document stays is open; take the largest


def sync_documents(spark: SparkSession, log_dir: str, table: str, checkpoint: str) -> None:
    """One run: every poll slice not yet merged is upserted into the keyed table ``table``."""
    stream = spark.readStream.schema(POLL_LOG_SCHEMA).option("basePath", log_dir).parquet(log_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        routed = route_by_regex(batch, "(.*)", ROUTED_PREFIX + "$1")
        keyed_rows = extract_key_field(
            value_to_key(routed, [F.unix_millis("created_at").alias("created_at")]), "created_at")
        docs = keyed_rows.where(F.col("key").isNotNull()).select(
            "topic", F.col("key").cast("string").alias("key"), "created_at", "value")
        keyed.write_changes(docs, table, batch_id, partition_by=["topic"])
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            keyed.compact(spark, table, ["topic", "key"], DOCUMENT_ORDER, batch_id)

    run_available(stream.writeStream.foreachBatch(upsert), checkpoint)


def telemetry_sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily polls through March 2025 in three catch-up runs, each followed by a run of the merge stream."""
    out_dir = job_dir(spark, "telemetry_sync_stream")
    log_dir, table, checkpoint = f"{out_dir}/log", f"{out_dir}/documents", f"{out_dir}/checkpoint"
    start = dt.datetime(2025, 3, 1)
    for first, last in ((1, 10), (11, 20), (21, 31)):
        poller = TimestampPoller(spark, data_dir, TABLE_NAMES, TOPIC_PREFIX, log_dir, f"{out_dir}/state")
        poller.catch_up(first, [start + dt.timedelta(days=k) for k in range(first, last + 1)])
        sync_documents(spark, log_dir, table, checkpoint)
    docs = keyed.read_documents(spark, table, ["topic", "key"], DOCUMENT_ORDER)
    return docs.select("topic", "key", "created_at", "value")
