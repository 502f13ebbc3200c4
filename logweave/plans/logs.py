"""Log housekeeping: replay from a time, union, offset ranges and late records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.ordered import running_max_before
from logweave.operators.sizing import checked_join, freeze
from logweave.sources.logs import LOG_COLUMNS, read_log, union_logs

GRACE = dt.timedelta(minutes=15)  # allowed lateness of the telemetry join
PLANNING_SAMPLE = 0.05             # share of rows used to find and split hot keys (every row is processed)
REPLAY_FROM = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)


def scan_from_time(log: DataFrame, start: dt.datetime) -> DataFrame:
    """Replay each (topic, partition) from its first offset stamped at or after ``start``.

    Every row at or above that offset is kept, whatever its own time; a partition
    with no such row contributes nothing.
    """
    starts = freeze(log.where(F.col("timestamp") >= F.lit(start))
                    .groupBy("topic", "partition").agg(F.min("offset").alias("_start")))
    joined = checked_join(log, starts, ["topic", "partition"], "inner")
    return joined.where(F.col("offset") >= F.col("_start")).select(*LOG_COLUMNS)


def offset_ranges(log: DataFrame) -> DataFrame:
    """Per (topic, partition): records, distinct offsets, range, gaps, duplicates, latest time."""
    per_offset = log.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("timestamp").alias("_ts"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.sum("_copies").cast("long").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.max("_ts").alias("max_timestamp"),
    )
    return agg.select(
        "topic", "partition", "records", "distinct_offsets", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("gaps"),
        (F.col("records") - F.col("distinct_offsets")).alias("duplicates"),
        "max_timestamp",
    )


def late_against_watermark(log: DataFrame, grace: dt.timedelta = GRACE,
                           keys: tuple[str, ...] = ("topic", "partition"), order: str = "offset",
                           time: str = "timestamp") -> DataFrame:
    """Rows stamped before their key's watermark: the latest earlier time minus ``grace``.

    Adds ``watermark`` and ``behind_ms`` (whole milliseconds, rounded down).
    """
    grace_us = int(grace.total_seconds() * 1_000_000)
    seen = running_max_before(log, list(keys), F.col(order), F.unix_micros(time), "_max_before",
                              sample_fraction=PLANNING_SAMPLE)
    late = seen.where(F.col(time) < F.timestamp_micros(F.col("_max_before") - grace_us))
    return late.select(
        *log.columns,
        F.timestamp_micros(F.col("_max_before") - grace_us).alias("watermark"),
        F.floor((F.col("_max_before") - grace_us - F.unix_micros(time)) / 1000).cast("long").alias("behind_ms"),
    )


# ---- jobs -------------------------------------------------------------------------------------

def log_scan_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text log from 2025-03-15 00:00 UTC, per partition."""
    return scan_from_time(read_log(spark, f"{data_dir}/text_log.parquet"), REPLAY_FROM)


def union_text_and_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text log and the order log consumed as one input."""
    return union_logs(read_log(spark, f"{data_dir}/text_log.parquet"),
                      read_log(spark, f"{data_dir}/order_log.parquet"))


def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges, counts, gaps and duplicates of every partition of the three logs."""
    logs = union_logs(*[read_log(spark, f"{data_dir}/{name}.parquet")
                        for name in ("text_log", "order_log", "change_log")])
    return offset_ranges(logs)


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-log records more than the 15-minute grace behind their partition's watermark."""
    late = late_against_watermark(read_log(spark, f"{data_dir}/text_log.parquet"))
    return late.select("partition", "offset", "timestamp", "behind_ms")


# ---- equivalent SQL (DuckDB over tables registered as views under their names) -----------------

LOG_SCAN_FROM_TIME_SQL = """
WITH starts AS (SELECT topic, "partition", min("offset") AS s FROM text_log
                WHERE "timestamp" >= TIMESTAMPTZ '2025-03-15 00:00:00+00' GROUP BY ALL)
SELECT l.key, l.value, l.topic, l."partition", l."offset", l."timestamp"
FROM text_log l JOIN starts USING (topic, "partition") WHERE l."offset" >= starts.s
"""

UNION_LOGS_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM text_log
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp" FROM order_log
"""

PARTITION_OFFSET_RANGES_SQL = """
WITH logs AS (SELECT topic, "partition", "offset", "timestamp" FROM text_log
              UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM order_log
              UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM change_log)
SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS gaps,
       count(*) - count(DISTINCT "offset") AS duplicates, max("timestamp") AS max_timestamp
FROM logs GROUP BY topic, "partition"
"""

LATE_RECORDS_SQL = """
WITH w AS (SELECT "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 15 MINUTE AS wm
           FROM text_log)
SELECT "partition", "offset", "timestamp",
       CAST(floor((epoch_us(wm) - epoch_us("timestamp")) / 1000) AS BIGINT) AS behind_ms
FROM w WHERE "timestamp" < wm
"""


def key_skew(log: DataFrame) -> DataFrame:
    """Per topic: records, null-key records, distinct keys, and the most frequent key with its share.

    Counts per (topic, key) are combined on each task before the shuffle, so a
    hot key costs one row per task; the top key per topic is a ``max_by`` over
    those counts.
    """
    per_key = log.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("_n"))
    keyed = per_key.where(F.col("key").isNotNull())
    totals = per_key.groupBy("topic").agg(
        F.sum("_n").cast("long").alias("records"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_key_records"))
    top = keyed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.max_by("key", F.struct("_n", "key")).alias("top_key"),
        F.max("_n").alias("top_key_records"))
    out = totals.join(top, "topic", "left")
    return out.select("topic", "records", "null_key_records", F.coalesce("distinct_keys", F.lit(0)).alias(
        "distinct_keys"), "top_key", F.coalesce("top_key_records", F.lit(0)).alias("top_key_records"),
        (F.coalesce("top_key_records", F.lit(0)) / F.col("records")).alias("top_key_share"))


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated the keys of the three logs are, to spot keys that need splitting."""
    logs = union_logs(*[read_log(spark, f"{data_dir}/{name}.parquet")
                        for name in ("text_log", "order_log", "change_log")])
    return key_skew(logs)


KEY_SKEW_REPORT_SQL = """
WITH logs AS (SELECT topic, key FROM text_log UNION ALL SELECT topic, key FROM order_log
              UNION ALL SELECT topic, key FROM change_log),
     per_key AS (SELECT topic, key, count(*) AS n FROM logs GROUP BY ALL),
     totals AS (SELECT topic, sum(n) AS records, coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_key_records
                FROM per_key GROUP BY topic),
     ranked AS (SELECT topic, key, n, count(*) OVER (PARTITION BY topic) AS distinct_keys,
                       row_number() OVER (PARTITION BY topic ORDER BY n DESC, key DESC) AS r
                FROM per_key WHERE key IS NOT NULL)
SELECT t.topic, t.records, t.null_key_records, coalesce(r.distinct_keys, 0) AS distinct_keys, r.key AS top_key,
       coalesce(r.n, 0) AS top_key_records, coalesce(r.n, 0) / t.records AS top_key_share
FROM totals t LEFT JOIN (SELECT * FROM ranked WHERE r = 1) r USING (topic)
"""


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "log_scan_from_time",
    "partition_offset_ranges",
    "late_records",
    "key_skew_report",
)
