"""Order-number jobs over a keyed log of order events.

The rule: a record qualifies when its value contains the marker
``orderNumber-`` (case-sensitive); its new value is the text after the first
hyphen of the whole value; it is emitted when that text is a signed 64-bit
integer above 1000.  Text that cannot be evaluated (null values, non-numbers,
numbers beyond 64 bits) is quarantined with a reason instead of stopping the
job.  The table flavour applies the rule to each key's latest value, turning
failing updates into tombstones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.numbers import is_signed_digits
from logweave.operators.latest import latest_by_key
from logweave.operators.partitioning import repartition_log
from logweave.operators.records import observe_count, text_after_first
from logweave.session import job_dir
from logweave.sinks import keyed
from logweave.sinks.logs import write_and_read, write_log
from logweave.sources.logs import LOG_COLUMNS, ORDER_COLUMNS, read_log

MARKER = "orderNumber-"  # text an order event carries before its number
THRESHOLD = 1000         # order numbers strictly above this are emitted
ORDER_LOG = "order_log"


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, f"{data_dir}/{ORDER_LOG}.parquet")


def classify_orders(log: DataFrame, marker: str = MARKER, threshold: int = THRESHOLD) -> DataFrame:
    """Add ``has_marker``, ``number_text``, ``reason`` (reject reason or null) and ``emit``."""
    value = F.col("value")
    has_marker = F.coalesce(value.contains(marker), F.lit(False))
    text = text_after_first(value)
    digits = F.coalesce(is_signed_digits(text), F.lit(False))
    number = F.when(digits, text.try_cast("long"))
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(has_marker & ~digits, F.lit("not_a_number"))
              .when(has_marker & number.isNull(), F.lit("out_of_range")))
    return log.select(
        *log.columns,
        has_marker.alias("has_marker"),
        text.alias("number_text"),
        reason.alias("reason"),
        (has_marker & F.coalesce(number > threshold, F.lit(False))).alias("emit"),
    )


def emitted_orders(log: DataFrame) -> DataFrame:
    c = classify_orders(log)
    return c.where("emit").select("key", F.col("number_text").alias("value"), "partition", "offset", "timestamp")


def rejected_orders(log: DataFrame) -> DataFrame:
    c = classify_orders(log)
    return c.where(F.col("reason").isNotNull()).select("key", "value", "partition", "offset", "reason")


def order_changes(log: DataFrame) -> DataFrame:
    """The order-number table's changelog: the number, or a tombstone, per usable keyed record.

    Records with a null key are ignored; records whose marker is followed by
    text that is not a 64-bit integer are skipped; a null value stays a tombstone.
    """
    c = classify_orders(log)
    usable = c.where(F.col("key").isNotNull() & (F.col("value").isNull() | F.col("reason").isNull()))
    return usable.select("key", F.when(F.col("emit"), F.col("number_text")).alias("value"),
                         "partition", "offset", "timestamp")


def order_table(changes: DataFrame) -> DataFrame:
    """Each key's latest change by (timestamp, partition, offset); tombstoned keys removed."""
    return latest_by_key(changes, ["key"], ORDER_COLUMNS, ["value"], drop_tombstones="value")


# ---- jobs -------------------------------------------------------------------------------------

def order_number_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit order numbers above 1000; quarantine rejects; count records in and out of each stage."""
    out_dir = job_dir(spark, "order_number_stream")
    write_log(rejected_orders(order_log(spark, data_dir)), f"{out_dir}/rejects")
    log, seen_in = observe_count(order_log(spark, data_dir), "input")
    classified, seen_marker = observe_count(classify_orders(log), "has_marker", F.col("has_marker"))
    classified, seen_rejected = observe_count(classified, "rejected", F.col("reason").isNotNull())
    emitted, seen_out = observe_count(
        classified.where("emit").select("key", F.col("number_text").alias("value"), "partition", "offset",
                                        "timestamp"), "emitted")
    result = write_and_read(emitted, f"{out_dir}/output")
    seen = {"input": seen_in, "has_marker": seen_marker, "rejected": seen_rejected, "emitted": seen_out}
    stages = spark.createDataFrame([(stage, int(count.get["records"])) for stage, count in seen.items()],
                                   "stage string, records long")
    write_log(stages, f"{out_dir}/stage_counts")
    return result


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records on which the rule cannot be evaluated, with the reason."""
    return rejected_orders(order_log(spark, data_dir))


def order_number_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the order-number table, tombstones included."""
    return order_changes(order_log(spark, data_dir))


def order_number_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose current value carries an order number above 1000, kept as a keyed table."""
    out_dir = job_dir(spark, "order_number_table")
    changes = order_changes(order_log(spark, data_dir))
    write_log(changes, f"{out_dir}/changelog")
    keyed.write_changes(spark.read.parquet(f"{out_dir}/changelog"), f"{out_dir}/table", batch_id=0)
    return keyed.read_documents(spark, f"{out_dir}/table", ["key"], ORDER_COLUMNS).select("key", "value")


def order_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order log read as a table: latest value per key, tombstones deleting keys."""
    log = order_log(spark, data_dir).where(F.col("key").isNotNull())
    return latest_by_key(log, ["key"], ORDER_COLUMNS, ["value", "partition", "offset", "timestamp"],
                         drop_tombstones="value")


def order_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records entering and leaving each stage of the order-number stream, in one pass."""
    c = classify_orders(order_log(spark, data_dir))
    totals = c.agg(
        F.count(F.lit(1)).alias("input"),
        F.count(F.when(F.col("has_marker"), 1)).alias("has_marker"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("emit"), 1)).alias("emitted"),
    )
    return totals.select(F.expr(
        "stack(4, 'input', input, 'has_marker', has_marker, 'rejected', rejected, 'emitted', emitted)"
        " as (stage, records)")).select("stage", F.col("records").cast("long"))


def order_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log position: copies delivered more than once are dropped."""
    return order_log(spark, data_dir).dropDuplicates(["topic", "partition", "offset"]).select(*LOG_COLUMNS)


def order_log_repartition(spark: SparkSession, data_dir: str, partitions: int = 6) -> DataFrame:
    """The order log written into six partitions, equal keys sharing one."""
    out = repartition_log(order_log(spark, data_dir), partitions)
    path = job_dir(spark, "order_log_repartition")
    # Every task writes its rows into the partition folders in parallel; files are sorted by offset.
    write_log(out.sortWithinPartitions("partition", "offset"), path, partition_by=["partition"],
              mode="errorifexists")
    return spark.read.parquet(path).select("key", "value", "partition", "offset", "timestamp")


# ---- equivalent SQL (DuckDB over tables registered as views under their names) -----------------

_CLASSIFIED_SQL = """
classified AS (
  SELECT *, coalesce(contains(value, 'orderNumber-'), false) AS has_marker,
         substr(value, instr(value, '-') + 1) AS txt,
         CASE WHEN regexp_full_match(substr(value, instr(value, '-') + 1), '[+-]?[0-9]+')
              THEN TRY_CAST(substr(value, instr(value, '-') + 1) AS BIGINT) END AS num
  FROM order_log),
judged AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN has_marker AND NOT regexp_full_match(txt, '[+-]?[0-9]+') THEN 'not_a_number'
                 WHEN has_marker AND num IS NULL THEN 'out_of_range' END AS reason,
            has_marker AND coalesce(num > 1000, false) AS emit
  FROM classified)"""

ORDER_REJECTS_SQL = f"""WITH {_CLASSIFIED_SQL}
SELECT key, value, "partition", "offset", reason FROM judged WHERE reason IS NOT NULL"""

ORDER_NUMBER_STREAM_SQL = f"""WITH {_CLASSIFIED_SQL}
SELECT key, txt AS value, "partition", "offset", "timestamp" FROM judged WHERE emit"""

ORDER_NUMBER_CHANGES_SQL = f"""WITH {_CLASSIFIED_SQL}
SELECT key, CASE WHEN emit THEN txt END AS value, "partition", "offset", "timestamp"
FROM judged WHERE key IS NOT NULL AND (value IS NULL OR reason IS NULL)"""

ORDER_NUMBER_TABLE_SQL = f"""WITH {_CLASSIFIED_SQL},
changes AS (SELECT key, CASE WHEN emit THEN txt END AS value, "partition", "offset", "timestamp"
            FROM judged WHERE key IS NOT NULL AND (value IS NULL OR reason IS NULL))
SELECT key, value FROM changes
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
   AND value IS NOT NULL"""

ORDER_LATEST_BY_KEY_SQL = """
SELECT key, value, "partition", "offset", "timestamp" FROM order_log WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
   AND value IS NOT NULL"""

ORDER_STAGE_COUNTS_SQL = f"""WITH {_CLASSIFIED_SQL}
SELECT 'input' AS stage, count(*) AS records FROM judged
UNION ALL SELECT 'has_marker', count(*) FILTER (WHERE has_marker) FROM judged
UNION ALL SELECT 'rejected', count(*) FILTER (WHERE reason IS NOT NULL) FROM judged
UNION ALL SELECT 'emitted', count(*) FILTER (WHERE emit) FROM judged"""

ORDER_LOG_DEDUP_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM order_log"""


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "order_number_stream",
    "order_rejects",
    "order_number_changes",
    "order_number_table",
    "order_latest_by_key",
    "order_stage_counts",
    "order_log_dedup",
    "order_log_repartition",
)
