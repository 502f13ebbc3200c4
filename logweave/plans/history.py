"""The full history of every telemetry row: its versions and when each was current.

The change log's effects on a row (upserts and deletions) are ordered by offset, then
timestamp, then partition.  Record times may run backwards, so an effect's time is the latest
timestamp up to it.  A version lasts from its own time to that of the next effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.json_values import as_type, field_ci
from logweave.operators.changes import row_changes, unwrap
from logweave.operators.ordered import DEFAULT_ROWS_PER_CHUNK, previous_values, running_count, running_max_before
from logweave.plans.changes import change_log, id_field_by_topic, read_outcome, topic_of
from logweave.plans.logs import PLANNING_SAMPLE
from logweave.session import job_dir
from logweave.sinks.logs import write_and_read
from logweave.sources.logs import LOG_COLUMNS
from logweave.sources.tables import TELEMETRY_TABLES

ROW_KEY = ["topic", "row_id"]


def row_versions(effects: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                 sample_fraction: float | None = PLANNING_SAMPLE) -> DataFrame:
    """Every upserted version of each row with the time span in which it was current.

    ``effects`` has ``topic, row_id, change, doc`` and the record's ``partition, offset,
    timestamp``; repeated deliveries count once.  A row with very many effects is ordered in chunks.
    """
    chunks = {"rows_per_chunk": rows_per_chunk, "sample_fraction": sample_fraction}
    timed = running_max_before(effects, ROW_KEY, F.col("offset"), F.col("timestamp"), "_latest", **chunks)
    timed = timed.withColumn("valid_from", F.greatest("_latest", "timestamp"))
    # Seen backwards, the previous effect is the next one.
    backwards = {"_o": -F.col("offset"), "_t": -F.unix_micros("timestamp"), "_p": -F.col("partition")}
    timed = previous_values(timed.withColumns(backwards), ROW_KEY, list(backwards), F.col("_o"),
                            ["offset", "partition", "timestamp"], "next_", **chunks)
    repeated = F.col("_has_prev") & (F.col("next_offset") == F.col("offset")) & (F.col("next_partition") == F.col("partition"))
    ends = F.when(F.col("_has_prev"), F.greatest("valid_from", "next_timestamp"))
    versions = timed.where(~repeated & (F.col("change") == "upsert")).withColumn("valid_to", ends)
    sample = None if sample_fraction is None else (effects.where("change = 'upsert'").sample(sample_fraction, 29), sample_fraction)
    order = [F.col("offset"), F.col("timestamp"), F.col("partition")]
    numbered = running_count(versions, ROW_KEY, order, F.col("offset"), "version", rows_per_chunk, sample)
    return numbered.select(*ROW_KEY, "version", F.col("doc").alias("value"), "offset", "valid_from", "valid_to")


def telemetry_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all telemetry rows in the change log; those without an end are current."""
    changes = row_changes(change_log(spark, data_dir), id_field_by_topic())
    split = changes.withColumn("outcome", F.when(F.col("change").isNull(), "skipped").otherwise("effect"))
    split = split.select(*LOG_COLUMNS, "row_id", "change", "doc", "outcome")
    records = f"{job_dir(spark, 'telemetry_row_history')}/records"
    split.write.partitionBy("outcome").parquet(records)   # values are parsed once
    return row_versions(read_outcome(spark, records, "effect", split).drop("key", "value"))


def in_force(reports: DataFrame, versions: DataFrame, id_column: str, name: str) -> DataFrame:
    """Add ``name``: the value of the version that the row named by ``id_column`` had at the report's ``timestamp``.

    It is null if the id is null or unknown, or if no version was current then.  A row's versions
    don't overlap, so a report finds one at most.
    """
    named = versions.where(F.col("topic") == topic_of(name)).select(
        F.col("row_id").alias("_row"), F.col("value").alias(name), "valid_from", "valid_to")
    # Reports without an id match nothing; their keys differ, so that they don't meet in one task.
    key = F.coalesce(F.col(id_column), F.concat_ws("/", F.lit("none"), "partition", "offset"))
    current = (F.col("timestamp") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to")))
    found = reports.withColumn("_key", key).join(named, (F.col("_key") == F.col("_row")) & F.col(id_column).isNotNull() & current, "left")
    return found.drop("_key", "_row", "valid_from", "valid_to")


def device_reports_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device report with the rows it names as they stood when it was recorded."""
    versions = write_and_read(telemetry_row_history(spark, data_dir), job_dir(spark, "row_versions"))
    rows = unwrap(change_log(spark, data_dir).where(F.col("topic") == topic_of("device")))
    ids = {name: TELEMETRY_TABLES[name][0] for name in ("measure", "device_status", "ventilationsettings", "alarmssettings")}
    text = lambda name: as_type(field_ci(F.col("row"), name), "string").alias(name)
    reports = rows.select("partition", "offset", "timestamp", text("device_id"), *map(text, ids.values()))
    reports = reports.dropDuplicates(["partition", "offset"])
    for name, id_column in ids.items():
        reports = in_force(reports, versions, id_column, name)
    return reports.select("partition", "offset", "timestamp", "device_id", *ids)


# Jobs of this module that take (spark, data_dir).
JOBS = ("telemetry_row_history", "device_reports_as_of")
