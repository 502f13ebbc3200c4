"""The current state of every telemetry row, merged from the change log continuously.

Each micro-batch is parsed and written once, split into row changes and skipped
records.  The batch's latest change per row is then merged into the keyed state table, of which only the
buckets with changed rows are written again.  The log's own order decides which change is current, and deletions stay in the table, so late, repeated
or replayed records alter nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.changes import row_changes
from logweave.plans.changes import CHANGE_LOG, DOCUMENT_ORDER, id_field_by_topic, read_outcome
from logweave.session import job_dir
from logweave.sinks import bucketed, keyed
from logweave.sources.logs import LOG_COLUMNS, read_log_stream
from logweave.streaming.runs import run_available

ROW_KEY = ["topic", "row_id"]


def merge_changes(spark: SparkSession, source: str, output: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """One run: merge all new change records of ``source`` into ``output/state``.

    ``output/records`` keeps each batch's records, with skipped ones under ``outcome=skipped``.
    """
    state = f"{output}/state"

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = row_changes(batch, id_field_by_topic())
        split = changes.withColumn("outcome", F.when(F.col("change").isNull(), "skipped").otherwise("merged"))
        split = split.select(*LOG_COLUMNS, "row_id", "doc", "outcome")
        records = f"{output}/records/{keyed.BATCH}={batch_id}"
        split.write.mode("overwrite").partitionBy("outcome").parquet(records)
        merged = read_outcome(spark, records, "merged", split).select(
            *ROW_KEY, F.col("doc").alias("value"), *DOCUMENT_ORDER)
        bucketed.merge_batch(merged, state, batch_id, ROW_KEY, DOCUMENT_ORDER)

    run_available(read_log_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(merge), checkpoint)


def read_state(spark: SparkSession, output: str) -> DataFrame:
    """Rows that exist now: ``topic, row_id, value, offset``."""
    return bucketed.read_documents(spark, f"{output}/state").select(*ROW_KEY, "value", "offset")


def telemetry_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of every telemetry row after streaming the whole change log."""
    out_dir = job_dir(spark, "telemetry_state_stream")
    merge_changes(spark, f"{data_dir}/{CHANGE_LOG}.parquet", out_dir, f"{out_dir}/checkpoint")
    return read_state(spark, out_dir)
