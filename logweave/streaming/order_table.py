"""The order-number table kept current from the order log by a restartable stream.

Each record becomes a table change (an order number or a tombstone); a
stateful aggregation keeps, per key, the change that is latest by
(timestamp, partition, offset), so a late record never replaces a newer one.
Updated keys are written per micro-batch to a keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.orders import order_changes
from logweave.session import job_dir
from logweave.sinks import keyed
from logweave.sources.logs import ORDER_COLUMNS, read_log_stream
from logweave.streaming.runs import run_available, use_rocksdb_state
from logweave.streaming.word_counts import COMPACT_EVERY


def maintain_order_table(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """One run of the stream: new order records applied to the keyed table ``table``."""
    use_rocksdb_state(spark)
    changes = order_changes(read_log_stream(spark, source, max_files_per_trigger))
    order = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    latest = changes.groupBy("key").agg(F.max_by(F.struct("value", *ORDER_COLUMNS), order).alias("w"))
    rows = latest.select("key", "w.value", *[F.col("w." + c).alias(c) for c in ORDER_COLUMNS])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed.write_changes(batch, table, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            keyed.compact(spark, table, ["key"], ORDER_COLUMNS, batch_id)

    run_available(rows.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_order_table(spark: SparkSession, table: str) -> DataFrame:
    return keyed.read_documents(spark, table, ["key"], ORDER_COLUMNS).select("key", "value")


def order_table_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-number table maintained by a restartable stream over the order log."""
    out_dir = job_dir(spark, "order_table_live")
    for _ in range(2):
        maintain_order_table(spark, f"{data_dir}/order_log.parquet", f"{out_dir}/table", f"{out_dir}/checkpoint")
    return read_order_table(spark, f"{out_dir}/table")
