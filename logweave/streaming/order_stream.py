"""The order-number filter as a restartable stream.

Every micro-batch is classified once; its emitted records, its rejects (with
the reason) and its stage counts go to ``batch_id=<n>`` folders of three
output logs, so a batch replayed after a failure overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.orders import classify_orders
from logweave.session import job_dir
from logweave.sources.logs import read_log_stream
from logweave.streaming.runs import run_available


def filter_orders(spark: SparkSession, source: str, output: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """One run: new order records are split into ``output``/emitted, /rejects and /stage_counts."""

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = classify_orders(batch).persist()
        folder = f"batch_id={batch_id}"
        classified.where("emit").select(
            "key", F.col("number_text").alias("value"), "partition", "offset", "timestamp").write.mode(
            "overwrite").parquet(f"{output}/emitted/{folder}")
        classified.where(F.col("reason").isNotNull()).select(
            "key", "value", "partition", "offset", "reason").write.mode("overwrite").parquet(
            f"{output}/rejects/{folder}")
        counts = classified.agg(
            F.count(F.lit(1)).alias("input"),
            F.count(F.when(F.col("has_marker"), 1)).alias("has_marker"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
            F.count(F.when(F.col("emit"), 1)).alias("emitted"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{output}/stage_counts/{folder}")
        classified.unpersist()

    stream = read_log_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), checkpoint)


def read_output(spark: SparkSession, output: str, kind: str) -> DataFrame:
    """All batches of one output log (``emitted``, ``rejects`` or ``stage_counts``)."""
    return spark.read.parquet(f"{output}/{kind}").drop("batch_id")


def order_number_stream_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order log filtered by a restartable stream; a second run finds nothing new."""
    out_dir = job_dir(spark, "order_number_stream_live")
    for _ in range(2):
        filter_orders(spark, f"{data_dir}/order_log.parquet", f"{out_dir}/output", f"{out_dir}/checkpoint")
    return read_output(spark, f"{out_dir}/output", "emitted")
