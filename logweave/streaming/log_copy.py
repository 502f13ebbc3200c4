"""Copy a log into an output log; a restart continues with new input files only.

The file sink commits each micro-batch to its ``_spark_metadata`` log, so a
batch replayed after a failure is not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.session import job_dir
from logweave.sources.logs import LOG_COLUMNS, read_log_stream
from logweave.streaming.runs import run_available


def copy_log(spark: SparkSession, source: str, output: str, checkpoint: str,
             max_files_per_trigger: int | None = None) -> None:
    """One run of the copy: everything not yet copied is appended to ``output``."""
    stream = read_log_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


def log_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text log copied unchanged into an output log by a restartable stream."""
    out_dir = job_dir(spark, "log_copy")
    copy_log(spark, f"{data_dir}/text_log.parquet", f"{out_dir}/output", f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/output").select(*LOG_COLUMNS)
