"""An Avro copy of a stream, micro-batch by micro-batch.

Spark's Avro support is reached through its file-format class name.  Each
micro-batch is written as its own ``batch_id=<n>`` folder, so a batch replayed
after a failure overwrites itself; reading the folder back gives the rows
unchanged (text, nulls and microsecond times included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.sources.logs import parquet_stream
from logweave.streaming.runs import run_available

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def copy_to_avro(spark: SparkSession, source: str, output: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """One run: every new Parquet file of ``source`` is appended to ``output`` as Avro."""
    stream = parquet_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(AVRO_FORMAT).mode("overwrite").save(f"{output}/batch_id={batch_id}")

    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def read_avro(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(output).select(*columns)
