"""Lasting result streams: tables of Avro records that can be read by name.

A stream lives in a folder of its own under the shared folder, one sub-folder for each
micro-batch, and is a table of the catalogue.  A batch shows up once it is written whole;
writing it again replaces it.  Sessions whose catalogue does not outlast them register the
stream again from its folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweave.session import path_exists, shared_dir, write_text
from logweave.sinks.keyed import BATCH
from logweave.streaming.avro_copy import AVRO_FORMAT


def stream_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/logweave/streams/{name}"


def stream_name(job: str, folder: str) -> str:
    """A name for the stream of one run of ``job``, whose own folder is ``folder``."""
    return f"{job}_{folder.rstrip('/').rsplit('/', 1)[1][:12]}"


def create_stream(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create the stream ``name``, unless it exists."""
    columns = f"{stream_dir(spark, name)}/columns.json"
    if not path_exists(spark, columns):
        write_text(spark, columns, schema.json())
    _register(spark, name)


def _register(spark: SparkSession, name: str) -> None:
    """Enter the stream and all its batches in the catalogue."""
    folder = stream_dir(spark, name)
    if not spark.catalog.tableExists(name):
        text = spark.read.text(f"{folder}/columns.json", wholetext=True).first()
        if text is None:
            raise ValueError(f"there is no stream {name}")
        schema = StructType.fromJson(json.loads(text[0]))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE `{name}` ({columns}, {BATCH} BIGINT) USING {AVRO_FORMAT} "
                  f"PARTITIONED BY ({BATCH}) LOCATION '{folder}/batches'")
    if path_exists(spark, f"{folder}/batches"):
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")


def append_batch(name: str, rows: DataFrame, batch_id: int) -> None:
    """Write one micro-batch of the stream, replacing an earlier attempt at it."""
    spark = rows.sparkSession
    folder = f"{stream_dir(spark, name)}/batches/{BATCH}={int(batch_id)}"
    rows.write.format(AVRO_FORMAT).mode("overwrite").save(folder)
    spark.sql(f"ALTER TABLE `{name}` ADD IF NOT EXISTS PARTITION ({BATCH} = {int(batch_id)})")
    spark.catalog.refreshTable(name)


def read_stream(spark: SparkSession, name: str) -> DataFrame:
    """All records of the stream ``name``."""
    if not spark.catalog.tableExists(name):
        _register(spark, name)
    return spark.table(name).drop(BATCH)
