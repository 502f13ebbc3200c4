"""Output logs: append-only Parquet folders.

Spark's file writers commit each job atomically, so a retried task or job never
leaves partial output.  Reading the written folder back cuts the lineage of
what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.partitioning import repartition_log
from logweave.operators.sizing import checked_join
from logweave.session import path_exists


def write_log(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "append") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new log folder and return the written rows."""
    write_log(df, path, partition_by, mode="errorifexists")
    out = df.sparkSession.read.parquet(path)
    return out.select(*df.columns)


def write_kafka(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Append records to Kafka (key and value as UTF-8); without ``topic`` each row's own topic is used.

    Needs Spark's Kafka connector on the classpath.  Equal keys land in the same
    Kafka partition through the producer's key hashing.
    """
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    if topic is None:
        cols.append(F.col("topic"))
    writer = df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def append_keyed(df: DataFrame, path: str, partitions: int) -> None:
    """Append records to a partitioned file log, equal keys sharing a partition.

    Offsets continue each partition's last offset, in the order of the records'
    (timestamp, partition, offset).  The existing log contributes one number per
    partition (its largest offset).
    """
    spark = df.sparkSession
    fresh = repartition_log(df, partitions)
    if path_exists(spark, path):
        last = spark.read.parquet(path).groupBy("partition").agg((F.max("offset") + 1).alias("_base"))
        fresh = checked_join(fresh, last, "partition", "left", max_rows=100_000).withColumn(
            "offset", F.col("offset") + F.coalesce(F.col("_base"), F.lit(0))).drop("_base")
    fresh.sortWithinPartitions("partition", "offset").write.mode("append").partitionBy("partition").parquet(path)
