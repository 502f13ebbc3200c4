"""Re-partitioning a log by key, with offsets renumbered per new partition.

Equal keys hash to the same partition (``pmod(xxhash64(key), n)``, like a
producer's key partitioner); null keys are spread by their old position.  New
offsets follow the records' (timestamp, partition, offset) order within each new
partition.  Every new partition is large by construction, so the numbering uses
the chunked running count rather than one ordered window per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.ordered import running_count
from logweave.sources.logs import ORDER_COLUMNS


def key_partition(key: Column, partitions: int, fallback: list[Column]) -> Column:
    """Partition of a record: a hash of its key, or of ``fallback`` columns when the key is null."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions))).otherwise(
        F.pmod(F.xxhash64(*fallback), F.lit(partitions))).cast("int")


def repartition_log(log: DataFrame, partitions: int, sample_fraction: float = 0.05) -> DataFrame:
    """Re-key a log into ``partitions`` partitions; offsets renumbered 0, 1, ... per partition."""
    staged = log.withColumn("_new_partition", key_partition(F.col("key"), partitions,
                                                             [F.col("partition"), F.col("offset")]))
    numbered = running_count(staged, ["_new_partition"], [F.col(c) for c in ORDER_COLUMNS],
                             F.unix_micros("timestamp"), name="_n",
                             sample=(staged.sample(fraction=sample_fraction, seed=31), sample_fraction))
    return numbered.select("key", "value", F.col("_new_partition").alias("partition"),
                           (F.col("_n") - 1).alias("offset"), "timestamp")
