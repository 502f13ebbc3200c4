"""Serial keys: numbering rows 1..n without a global sort.

Rows are numbered inside each partition; the partition sizes (one number per
partition, like the counts ``zipWithIndex`` gathers) are summed into offsets,
and each row's id is its partition's offset plus its place in the partition.
Unless the input is a deterministic scan, it is first frozen with a reliable
checkpoint so that a retried task sees the same rows in the same partitions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.sizing import freeze

_LOCAL_MASK = (1 << 33) - 1


def assign_serial_ids(df: DataFrame, name: str) -> DataFrame:
    """Add ``name`` (long): ids 1..n, each used once; which row gets which is unspecified.

    The input is checkpointed first, so that the ids hold however a later scan is split.
    """
    staged = freeze(df.select(*df.columns, F.spark_partition_id().alias("_pid"),
                       F.monotonically_increasing_id().alias("_mid")))
    sizes = sorted((r["_pid"], r["_size"]) for r in
                   staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size")).collect())
    starts = [0, *accumulate(size for _, size in sizes)][:-1]
    offsets = df.sparkSession.createDataFrame(
        [(pid, start) for (pid, _), start in zip(sizes, starts)], "_pid int, _base long")
    # One row per partition of the input: bounded by the partition count.
    joined = staged.join(F.broadcast(offsets), "_pid", "inner")
    ids = F.col("_base") + F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)) + 1
    return joined.select(ids.cast("long").alias(name), *df.columns)
