"""Re-keying and counting records by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.ordered import DEFAULT_ROWS_PER_CHUNK, running_count


def rekey(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Set the key from the record; records whose new key is null are dropped."""
    return df.withColumn(name, key).where(F.col(name).isNotNull())


def count_by_key(df: DataFrame, key: str = "key", name: str = "count") -> DataFrame:
    """Unwindowed count per key (partial counts per task, then one shuffle of the counts)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_updates(df: DataFrame, key: str, order: list[str], order_value: Column, name: str = "count",
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The key's count so far on every record, in ``order`` (an update per record, no caching)."""
    return running_count(df, [key], [F.col(c) for c in order], order_value, name, rows_per_chunk)
