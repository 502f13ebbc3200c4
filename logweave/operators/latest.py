"""Changelog tables: latest value per key, tombstones, and table-side filters.

A changelog is a log read as a table: each record replaces its key's value and
a null value (tombstone) deletes the key.  The latest record per key is found
with ``max_by`` over an explicit order, which Spark aggregates partially on
each task before the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None,
                  drop_tombstones: str | None = None) -> DataFrame:
    """One row per key: the row that is greatest in ``order``.

    ``columns`` are the carried columns (default: all but the keys).  When
    ``drop_tombstones`` names a column, keys whose latest row has it null are
    removed after the latest row is chosen, so a tombstone deletes older values.
    """
    carried = columns if columns is not None else [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in carried]), F.struct(*[F.col(c) for c in order]))
    out = df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col("_w")[c].alias(c) for c in carried])
    if drop_tombstones:
        out = out.where(F.col(drop_tombstones).isNotNull())
    return out


def table_filter(df: DataFrame, predicate: Column, value: str = "value") -> DataFrame:
    """Filter on a changelog: a record that fails turns into a tombstone instead of vanishing."""
    return df.withColumn(value, F.when(F.coalesce(predicate, F.lit(False)), F.col(value)))


def table_map_values(df: DataFrame, mapper: Column, value: str = "value") -> DataFrame:
    """Map live values; tombstones pass through as tombstones."""
    return df.withColumn(value, F.when(F.col(value).isNotNull(), mapper))
