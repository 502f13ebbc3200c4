"""Keyed document tables built from change batches.

A keyed table keeps one document per key.  Rather than rewriting Parquet files
in place, each batch of changes is written to its own ``batch_id`` folder
(overwriting only that folder, so a replayed batch leaves the table
unchanged) and readers take, per key, the change that is latest in the
records' own order (offset, then timestamp, then partition).  Tombstones are
stored like any change, so an older record replayed later cannot revive a
deleted key.

``compact`` folds the batches up to some id into a snapshot folder beside the
table (latest change per key, tombstones kept).  Readers start from the newest
finished snapshot and add only the batches after it, so a long-running stream
does not re-read its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.latest import latest_by_key
from logweave.session import list_dirs, path_exists

BATCH = "batch_id"
SNAPSHOTS = "_snapshots"


def write_changes(changes: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch of keyed changes; writing the same batch again replaces it."""
    writer = changes.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/{BATCH}={int(batch_id)}")


def _snapshot_ids(spark: SparkSession, table: str) -> list[int]:
    folder = table + SNAPSHOTS
    done = []
    for name in list_dirs(spark, folder):
        if name.startswith("through=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def read_changes(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """All changes of batches up to ``upto`` (inclusive), starting from the newest snapshot within range.

    Rows keep their ``batch_id``; a snapshot's rows carry the snapshot's id.
    """
    snaps = [s for s in _snapshot_ids(spark, table) if upto is None or s <= upto]
    changes = spark.read.parquet(table)
    if upto is not None:
        changes = changes.where(F.col(BATCH) <= upto)
    if snaps:
        base = spark.read.parquet(f"{table}{SNAPSHOTS}/through={snaps[-1]}")
        changes = changes.where(F.col(BATCH) > snaps[-1]).unionByName(
            base.withColumn(BATCH, F.lit(snaps[-1]).cast(changes.schema[BATCH].dataType)))
    return changes


def read_documents(spark: SparkSession, table: str, keys: list[str], order: list[str],
                   value: str = "value", upto: int | None = None) -> DataFrame:
    """Current documents: per key the latest change in ``order``; tombstoned keys are absent.

    ``order`` may name ``batch_id`` to let the latest batch win.
    """
    changes = read_changes(spark, table, upto)
    if BATCH not in order:
        changes = changes.drop(BATCH)
    out = latest_by_key(changes, keys, order, drop_tombstones=value)
    return out.drop(BATCH) if BATCH in out.columns else out


def compact(spark: SparkSession, table: str, keys: list[str], order: list[str], through: int) -> None:
    """Write the latest change per key over batches up to ``through`` as a snapshot (tombstones kept)."""
    changes = read_changes(spark, table, through)
    if BATCH not in order:
        changes = changes.drop(BATCH)
    snapshot = latest_by_key(changes, keys, order)
    if BATCH in snapshot.columns:
        snapshot = snapshot.drop(BATCH)
    snapshot.write.mode("overwrite").parquet(f"{table}{SNAPSHOTS}/through={int(through)}")
