"""Joins against derived tables whose size is checked before broadcasting.

A derived table (hot keys, per-partition bounds, chunk offsets) is frozen with
a reliable checkpoint in the shared folder, counted, and broadcast only when
the count is under the limit; otherwise the join is left to a shuffle join,
where AQE may still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import shared_dir

DEFAULT_BROADCAST_ROWS = 2_000_000


def freeze(df: DataFrame) -> DataFrame:
    """Materialize a small derived table and cut its lineage (reliable checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                 max_rows: int = DEFAULT_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it has at most ``max_rows`` rows."""
    n = small.count() if rows is None else rows
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
