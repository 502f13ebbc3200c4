"""Time-bounded joins of two event streams or tables.

The interval join matches rows with equal keys whose event times differ by at
most ``within`` (both ends inclusive).  In batch Spark plans it as a
sort-merge join on the key with the time range as a residual condition; on
streams the same condition plus watermarks lets Spark evict join state.
Left rows that can never match (null key or null time) are routed around the
shuffle: under a left join they would all hash to one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval(delta: dt.timedelta) -> Column:
    """A day-time interval literal (streaming joins need a literal bound to derive state eviction)."""
    micros = round(delta.total_seconds() * 1_000_000)
    return F.expr(f"INTERVAL '{micros // 1_000_000}.{micros % 1_000_000:06d}' SECOND")


def interval_condition(left_key: Column, right_key: Column, left_time: Column, right_time: Column,
                       within: dt.timedelta) -> Column:
    return (left_key == right_key) & (right_time >= left_time - interval(within)) & (
        right_time <= left_time + interval(within))


def interval_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       left_time: str, right_time: str, within: dt.timedelta) -> DataFrame:
    """Every matching (left, right) pair, plus each unmatched left row padded with nulls.

    Column names of the two inputs must not clash (prefix them first).
    """
    can_match = F.col(left_key).isNotNull() & F.col(left_time).isNotNull()
    candidates = left.where(can_match)
    never = left.where(~can_match)
    rhs = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
    cond = interval_condition(F.col(left_key), F.col(right_key), F.col(left_time), F.col(right_time), within)
    joined = candidates.join(rhs, cond, "left")
    padded = never.select(*never.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return joined.unionByName(padded)


def look_up(rows: DataFrame, named: DataFrame, id_column: str, spread_by: str) -> DataFrame:
    """``rows`` left-joined to the row of ``named`` that their ``id_column`` names (one row for each id there).

    Rows without an id match nothing.  They are dealt out by ``spread_by`` instead of meeting in one task.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.xxhash64(spread_by))
    keyed = rows.withColumns({"_id": key, "_known": F.col(id_column).isNotNull()})
    ids = named.withColumns({"_id": F.col(id_column).cast("long"), "_known": F.lit(True)}).drop(id_column)
    return keyed.join(ids, ["_id", "_known"], "left").drop("_id", "_known")


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """All columns renamed ``prefix + name``, as qualified star projections name them."""
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])
