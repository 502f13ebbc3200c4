"""Conversions between zoneless timestamps, instants and epoch numbers.

Database times are zoneless (``timestamp_ntz``) and are read as UTC.  These
helpers never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def ntz_epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zoneless time read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)


def ntz_epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a zoneless time read as UTC, rounded down."""
    micros = ntz_epoch_micros(ts)
    return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))


def ntz_to_instant(ts: Column) -> Column:
    """A zoneless time read as UTC, as a ``timestamp`` instant."""
    return F.timestamp_micros(ntz_epoch_micros(ts))


def instant_epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def millis_to_instant(ms: Column) -> Column:
    return F.timestamp_millis(ms.cast("long"))


def millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds as a zoneless UTC time."""
    return F.timestamp_add("MILLISECOND", ms.cast("long"), F.expr(_EPOCH_NTZ))


def as_instant(ts: Column, data_type: str) -> Column:
    """Any timestamp column as an instant; zoneless values are read as UTC."""
    return ntz_to_instant(ts) if data_type == "timestamp_ntz" else ts


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a naive ``datetime`` (no time-zone conversion on the way)."""
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def ntz_hour(ts: Column) -> Column:
    """A zoneless time truncated to the hour."""
    return F.timestamp_add("HOUR", F.floor(ntz_epoch_micros(ts) / 3_600_000_000), F.expr(_EPOCH_NTZ))


def instant_hour(ts: Column) -> Column:
    """An instant truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000)
