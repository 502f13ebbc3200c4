"""Incremental ingestion of database tables into a telemetry log.

A poll takes, per table, the rows stamped strictly after the table's stored
mark and strictly before an upper bound (insert-time mode), the rows with an
id above the mark (incrementing mode), or the whole table (bulk mode).  Each
row becomes a log record on topic ``prefix + table`` whose value is the row as
a JSON object (nulls explicit, ``created_at`` as epoch milliseconds).

Progress is kept under a state folder: a poll's bounds are recorded before
its slice is written, the slice goes to the log folder ``batch=<n>`` of its
poll number (a retry overwrites it with the same rows), and the new marks are
recorded only after the write.  The filter on ``created_at`` reaches the Parquet or
JDBC scan, so a poll reads only the new slice.  Rows updated in place, rows
without a stamp and commits that land behind the mark are not seen;
``poll_until_now(lag=...)`` keeps the upper bound behind the present to narrow the last.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from logweave.functions.timecols import ntz_epoch_millis, ntz_literal, ntz_to_instant
from logweave.session import path_exists, write_text
from logweave.sources.tables import TELEMETRY_TABLES, read_table

EPOCH = dt.datetime(1970, 1, 1)
LOG_SCHEMA = "topic string, created_at timestamp, value string"


def row_json(df: DataFrame, columns: list[str]) -> Column:
    """The row as a JSON object: lower-case names, explicit nulls, ``created_at`` as epoch ms."""
    fields = []
    for c in columns:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, TimestampNTZType):
            col = ntz_epoch_millis(col)
        fields.append(col.alias(c.lower()))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_table(df: DataFrame, table: str, prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``table`` as records: topic, created_at (UTC instant), JSON value, plus ``keep`` columns."""
    _, columns = TELEMETRY_TABLES[table]
    return df.select(
        F.lit(prefix + table).alias("topic"),
        ntz_to_instant(F.col("created_at")).alias("created_at"),
        row_json(df, columns).alias("value"),
        *keep,
    )


def created_between(df: DataFrame, mark: dt.datetime, upper: dt.datetime | None) -> DataFrame:
    """Rows stamped strictly after ``mark`` and strictly before ``upper`` (zoneless, UTC)."""
    cond = F.col("created_at") > ntz_literal(_ntz(mark))
    if upper is not None:
        cond = cond & (F.col("created_at") < ntz_literal(_ntz(upper)))
    return df.where(cond)


def bulk_copy(spark: SparkSession, data_dir: str, tables: list[str], prefix: str) -> DataFrame:
    """Every row of every table (null stamps included), as one union of records."""
    parts = [encode_table(read_table(spark, data_dir, t), t, prefix) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ntz(value: dt.datetime) -> dt.datetime:
    """A naive UTC datetime (aware values are converted to UTC first)."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc)
    return value.replace(tzinfo=None)


class TimestampPoller:
    """Polls tables by insert time, keeping marks and poll bounds under ``state_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, tables: list[str], prefix: str,
                 log_dir: str, state_dir: str, reader: Callable[[str], DataFrame] | None = None):
        """``reader`` maps a table name to its DataFrame; by default ``{data_dir}/{table}.parquet``.

        Pass e.g. ``lambda t: spark.read.jdbc(url, t, properties=props)`` to poll a database;
        the ``created_at`` bounds are pushed into the database query.
        """
        self.spark, self.data_dir, self.tables, self.prefix = spark, data_dir, tables, prefix
        self.log_dir, self.state_dir = log_dir, state_dir
        self.reader = reader or self._read_files
        self._schemas: dict[str, StructType] = {}
        self.marks = self._load_marks()

    def _read_files(self, table: str) -> DataFrame:
        """The table's present files; its schema is looked up by the first poll only."""
        if table not in self._schemas:
            self._schemas[table] = read_table(self.spark, self.data_dir, table).schema
        return self.spark.read.schema(self._schemas[table]).parquet(f"{self.data_dir}/{table}.parquet")

    def _load_marks(self) -> dict[str, dt.datetime]:
        """The marks that the last finished poll stored."""
        stored = self._recorded("marks")
        latest = max((r["poll"] for r in stored), default=None)
        known = {r["table"]: dt.datetime.fromisoformat(r["mark"]) for r in stored if r["poll"] == latest}
        return {t: known.get(t, EPOCH) for t in self.tables}

    def _recorded(self, kind: str, name: str = "") -> list[Row]:
        path = f"{self.state_dir}/{kind}{name}"
        if not path_exists(self.spark, path):
            return []
        return self.spark.read.schema("poll int, table string, mark string, upper string").json(path).collect()

    def _record(self, kind: str, poll: int, marks: dict[str, dt.datetime], upper: dt.datetime) -> None:
        """Store a poll's bounds or marks, one line per table."""
        lines = [json.dumps({"poll": poll, "table": t, "mark": _ntz(mark).isoformat(), "upper": upper.isoformat()})
                 for t, mark in marks.items()]
        write_text(self.spark, f"{self.state_dir}/{kind}/{poll}.json", "\n".join(lines))

    def _write_slice(self, df: DataFrame, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.log_dir}/batch={batch}")

    def poll(self, poll: int, upper: dt.datetime) -> dict[str, dt.datetime]:
        """Run poll number ``poll`` up to ``upper``; returns the new marks.

        A poll that is run again takes the bounds recorded for it, and so rewrites the same slice.
        """
        recorded = self._recorded("bounds", f"/{poll}.json")
        if recorded:
            lower = {r["table"]: dt.datetime.fromisoformat(r["mark"]) for r in recorded}
            upper = dt.datetime.fromisoformat(recorded[0]["upper"])
        else:
            lower, upper = dict(self.marks), _ntz(upper)
            self._record("bounds", poll, lower, upper)
        observations, parts = {}, []
        for t, mark in lower.items():
            rows = created_between(self.reader(t), mark, upper)
            obs = Observation(f"poll_{poll}_{t}")
            rows = rows.observe(obs, F.max("created_at").alias("mark"))
            observations[t] = obs
            parts.append(encode_table(rows, t, self.prefix))
        slice_ = parts[0]
        for p in parts[1:]:
            slice_ = slice_.unionByName(p)
        self._write_slice(slice_.withColumn("poll", F.lit(poll)), poll)
        reached = {t: obs.get.get("mark") or lower[t] for t, obs in observations.items()}
        self._record("marks", poll, reached, upper)
        # After repeating an earlier poll, go on from the last one.
        self.marks = self._load_marks() if recorded else reached
        return dict(self.marks)

    def catch_up(self, first_poll: int, uppers: list[dt.datetime]) -> dict[str, dt.datetime]:
        """Run the due polls ``first_poll``, ``first_poll + 1``, ... one after another."""
        for poll, upper in enumerate(uppers, first_poll):
            self.poll(poll, upper)
        return dict(self.marks)

    def poll_until_now(self, poll: int, lag: dt.timedelta = dt.timedelta(0)) -> dict[str, dt.datetime]:
        """Poll up to the present minus ``lag``, leaving room for commits that land late."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return self.poll(poll, now - lag)

    def read_log(self) -> DataFrame:
        """Every record written so far (repeats of a retried poll replaced, not added)."""
        return self.spark.read.parquet(self.log_dir).drop("batch")


def poll_increasing_id(df: DataFrame, id_column: str, mark: int) -> DataFrame:
    """Rows whose id is strictly above ``mark`` (incrementing mode)."""
    return df.where(F.col(id_column) > F.lit(mark))
