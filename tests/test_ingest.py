"""Insert-time polls: bounds, marks and repeated polls."""

import datetime as dt
import os

from pyspark.sql import functions as F

from logweave.sources.ingest import TimestampPoller
from logweave.sources.tables import TABLE_NAMES


def _rows(df):
    return sorted(map(tuple, df.select("poll", "topic", "created_at").collect()), key=str)


def _stored(spark, folder):
    return {(r["poll"], r["table"]): r["mark"] for r in spark.read.json(str(folder)).collect()}


def test_polls_resume_from_stored_marks_and_can_be_repeated(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    uppers = [dt.datetime(2025, 3, 1) + dt.timedelta(days=k) for k in range(1, 6)]
    args = (spark, data_dir, TABLE_NAMES, "pg_topic_", str(tmp_path / "log"), str(tmp_path / "state"))
    first = TimestampPoller(*args)
    first.catch_up(1, uppers[:3])
    TimestampPoller(*args).catch_up(4, uppers[3:])
    bounds, marks = _stored(spark, tmp_path / "state/bounds"), _stored(spark, tmp_path / "state/marks")
    assert all(bounds[k, t] == marks[k - 1, t] for k in range(2, 6) for t in TABLE_NAMES)
    taken = _rows(first.read_log())
    want = 0
    for name in TABLE_NAMES:
        stamps = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).select("created_at")
        want += stamps.where(F.col("created_at") < F.lit(uppers[-1]).cast("timestamp_ntz")).count()
    assert len(taken) == want

    # The last poll stopped before it stored its marks.
    (tmp_path / "state/marks/5.json").unlink()
    again = TimestampPoller(*args)
    again.poll(5, uppers[4])
    latest = dict(again.marks)
    assert _rows(again.read_log()) == taken
    # An early poll is repeated; later ones go on from the last mark.
    again.poll(1, uppers[0])
    assert _rows(again.read_log()) == taken and again.marks == latest


def test_rows_are_taken_strictly_between_mark_and_upper(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    poller = TimestampPoller(spark, data_dir, ["measure"], "pg_topic_", str(tmp_path / "log"), str(tmp_path / "st"))
    poller.marks = {"measure": dt.datetime(2025, 3, 10)}
    poller.poll(1, dt.datetime(2025, 3, 20))
    measure = spark.read.parquet(os.path.join(data_dir, "measure.parquet"))
    want = measure.where((F.col("created_at") > F.lit(dt.datetime(2025, 3, 10)).cast("timestamp_ntz"))
                         & (F.col("created_at") < F.lit(dt.datetime(2025, 3, 20)).cast("timestamp_ntz"))).count()
    assert poller.read_log().count() == want
