"""Results do not depend on the session time zone: times are zoneless UTC or instants."""

import os

import pytest

from logweave.plans import changes, logs, telemetry

JOBS = [changes.topic_hourly_volume, telemetry.measure_hourly_averages, telemetry.measure_fault_counts,
        telemetry.ingest_poll_sequence, telemetry.telemetry_ingest_poll, logs.log_scan_from_time,
        telemetry.device_measure_join, changes.sync_lag_by_topic, telemetry.json_log_round_trip]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_another_session_time_zone(spark, data_root, job):
    data_dir = os.path.join(data_root, "sf0.001")
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)

    def rows():
        df = job(spark, data_dir)
        # Compare instants as epoch microseconds, so the display zone plays no part.
        cols = [f"unix_micros(`{f.name}`) AS `{f.name}`" if f.dataType.simpleString() == "timestamp"
                else f"`{f.name}`" for f in df.schema.fields]
        return sorted(map(tuple, df.selectExpr(*cols).collect()), key=str)

    try:
        spark.conf.set(key, "UTC")
        in_utc = rows()
        spark.conf.set(key, "Asia/Kolkata")
        elsewhere = rows()
    finally:
        spark.conf.set(key, before)
    assert in_utc == elsewhere
