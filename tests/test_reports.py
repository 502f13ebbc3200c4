import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from logweave.plans import reports
from logweave.plans.telemetry import table
from logweave.sources.tables import TELEMETRY_TABLES

from tests.sql_check import assert_same_rows, duckdb_rows

EPOCH = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_episodes_equal_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(reports.alarm_episodes(spark, data_dir).collect(), duckdb_rows(data_dir, reports.ALARM_EPISODES_SQL))


def test_episodes_continue_across_chunks(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    judged = reports.judged_alarms(*[table(spark, data_dir, name) for name in ("device", "measure", "alarmssettings")])
    for fraction in (None, 0.5):
        got = reports.episodes(judged, rows_per_chunk=5, sample_fraction=fraction)
        assert_same_rows(got.collect(), duckdb_rows(data_dir, reports.ALARM_EPISODES_SQL))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_mode_hours_equal_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(reports.device_mode_hours(spark, data_dir).collect(), duckdb_rows(data_dir, reports.DEVICE_MODE_HOURS_SQL))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_documents_hold_every_named_row(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)

    def rows(name):
        found = pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=TELEMETRY_TABLES[name][1]).to_pylist()
        for row in found:
            stamp = row["created_at"]
            row["_at"], row["created_at"] = stamp, stamp and (stamp - EPOCH) // dt.timedelta(milliseconds=1)
        return found

    latest = {}
    for name in reports.NAMED_TABLES:
        id_column, by_id = TELEMETRY_TABLES[name][0], {}
        for row in rows(name):
            if row[id_column] is not None:
                by_id.setdefault(row[id_column], []).append(row)
        latest[name] = {i: [r for r in found if r["_at"] == max((x["_at"] for x in found if x["_at"]), default=None)] for i, found in by_id.items()}
    plain = lambda row: {k: v for k, v in row.items() if k != "_at"}
    wanted, got = {}, {}
    for row in rows("device"):
        wanted.setdefault(json.dumps(plain(row), sort_keys=True), []).append(row)
    for r in reports.device_report_documents(spark, data_dir).collect():
        document = json.loads(r.document)
        named = {name: document.pop(name) for name in reports.NAMED_TABLES}
        got.setdefault(json.dumps(document, sort_keys=True), []).append(r)
        for name, found in named.items():
            choices = latest[name].get(document[TELEMETRY_TABLES[name][0]])
            assert found in [plain(c) for c in choices] if choices else found is None
    assert {k: len(v) for k, v in got.items()} == {k: len(v) for k, v in wanted.items()}
    assert all((r.device_id, r.created_at) == (wanted[k][0]["device_id"], wanted[k][0]["_at"]) for k, v in got.items() for r in v[:1])
