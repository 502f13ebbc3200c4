"""Change-log jobs against a plain-Python model of the same rules, on whole tables."""

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from logweave.plans import changes

ID_FIELDS = {"pg_topic_device": "device_id", "pg_topic_measure": "measure_id", "pg_topic_device_status": "status_id",
             "pg_topic_ventilationsettings": "ventilation_settings_id",
             "pg_topic_alarmssettings": "alarm_settings_id"}


def load(data_dir):
    return pq.read_table(os.path.join(data_dir, "change_log.parquet")).to_pylist()


def as_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_envelope(obj):
    return isinstance(obj.get("op"), str) and "after" in obj


def unwrapped(row):
    obj = as_object(row["value"])
    if obj is None:
        return None
    if is_envelope(obj):
        if obj["op"] == "d" or not isinstance(obj["after"], dict):
            return None
        return obj["after"]
    return obj


def field_ci(obj, name):
    for k, v in obj.items():
        if k.lower() == name:
            return v
    return None


def as_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


@pytest.fixture(params=["odd", "sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_unwrap_changes_model(spark, data_dir):
    want = sorted(((r["topic"], r["partition"], r["offset"]), json.dumps(unwrapped(r), sort_keys=True))
                  for r in load(data_dir) if unwrapped(r) is not None)
    got = sorted(((r["topic"], r["partition"], r["offset"]), json.dumps(json.loads(r["value"]), sort_keys=True))
                 for r in changes.unwrap_changes(spark, data_dir).collect())
    assert got == want


def test_declared_measure_stream_model(spark, data_dir):
    names = [c for c, _ in changes.MEASURE_COLUMNS]
    want = []
    for r in load(data_dir):
        if r["topic"] != "pg_topic_measure" or (obj := unwrapped(r)) is None:
            continue
        values = []
        for name in names:
            v = field_ci(obj, name)
            if name == "measure_id":
                d = as_double(v)
                values.append(None if d is None else int(d))
            elif name == "created_at":
                d = as_double(v)
                values.append(None if d is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(d)))
            else:
                values.append(as_double(v))
        want.append((r["partition"], r["offset"], *values))
    got = [tuple(r) for r in changes.declared_measure_stream(spark, data_dir).collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=str), sorted(want, key=str)):
        assert all(close(a, b) for a, b in zip(g, w)), (g, w)


def test_key_from_value_field_model(spark, data_dir):
    want = []
    for r in load(data_dir):
        obj = unwrapped(r)
        if obj is None or "created_at" not in obj:
            continue
        v = obj["created_at"]
        key = None if v is None else str(int(as_double(v))) if as_double(v) is not None else None
        want.append((r["topic"], r["partition"], r["offset"], key))
    got = [(r["topic"], r["partition"], r["offset"], r["key"])
           for r in changes.key_from_value_field(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_cdc_merge_model(spark, data_dir):
    best = {}
    for r in load(data_dir):
        id_field = ID_FIELDS.get(r["topic"])
        obj = as_object(r["value"])
        if r["value"] is None and r["key"] is not None:
            row_id, doc = r["key"], None
        elif obj is None:
            continue
        elif is_envelope(obj) and obj["op"] == "d":
            before = obj.get("before")
            raw = field_ci(before, id_field) if isinstance(before, dict) else None
            row_id, doc = (None if raw is None else str(raw)), None
        else:
            row = obj["after"] if is_envelope(obj) else obj
            if not isinstance(row, dict):
                continue
            raw = field_ci(row, id_field)
            row_id, doc = (None if raw is None else str(raw)), row
        if row_id is None or id_field is None:
            continue
        rank = (r["offset"], r["timestamp"], r["partition"])
        key = (r["topic"], row_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, doc)
    want = sorted((t, i, json.dumps(d, sort_keys=True)) for (t, i), (_, d) in best.items() if d is not None)
    got = sorted((r["topic"], r["row_id"], json.dumps(json.loads(r["value"]), sort_keys=True))
                 for r in changes.telemetry_cdc_merge(spark, data_dir).collect())
    assert got == want


def test_schemaless_ppeak_model(spark, data_dir):
    best = {}
    for r in load(data_dir):
        if r["topic"] != "pg_topic_measure" or r["key"] is None or (obj := as_object(r["value"])) is None:
            continue
        rank = (r["offset"], r["timestamp"], r["partition"])
        if r["key"] not in best or rank > best[r["key"]][0]:
            best[r["key"]] = (rank, obj)
    want = {}
    for key, (_, obj) in best.items():
        v = obj.get("ppeak")
        want[key] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    got = {r["key"]: r["ppeak"] for r in changes.schemaless_field_query(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def test_inferred_status_columns_model(spark, data_dir):
    names, rows = [], []
    for r in load(data_dir):
        if r["topic"] != "pg_topic_device_status" or (obj := unwrapped(r)) is None:
            continue
        lowered = {}
        for k, v in obj.items():
            lowered.setdefault(k.lower(), v)
            if k.lower() not in names:
                names.append(k.lower())
        rows.append(((r["partition"], r["offset"]), lowered))
    df = changes.inferred_status_stream(spark, data_dir)
    assert sorted(df.columns[2:]) == sorted(names)
    got = {(r["partition"], r["offset"]): r for r in df.collect()}
    for key, obj in rows:
        for name in names:
            v = obj.get(name)
            want = None if v is None else int(float(v))
            assert got[key][name] == want, (key, name)


def test_change_log_index_model(spark, data_dir):
    best = {}
    for r in load(data_dir):
        obj = unwrapped(r)
        stamp = None if obj is None else obj.get("created_at")
        if isinstance(stamp, bool) or not isinstance(stamp, (int, float)) or stamp != int(stamp):
            continue
        rank = (r["offset"], r["timestamp"], r["partition"])
        key = ("postgres_debezium_" + r["topic"], str(int(stamp)))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, obj)
    want = sorted((*key, rank[2], rank[0], json.dumps(obj, sort_keys=True)) for key, (rank, obj) in best.items())
    got = sorted((r["topic"], r["key"], r["partition"], r["offset"], json.dumps(json.loads(r["value"]), sort_keys=True))
                 for r in changes.change_log_index(spark, data_dir).collect())
    assert got == want
