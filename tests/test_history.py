import json
import os

import pytest
from pyspark.sql import functions as F

from logweave.operators.changes import row_changes
from logweave.plans import changes, history

from tests.test_change_model import ID_FIELDS, as_object, field_ci, is_envelope, load, unwrapped


def effects(data_dir):
    """Per topic and row id, the effects in order: (offset, timestamp, partition) and the object or None."""
    found = {}
    for r in load(data_dir):
        obj, id_field = as_object(r["value"]), ID_FIELDS[r["topic"]]
        if r["value"] is None:
            row_id, doc = r["key"], None
        elif obj is None:
            continue
        else:
            delete = is_envelope(obj) and obj["op"] == "d"
            row = obj.get("before") if delete else obj["after"] if is_envelope(obj) else obj
            row_id = field_ci(row, id_field) if isinstance(row, dict) else None
            doc = None if delete else row
        if row_id is not None:
            found.setdefault((r["topic"], str(row_id)), {})[r["offset"], r["timestamp"], r["partition"]] = doc
    return found


def expected(data_dir):
    out = []
    for (topic, row_id), by_order in effects(data_dir).items():
        ordered, times, version = sorted(by_order), [], 0
        for _, stamp, _ in ordered:
            times.append(max(stamp, times[-1]) if times else stamp)
        for i, order in enumerate(ordered):
            if by_order[order] is not None:
                version += 1
                end = times[i + 1] if i + 1 < len(times) else None
                out.append((topic, row_id, version, json.dumps(by_order[order], sort_keys=True), order[0], times[i].replace(tzinfo=None), end and end.replace(tzinfo=None)))
    return sorted(out, key=str)


def rows_of(frame):
    return sorted(((r.topic, r.row_id, r.version, json.dumps(json.loads(r.value), sort_keys=True), r.offset, r.valid_from, r.valid_to)
                   for r in frame.collect()), key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_history_matches_replaying_every_row(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    versions = history.telemetry_row_history(spark, data_dir)
    assert rows_of(versions) == expected(data_dir)
    current = {(r.topic, r.row_id, r.value) for r in versions.where("valid_to is null").collect()}
    assert current == {tuple(r) for r in changes.telemetry_cdc_merge(spark, data_dir).collect()}


def test_a_row_with_many_effects_is_ordered_in_chunks(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    found = row_changes(changes.change_log(spark, data_dir), changes.id_field_by_topic()).where("change is not null")
    for fraction in (None, 0.9):
        assert rows_of(history.row_versions(found, rows_per_chunk=3, sample_fraction=fraction)) == expected(data_dir)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reports_hold_the_versions_in_force(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    versions = {}
    for topic, row_id, _, value, _, since, until in expected(data_dir):
        versions.setdefault((topic, row_id), []).append((since, until, value))
    want, names = {}, ["measure", "device_status", "ventilationsettings", "alarmssettings"]
    for r in load(data_dir):
        if r["topic"] == "pg_topic_device" and (obj := unwrapped(r)) is not None:
            stamp, found = r["timestamp"].replace(tzinfo=None), []
            for name in names:
                spans = versions.get((f"pg_topic_{name}", str(field_ci(obj, ID_FIELDS[f"pg_topic_{name}"]))), [])
                found.append(next((v for since, until, v in spans if since <= stamp and (until is None or stamp < until)), None))
            want[r["partition"], r["offset"]] = (stamp, field_ci(obj, "device_id"), *found)
    text = lambda value: value and json.dumps(json.loads(value), sort_keys=True)
    rows = history.device_reports_as_of(spark, data_dir).collect()
    assert len(rows) == len(want) and any(r.measure for r in rows)
    assert {(r.partition, r.offset): (r.timestamp, r.device_id, *(text(r[n]) for n in names)) for r in rows} == want
