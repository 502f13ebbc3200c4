"""Change records: JSON status, envelopes, unwrapping, CDC merge and keyed sinks."""

import datetime as dt
import json

from pyspark.sql import functions as F

from logweave.functions.json_values import json_status
from logweave.operators.changes import decode_columns, row_changes, unwrap
from logweave.plans.changes import MEASURE_COLUMNS, id_field_by_topic, quarantine
from logweave.sinks import keyed


def _log(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(k, v, t, 0, o, base + dt.timedelta(seconds=o)) for o, (t, k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "key string, value string, topic string, partition int, offset long, "
                                       "timestamp timestamp")


def test_json_status(spark):
    # Values made up for the test, including truncated and corrupted JSON.
    values = ['{"a":1}', "{}", " {\n \"a\": [1] }\n", "[]", "null", '{"a":1', "<p>x</p>", '{"a":1} x',
              '{"a":"\u0001"}', None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(json_status(F.col("v"))).collect()]
    assert got == ["object", "object", "object", "not_object", "not_object", "not_json", "not_json", "not_json",
                   "not_json", "tombstone"]


# Change records made up for the test: a plain row, an insert, a delete, a tombstone, junk, and an
# object whose "op" is not a string.
ENVELOPES = [
    ("pg_topic_measure", "1", '{"measure_id":1,"Ppeak":"12.5","created_at":1704067200000}'),
    ("pg_topic_measure", "2", '{"before":null,"after":{"measure_id":2,"ppeak":3},"op":"c","ts_ms":1}'),
    ("pg_topic_measure", "1", '{"before":{"measure_id":1},"after":null,"op":"d","ts_ms":2}'),
    ("pg_topic_measure", "3", None),
    ("pg_topic_measure", "4", "not json"),
    ("pg_topic_measure", "5", '{"op":5,"after":{"x":1}}'),
]


def test_unwrap_and_decode(spark):
    rows = unwrap(_log(spark, ENVELOPES))
    decoded = rows.select("offset", *decode_columns(rows, MEASURE_COLUMNS[:2] + MEASURE_COLUMNS[-1:])).collect()
    by_offset = {r["offset"]: r for r in decoded}
    assert sorted(by_offset) == [0, 1, 5]
    assert by_offset[0]["ppeak"] == 12.5 and by_offset[0]["created_at"] == dt.datetime(2024, 1, 1)
    assert by_offset[1]["measure_id"] == 2 and by_offset[1]["ppeak"] == 3.0
    # An object whose "op" is not a string is a plain row, not an envelope.
    assert by_offset[5]["measure_id"] is None


def test_cdc_merge_applies_deletes_and_survives_replay(spark, tmp_path):
    log = _log(spark, ENVELOPES)
    changes = row_changes(log, id_field_by_topic()).where(F.col("change").isNotNull()).select(
        "topic", "row_id", F.col("doc").alias("value"), "partition", "offset", "timestamp")
    table = str(tmp_path / "state")
    keyed.write_changes(changes, table, 0)
    first = keyed.read_documents(spark, table, ["topic", "row_id"], ["offset", "timestamp", "partition"])
    state = {r["row_id"]: json.loads(r["value"]) for r in first.collect()}
    assert state == {"2": {"measure_id": 2, "ppeak": 3}}
    # Replaying the same batch, and an older record in a later batch, changes nothing.
    keyed.write_changes(changes, table, 0)
    keyed.write_changes(changes.where(F.col("offset") == 0), table, 1)
    again = keyed.read_documents(spark, table, ["topic", "row_id"], ["offset", "timestamp", "partition"])
    assert {r["row_id"]: json.loads(r["value"]) for r in again.collect()} == state


def test_quarantine_keeps_one_row_per_input(spark):
    log = _log(spark, ENVELOPES)
    q = quarantine(log).collect()
    assert len(q) == len(ENVELOPES)
    assert [(r["status"], r["reason"]) for r in q][3:5] == [("tombstone", None), ("rejected", "not_json")]


def test_schema_header_round_trip(spark):
    from logweave.functions.numbers import header_schema_id, strip_schema_header, with_schema_header

    df = spark.createDataFrame([('{"a":1}',), ("",)], "v string")
    framed = df.select(with_schema_header(F.col("v").cast("binary"), 258).alias("value"))
    back = framed.select(header_schema_id(F.col("value")).alias("id"),
                         strip_schema_header(F.col("value")).cast("string").alias("v")).collect()
    assert [(r["id"], r["v"]) for r in back] == [(258, '{"a":1}'), (258, "")]
    assert bytes(framed.first()["value"][:5]) == b"\x00\x00\x00\x01\x02"


def test_filtered_changelog_snapshot_equals_filtered_snapshot(spark):
    from logweave.operators.latest import latest_by_key, table_filter

    rows = [("a", "1", 0), ("a", "20", 1), ("b", "30", 2), ("b", "2", 3), ("c", None, 4), ("c", "40", 5)]
    log = spark.createDataFrame(rows, "key string, value string, offset long")
    keep = F.col("value").cast("int") > 10
    via_changelog = latest_by_key(table_filter(log, keep), ["key"], ["offset"], drop_tombstones="value")
    snapshot = latest_by_key(log, ["key"], ["offset"], drop_tombstones="value")
    assert sorted(map(tuple, via_changelog.collect())) == sorted(map(tuple, snapshot.where(keep).collect()))


def test_compaction_keeps_documents_and_tombstones(spark, tmp_path):
    rows = [("a", "1", 0), ("b", "2", 1), ("a", None, 2), ("c", "3", 3), ("b", "5", 4), ("a", "7", 5)]
    table = str(tmp_path / "docs")
    schema = "key string, value string, offset long"
    for i, row in enumerate(rows):
        keyed.write_changes(spark.createDataFrame([row], schema), table, i)
        if i == 2:
            keyed.compact(spark, table, ["key"], ["offset"], 2)

    def docs(upto=None):
        return sorted(map(tuple, keyed.read_documents(spark, table, ["key"], ["offset"], upto=upto).collect()))

    assert docs(upto=2) == [("b", "2", 1)]
    assert docs() == [("a", "7", 5), ("b", "5", 4), ("c", "3", 3)]
    # A replayed older record after the snapshot cannot revive or replace anything.
    keyed.write_changes(spark.createDataFrame([("a", "1", 0)], schema), table, 9)
    assert docs() == [("a", "7", 5), ("b", "5", 4), ("c", "3", 3)]


def test_absurd_stamps_decode_to_null(spark):
    # Made-up values: a stamp far beyond the representable range, and one written as text.
    log = _log(spark, [("pg_topic_measure", "1", '{"measure_id":1,"created_at":1e300}'),
                       ("pg_topic_measure", "2", '{"measure_id":2,"created_at":"1704067200000"}')])
    rows = unwrap(log)
    got = [r["created_at"] for r in rows.select(*decode_columns(rows, [("created_at", "epoch_millis")])).collect()]
    assert got == [None, dt.datetime(2024, 1, 1)]


def test_outcomes_tell_wrong_fields_from_tombstones(spark):
    from logweave.plans.changes import MEASURE_COLUMNS, declared_records

    # Made-up records: only the second, fourth and fifth fail to convert.
    values = ['{"measure_id": 1, "Ppeak": "2.5"}', '{"measure_id": 1, "ppeak": "high"}', None, "[1]", '{"measure_id"',
              '{"measure_id": 1, "ppeak": null}', '{"op": "d", "before": {"measure_id": "x"}, "after": null}']
    log = spark.createDataFrame(list(enumerate(values)), "offset long, value string")
    found = declared_records(log, MEASURE_COLUMNS).where("outcome in ('rejected', 'partial')")
    assert sorted(r["offset"] for r in found.collect()) == [1, 3, 4]
