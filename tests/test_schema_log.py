import json
import os

import pytest
from pyspark.sql import functions as F

from logweave.operators.changes import unwrap
from logweave.plans import schema_log
from logweave.plans.changes import change_log

from tests.test_change_model import load, unwrapped


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_log_reads_back_by_the_schema_of_each_record(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    objects = [(r["topic"], r["partition"], r["offset"], obj) for r in load(data_dir) if (obj := unwrapped(r)) is not None]
    first = {}
    for topic, partition, offset, obj in objects:
        schema = topic, frozenset(obj)
        first[schema] = min(first.get(schema, (offset, partition)), (offset, partition))
    version = {s: 1 + sum(o[0] == s[0] and first[o] < first[s] for o in first) for s in first}
    text = lambda obj: json.dumps(obj, sort_keys=True)
    want = sorted((t, p, o, version[t, frozenset(obj)], text(obj)) for t, p, o, obj in objects)
    rows = schema_log.schema_versioned_log(spark, data_dir).collect()
    assert sorted((r.topic, r.partition, r.offset, r.version, text(json.loads(r.value))) for r in rows) == want
    ids = {(r.schema_id, r.topic, frozenset(json.loads(r.value))) for r in rows}
    assert len(ids) == len(first) == len({i for i, _, _ in ids}) and min(ids)[0] > 0
    assert all(bytes(r.record) == b"\0" + r.schema_id.to_bytes(4, "big") + r.value.encode() for r in rows)


def test_later_records_keep_the_ids_already_given(spark, data_root, tmp_path):
    rows = unwrap(change_log(spark, os.path.join(data_root, "odd")))
    store = schema_log.SchemaStore(spark, str(tmp_path / "schemas"))
    known = []
    for part in (rows.where("offset % 3 = 1"), rows.where("offset % 3 = 1"), rows):
        schema_log.encode(part, store).write.mode("append").parquet(str(tmp_path / "log"))
        now = sorted(map(str, store.schemas().collect()))
        assert set(known) <= set(now)
        known = now
    read = schema_log.decode(spark.read.parquet(str(tmp_path / "log")), store)
    assert read.where("value is null").count() == 0
    # Made-up records that don't fit the schema they name, or name none.
    odd = spark.createDataFrame([(b'\0\0\0\0\x01{"x":1}',), (b"\0\x7f\0\0\0{}",), (b"\x01\0\0\0\x01{}",)], "record binary")
    assert schema_log.decode(odd, store).agg(F.count("*"), F.count("value")).first()[:] == (3, 0)
