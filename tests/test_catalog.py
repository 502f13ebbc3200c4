import json
import os
import re

import pytest
from pyspark.sql import functions as F

from logweave.plans import catalog
from logweave.streaming.runs import run_available

from tests.test_change_model import load, unwrapped

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def expected(objects):
    """``objects``: pairs of a topic and JSON text."""
    records, found = {}, {}
    for topic, text in objects:
        records[topic] = records.get(topic, 0) + 1
        filled = set()
        for name, value in json.loads(text, parse_int=str, parse_float=str).items():
            kinds = found.setdefault((topic, name.lower()), [set(), 0])
            if value is not None:
                filled.add(name.lower())
                if isinstance(value, str) and NUMBER.fullmatch(value):
                    whole = value.lstrip("-").isdigit() and -(2**63) <= int(value) < 2**63
                    kinds[0].add("bigint" if whole else "double")
                else:
                    kinds[0].add("string")
        for name in filled:
            found[topic, name][1] += 1
    kind = lambda k: "string" if "string" in k or not k else "double" if "double" in k else "bigint"
    return sorted((t, n, kind(k), records[t], filled) for (t, n), (k, filled) in found.items())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_catalog_matches_reading_every_object(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    objects = [(r["topic"], json.dumps(obj)) for r in load(data_dir) if (obj := unwrapped(r)) is not None]
    assert sorted(map(tuple, catalog.telemetry_stream_catalog(spark, data_dir).collect())) == expected(objects)


def test_types_follow_how_values_are_written(spark):
    # Made-up objects with numbers at the edge of a type.
    values = ['{"a":1,"B":1.0,"c":"7","d":1e2,"e":null,"f":true,"g":9223372036854775808,"h":" 1","i":{"x":1},"j":-0}',
              '{"A":"2","a":3,"b":null,"c":"-1.5","e":null,"g":1,"j":"01"}', "{}"]
    rows = [("t", v) for v in values] + [("empty", "{}")]
    got = catalog.topic_columns(spark.createDataFrame(rows, "topic string, value string"))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_each_topic_is_a_typed_stream(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    columns = catalog.telemetry_stream_catalog(spark, data_dir).where("topic = 'pg_topic_measure'")
    stream = spark.table("typed_pg_topic_measure")
    assert stream.isStreaming and dict(stream.dtypes) == {r.column_name: r.data_type for r in columns.collect()}
    run_available(stream.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "cp"))
    written = spark.read.parquet(str(tmp_path / "out"))
    filled = written.agg(F.count("*").alias("records"), *[F.count(c).alias(c) for c in written.columns]).first()
    assert all((r.records, r.filled) == (filled.records, filled[r.column_name]) for r in columns.collect())
