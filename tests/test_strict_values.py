import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from logweave.functions.json_values import json_status
from logweave.functions.text import split_words
from logweave.functions.timecols import ntz_epoch_millis

STATUS = {
    '{"a":1} {"b":2}': "not_json", '{"a":1}}': "not_json", '{"a":1} junk }': "not_json", "123 abc": "not_json",
    "null x": "not_json", "[] }": "not_json", '{"a":1}] x': "not_json", "": "not_json", '{"a":': "not_json",
    ' {"a": [1]} \n': "object", "[1,2]": "not_object", "12": "not_object", "null": "not_object", '"x"': "not_object",
}


def test_text_after_a_json_value_is_rejected(spark):
    rows = spark.createDataFrame([(x,) for x in STATUS], "text string")
    assert {r.text: r.status for r in rows.select("text", json_status(F.col("text")).alias("status")).collect()} == STATUS


def test_long_runs_of_separators_split_in_linear_time(spark):
    line = spark.createDataFrame([("漢" * 80_000 + "a",)], "text string")
    line.select(F.size(split_words(F.col("text")))).first()
    start = time.monotonic()
    assert line.select(F.size(split_words(F.col("text")))).first()[0] == 2
    assert time.monotonic() - start < 5


@pytest.mark.parametrize("stamp, millis", [
    (dt.datetime(9999, 12, 31, 23, 59, 59, 999999), 253402300799999), (dt.datetime(1969, 12, 31, 23, 59, 59, 999999), -1),
])
def test_milliseconds_round_down(spark, stamp, millis):
    row = spark.createDataFrame([(stamp,)], "t timestamp_ntz").select(ntz_epoch_millis(F.col("t"))).first()
    assert row[0] == millis
