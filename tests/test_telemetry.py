"""Telemetry jobs: document sync keyed by insert time, loading with defaults, serial ids."""

import json
import os

from pyspark.sql import functions as F

from logweave.operators.keys import assign_serial_ids
from logweave.plans import telemetry


def test_sync_keeps_one_document_per_insert_time(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    docs = telemetry.telemetry_table_sync(spark, data_dir)
    per_topic = {r["topic"]: r["n"] for r in docs.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name in ("device", "measure", "device_status", "ventilationsettings", "alarmssettings"):
        stamps = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).where(
            F.col("created_at").isNotNull()).select("created_at").distinct().count()
        assert per_topic.get("postgres_debezium_pg_topic_" + name, 0) == stamps
    for r in docs.limit(50).collect():
        assert json.loads(r["value"])["created_at"] == int(r["key"])


def test_load_with_defaults_keeps_nulls_and_shares_one_instant(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    loaded = telemetry.load_device_defaults(spark, data_dir)
    device = spark.read.parquet(os.path.join(data_dir, "device.parquet"))
    short = device.where((F.coalesce(F.char_length("device_id"), F.lit(0)) <= 100)
                         & (F.coalesce(F.char_length("device_name"), F.lit(0)) <= 100))
    assert loaded.count() == short.count()
    assert loaded.select("created_at").distinct().count() == 1
    assert loaded.where(F.col("device_name").isNull()).count() == short.where(F.col("device_name").isNull()).count()


def test_serial_ids_cover_one_to_n_over_many_partitions(spark):
    # Made-up rows spread over several partitions, with repeats.
    df = spark.createDataFrame([(i % 7, "x") for i in range(200)], "a int, b string").repartition(5)
    ids = sorted(r["id"] for r in assign_serial_ids(df, "id").collect())
    assert ids == list(range(1, 201))


def test_quantiles_within_rank_bound(spark, data_root):
    import bisect

    import pyarrow.parquet as pq

    data_dir = os.path.join(data_root, "sf0.01")
    measure = pq.read_table(os.path.join(data_dir, "measure.parquet")).to_pydict()
    for r in telemetry.measure_quantiles(spark, data_dir).collect():
        values = sorted(v for v in measure[r["column_name"]] if v is not None and v != -999.0)
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["q50"]), (0.95, r["q95"]), (0.99, r["q99"])):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            # Some rank among the value's copies lies within 0.01 n of q n.
            assert lo < hi and lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r["column_name"], q)


def test_avro_copy_equals_the_table(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    copy = telemetry.avro_transcode(spark, data_dir)
    device = spark.read.parquet(os.path.join(data_dir, "device.parquet"))
    assert copy.schema == device.schema
    assert copy.exceptAll(device).count() == 0 and device.exceptAll(copy).count() == 0


def test_serial_ids_of_a_stable_scan(spark, data_root):
    measure = spark.read.parquet(os.path.join(data_root, "sf0.01", "measure.parquet")).drop("measure_id")
    ids = sorted(r["id"] for r in assign_serial_ids(measure, "id").select("id").collect())
    assert ids == list(range(1, measure.count() + 1))
