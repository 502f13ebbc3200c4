"""Streams equal their batch jobs across several input files and restarts."""

import datetime as dt
import os
import time
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.plans.orders import order_changes, order_table
from logweave.plans.words import running_word_counts, word_totals
from logweave.sources.logs import LOG_SCHEMA, read_log
from logweave.plans.telemetry import device_measure_pairs
from logweave.streaming import device_join
from logweave.sinks.streams import read_stream
from logweave.streaming.device_join import join_stream
from logweave.streaming.order_table import maintain_order_table, read_order_table
from logweave.streaming.word_counts import count_totals, count_updates, read_totals, read_updates

ARRIVAL_ORDER = ("offset", "partition")


def _split_log(spark, path, out_dir, parts=3, order=("timestamp", "partition", "offset")):
    """Write a small log as ``parts`` folders cut in ``order``, as it would arrive."""
    log = spark.read.parquet(path)
    ordered = log.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    folders = []
    for i in range(1, parts + 1):
        folder = os.path.join(out_dir, f"part{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def _feed(spark, folders, source_dir, run):
    """Move input in one file at a time, restarting the stream after each."""
    for folder in folders:
        spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(source_dir)
        run()


def test_word_totals_stream_equals_batch_across_restarts(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001", "text_log.parquet")
    folders = _split_log(spark, path, str(tmp_path / "parts"))
    source = str(tmp_path / "source")
    _feed(spark, folders, source, lambda: count_totals(spark, source, str(tmp_path / "totals"), str(tmp_path / "cp")))
    got = sorted(map(tuple, read_totals(spark, str(tmp_path / "totals")).collect()))
    want = sorted(map(tuple, word_totals(read_log(spark, path)).collect()))
    assert got == want


def test_running_count_stream_equals_batch_across_restarts(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001", "text_log.parquet")
    folders = _split_log(spark, path, str(tmp_path / "parts"), order=ARRIVAL_ORDER)
    source, out = str(tmp_path / "source"), str(tmp_path / "updates")
    _feed(spark, folders, source, lambda: count_updates(spark, source, out, str(tmp_path / "cp")))
    got = sorted(map(tuple, spark.read.parquet(out).select("word", "count", "partition", "offset", "position")
                     .collect()), key=str)
    want = sorted(map(tuple, running_word_counts(read_log(spark, path), by_arrival=True).collect()), key=str)
    assert got == want


def test_order_table_stream_equals_batch_across_restarts(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001", "order_log.parquet")
    folders = _split_log(spark, path, str(tmp_path / "parts"))
    source = str(tmp_path / "source")
    _feed(spark, folders, source,
          lambda: maintain_order_table(spark, source, str(tmp_path / "table"), str(tmp_path / "cp")))
    got = sorted(map(tuple, read_order_table(spark, str(tmp_path / "table")).collect()))
    want = sorted(map(tuple, order_table(order_changes(read_log(spark, path))).collect()))
    assert got == want


def test_join_stream_equals_batch_join(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    device_path, measure_path = os.path.join(data_dir, "device.parquet"), os.path.join(data_dir, "measure.parquet")
    beats, name = str(tmp_path / "beats"), "join_" + uuid.uuid4().hex[:12]
    dschema = spark.read.parquet(device_path).schema
    mschema = spark.read.parquet(measure_path).schema
    device_join.prepare_heartbeats(spark, beats, dschema, mschema)
    args = (spark, device_path, measure_path, name, str(tmp_path / "cp"), beats)
    join_stream(*args)
    device_join.close_windows(spark, beats, dschema, mschema, lambda: join_stream(*args, closing=True))
    got = sorted(map(tuple, read_stream(spark, name).collect()), key=str)
    batch = device_measure_pairs(spark.read.parquet(device_path), spark.read.parquet(measure_path))
    assert got == sorted(map(tuple, batch.collect()), key=str)


def test_running_count_stream_takes_many_small_batches_at_once(spark, data_root, tmp_path):
    path = os.path.join(data_root, "sf0.001", "text_log.parquet")
    folders = _split_log(spark, path, str(tmp_path / "parts"), parts=5, order=ARRIVAL_ORDER)
    silent = str(tmp_path / "silent")     # lines without a value have no words
    spark.read.parquet(path).where("value is null").withColumn("offset", F.col("offset") + 10**9).coalesce(1).write.parquet(silent)
    source, out = str(tmp_path / "source"), str(tmp_path / "updates")
    for run in ([silent], folders[:3], [silent], folders[3:]):
        for folder in run:
            spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(source)
            time.sleep(0.02)     # files are taken in order of their time
        count_updates(spark, source, out, str(tmp_path / "cp"), max_files_per_trigger=1)
    got = sorted(map(tuple, read_updates(spark, out).collect()), key=str)
    want = sorted(map(tuple, running_word_counts(read_log(spark, path), by_arrival=True).collect()), key=str)
    assert got == want


def test_running_count_stream_writes_odd_lines_once(spark, tmp_path):
    # Made-up lines: common words, missing, empty and blank values, null keys, and records delivered twice.
    values = ["the cat", "The dog, the end.", "", None, " ...", "-the İ"]
    start = dt.datetime(2025, 3, 1)
    rows = [(f"k{i}" if i % 4 else None, values[i % 6], "lines", 0, i, start) for i in range(120)]
    source, out = str(tmp_path / "source"), str(tmp_path / "updates")
    arrived = []
    for part in (rows[:50] + rows[:5], rows[50:] + rows[50:60]):
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        arrived += part
        count_updates(spark, source, out, str(tmp_path / "cp"))
    got = sorted(map(tuple, read_updates(spark, out).collect()))
    log = spark.createDataFrame(arrived, LOG_SCHEMA)
    assert got == sorted(map(tuple, running_word_counts(log, by_arrival=True).collect()))
    written = [f for f in tmp_path.rglob("*.parquet") if f.is_file() and "position" in pq.read_schema(f).names]
    assert written and all(f.is_relative_to(out) for f in written)


def test_sync_stream_equals_batch_sync(spark, data_root):
    from logweave.plans.telemetry import telemetry_table_sync
    from logweave.streaming.table_sync import telemetry_sync_stream

    data_dir = os.path.join(data_root, "odd")
    streamed = sorted(map(tuple, telemetry_sync_stream(spark, data_dir).collect()), key=str)
    batch = sorted(map(tuple, telemetry_table_sync(spark, data_dir).collect()), key=str)
    assert streamed == batch


def test_join_stream_emits_unmatched_reports_at_the_end_of_input(spark, tmp_path):
    # Made-up reports and measurements; the last report has no measurement in its window.
    t = dt.datetime(2025, 3, 31, 22, 0)
    device = spark.createDataFrame(
        [("a", "n", 1, t), ("b", "n", 2, t + dt.timedelta(minutes=50)), ("c", "n", 3, t + dt.timedelta(minutes=59)),
         ("d", "n", None, t)],
        "device_id string, device_name string, measure_id long, created_at timestamp_ntz")
    measure = spark.createDataFrame([(1, t + dt.timedelta(minutes=30)), (2, t - dt.timedelta(hours=3))],
                                    "measure_id long, created_at timestamp_ntz")
    device.write.parquet(str(tmp_path / "device"))
    measure.write.parquet(str(tmp_path / "measure"))
    beats, name = str(tmp_path / "beats"), "join_" + uuid.uuid4().hex[:12]
    device_join.prepare_heartbeats(spark, beats, device.schema, measure.schema)
    args = (spark, str(tmp_path / "device"), str(tmp_path / "measure"), name, str(tmp_path / "cp"), beats)
    join_stream(*args)
    device_join.close_windows(spark, beats, device.schema, measure.schema, lambda: join_stream(*args, closing=True))
    got = sorted((r["device_id"], r["m_measure_id"]) for r in read_stream(spark, name).collect())
    assert got == [("a", 1), ("b", None), ("c", None), ("d", None)]


def test_avro_copy_across_restarts_equals_input(spark, data_root, tmp_path):
    from logweave.streaming.avro_copy import copy_to_avro, read_avro

    path = os.path.join(data_root, "odd", "device.parquet")
    device = spark.read.parquet(path)
    parts = device.randomSplit([1.0, 1.0, 1.0], seed=5)
    source, out, cp = str(tmp_path / "source"), str(tmp_path / "avro"), str(tmp_path / "cp")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        copy_to_avro(spark, source, out, cp)
    copy = read_avro(spark, out, device.columns)
    assert copy.exceptAll(device).count() == 0 and device.exceptAll(copy).count() == 0


def test_declared_stream_decodes_a_streaming_log_like_the_batch_job(spark, data_root, tmp_path):
    from logweave.operators.changes import decode_columns, unwrap
    from logweave.plans.changes import DEVICE_COLUMNS, declared_device_stream
    from logweave.sources.logs import read_log_stream
    from logweave.streaming.runs import run_available

    data_dir = os.path.join(data_root, "odd")
    log = read_log_stream(spark, os.path.join(data_dir, "change_log.parquet"))
    rows = unwrap(log.where(F.col("topic") == "pg_topic_device"))
    typed = rows.select("partition", "offset", "timestamp", *decode_columns(rows, DEVICE_COLUMNS))
    out = str(tmp_path / "typed")
    run_available(typed.writeStream.format("parquet").option("path", out), str(tmp_path / "cp"))
    streamed = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    assert streamed == sorted(map(tuple, declared_device_stream(spark, data_dir).collect()), key=str)


def test_order_filter_stream_equals_batch_across_restarts(spark, data_root, tmp_path):
    from logweave.plans.orders import emitted_orders, rejected_orders
    from logweave.streaming.order_stream import filter_orders, read_output

    path = os.path.join(data_root, "odd", "order_log.parquet")
    folders = _split_log(spark, path, str(tmp_path / "parts"))
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    _feed(spark, folders, source, lambda: filter_orders(spark, source, out, str(tmp_path / "cp")))
    log = read_log(spark, path)
    for kind, batch in (("emitted", emitted_orders(log)), ("rejects", rejected_orders(log))):
        streamed = read_output(spark, out, kind)
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0, kind
    totals = read_output(spark, out, "stage_counts").agg(F.sum("input"), F.sum("emitted")).first()
    assert totals[0] == log.count() and totals[1] == emitted_orders(log).count()


def test_join_stream_over_several_runs_equals_batch_join_and_stays_closed(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    paths, schemas = {}, {}
    for name in ("device", "measure"):
        table = os.path.join(data_dir, f"{name}.parquet")
        schemas[name] = spark.read.parquet(table).schema
        paths[name] = _split_log(spark, table, str(tmp_path / name), order=("created_at",))
    name = "join_" + uuid.uuid4().hex[:12]
    beats, sources = str(tmp_path / "beats"), [str(tmp_path / "in" / name) for name in paths]
    device_join.prepare_heartbeats(spark, beats)
    args = (spark, *sources, name, str(tmp_path / "cp"), beats)
    for parts in zip(*paths.values()):
        for part, source in zip(parts, sources):
            spark.read.parquet(part).write.mode("append").parquet(source)
        join_stream(*args)
    device_join.close_windows(spark, beats, *schemas.values(), lambda: join_stream(*args, closing=True))
    got = sorted(map(tuple, read_stream(spark, name).collect()), key=str)
    batch = device_measure_pairs(*[spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in paths])
    assert got == sorted(map(tuple, batch.collect()), key=str)
    with pytest.raises(RuntimeError, match="closed"):
        join_stream(*args)


def test_row_state_stream_equals_batch_merge_in_any_cut(spark, data_root, tmp_path):
    from logweave.plans.changes import telemetry_cdc_merge
    from logweave.streaming import row_state

    data_dir = os.path.join(data_root, "sf0.001")
    path = os.path.join(data_dir, "change_log.parquet")
    folders = _split_log(spark, path, str(tmp_path / "parts"), order=("offset", "partition"))
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    # Newest records first, then the oldest, and the first part once more.
    _feed(spark, [*reversed(folders), folders[0]], source,
          lambda: row_state.merge_changes(spark, source, out, str(tmp_path / "cp")))
    got = sorted(map(tuple, row_state.read_state(spark, out).drop("offset").collect()))
    assert got == sorted(map(tuple, telemetry_cdc_merge(spark, data_dir).collect()))
