"""Physical plans: filters and columns reach the scan, no Python in batch jobs, no global windows."""

import datetime as dt
import os

from logweave.plans import changes, logs, orders, telemetry, words
from logweave.sources.ingest import created_between
from logweave.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_poll_bounds_are_pushed_into_the_scan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = created_between(read_table(spark, data_dir, "measure"), dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 20))
    text = plan(rows.select("measure_id"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in text
    assert "LessThan(created_at," in text
    assert "ReadSchema: struct<measure_id:bigint,created_at:timestamp_ntz>" in text


def test_word_totals_read_only_the_value_column(spark, data_root):
    text = plan(words.word_count_totals(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<value:string>" in text
    assert "partial_count" in text


def test_batch_jobs_run_no_python_and_no_global_window(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    jobs = [words.word_count_totals, words.approx_top_words, logs.partition_offset_ranges, logs.late_records,
            orders.order_number_changes, orders.order_latest_by_key, orders.order_stage_counts,
            changes.change_quarantine, changes.unwrap_changes, changes.topic_hourly_volume,
            telemetry.device_measure_join, telemetry.device_snapshot, telemetry.measure_alarm_check,
            telemetry.device_setting_changes, telemetry.measure_quantiles, telemetry.duplicate_id_check]
    for job in jobs:
        text = plan(job(spark, data_dir))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__
        assert not has_global_window(text), job.__name__


def has_global_window(text: str) -> bool:
    """A Window printed as ``Window [functions], [order]`` has no partition columns: one task."""
    return any(line.lstrip(" +-:").startswith("Window [") and line.count("], [") < 2 for line in text.splitlines())


def test_global_window_check_detects_one(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    global_rank = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    keyed_rank = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    assert has_global_window(plan(global_rank)) and not has_global_window(plan(keyed_rank))


def test_left_join_keeps_null_keys_out_of_the_shuffle(spark, data_root):
    text = plan(telemetry.device_measure_join(spark, os.path.join(data_root, "sf0.001")))
    assert "Union" in text and "(isnull(measure_id" in text


def test_declared_stream_parses_each_value_once(spark, data_root):
    from logweave.plans.changes import MEASURE_COLUMNS, change_log, declared_records

    records = declared_records(change_log(spark, os.path.join(data_root, "sf0.001")), MEASURE_COLUMNS)
    plan = records._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parse_json") + plan.count("parsejson") <= 3     # the value itself and two checks of its form
