"""Every query with equivalent SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from logweave.plans import changes, logs, orders, telemetry, words
from logweave.streaming import word_counts
from tests.sql_check import assert_same_rows, duckdb_rows

CASES = [
    ("log_scan", words.log_scan, words.LOG_SCAN_SQL),
    ("line_split", words.line_split, words.LINE_SPLIT_SQL),
    ("word_count_totals", words.word_count_totals, words.WORD_COUNT_TOTALS_SQL),
    ("word_count_updates", words.word_count_updates, words.WORD_COUNT_UPDATES_SQL),
    ("word_count_updates_stream", word_counts.word_count_updates_stream, words.WORD_COUNT_ARRIVALS_SQL),
    ("log_scan_from_time", logs.log_scan_from_time, logs.LOG_SCAN_FROM_TIME_SQL),
    ("union_logs", logs.union_text_and_orders, logs.UNION_LOGS_SQL),
    ("partition_offset_ranges", logs.partition_offset_ranges, logs.PARTITION_OFFSET_RANGES_SQL),
    ("late_records", logs.late_records, logs.LATE_RECORDS_SQL),
    ("order_rejects", orders.order_rejects, orders.ORDER_REJECTS_SQL),
    ("order_number_stream", orders.order_number_stream, orders.ORDER_NUMBER_STREAM_SQL),
    ("order_number_changes", orders.order_number_changes, orders.ORDER_NUMBER_CHANGES_SQL),
    ("order_number_table", orders.order_number_table, orders.ORDER_NUMBER_TABLE_SQL),
    ("order_latest_by_key", orders.order_latest_by_key, orders.ORDER_LATEST_BY_KEY_SQL),
    ("order_stage_counts", orders.order_stage_counts, orders.ORDER_STAGE_COUNTS_SQL),
    ("order_log_dedup", orders.order_log_dedup, orders.ORDER_LOG_DEDUP_SQL),
    ("change_quarantine", changes.change_quarantine, changes.CHANGE_QUARANTINE_SQL),
    ("topic_hourly_volume", changes.topic_hourly_volume, changes.TOPIC_HOURLY_VOLUME_SQL),
    ("keyless_sink", changes.keyless_sink, changes.KEYLESS_SINK_SQL),
    ("upsert_sink", changes.upsert_sink, changes.UPSERT_SINK_SQL),
    ("delete_on_null_sink", changes.delete_on_null_sink, changes.DELETE_ON_NULL_SINK_SQL),
    ("route_topics", changes.route_topics, changes.ROUTE_TOPICS_SQL),
    ("sync_lag_by_topic", changes.sync_lag_by_topic, changes.SYNC_LAG_BY_TOPIC_SQL),
    ("created_at_key_collisions", changes.created_at_key_collisions, changes.CREATED_AT_KEY_COLLISIONS_SQL),
    ("device_measure_join", telemetry.device_measure_join, telemetry.DEVICE_MEASURE_JOIN_SQL),
    ("device_join_coverage", telemetry.device_join_coverage, telemetry.DEVICE_JOIN_COVERAGE_SQL),
    ("measure_hourly_averages", telemetry.measure_hourly_averages, telemetry.MEASURE_HOURLY_AVERAGES_SQL),
    ("duplicate_id_check", telemetry.duplicate_id_check, telemetry.DUPLICATE_ID_CHECK_SQL),
    ("device_varchar_check", telemetry.device_varchar_check, telemetry.DEVICE_VARCHAR_CHECK_SQL),
    ("device_setting_changes", telemetry.device_setting_changes, telemetry.DEVICE_SETTING_CHANGES_SQL),
    ("measure_alarm_check", telemetry.measure_alarm_check, telemetry.MEASURE_ALARM_CHECK_SQL),
    ("ingest_incrementing_poll", telemetry.ingest_incrementing_poll, telemetry.INGEST_INCREMENTING_POLL_SQL),
    ("ingest_poll_sequence", telemetry.ingest_poll_sequence, telemetry.INGEST_POLL_SEQUENCE_SQL),
    ("json_log_round_trip", telemetry.json_log_round_trip, telemetry.JSON_LOG_ROUND_TRIP_SQL),
    ("key_skew_report", logs.key_skew_report, logs.KEY_SKEW_REPORT_SQL),
    ("device_snapshot", telemetry.device_snapshot, telemetry.DEVICE_SNAPSHOT_SQL),
    ("measure_fault_counts", telemetry.measure_fault_counts, telemetry.MEASURE_FAULT_COUNTS_SQL),
    ("device_report_gaps", telemetry.device_report_gaps, telemetry.DEVICE_REPORT_GAPS_SQL),
    ("late_measure_drops", telemetry.late_measure_drops, telemetry.LATE_MEASURE_DROPS_SQL),
    ("join_gap_histogram", telemetry.join_gap_histogram, telemetry.JOIN_GAP_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    result = job(spark, data_dir)
    assert_same_rows(result.collect(), duckdb_rows(data_dir, sql))
