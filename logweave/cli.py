"""Command-line runner: ``python -m logweave JOB DATA_DIR OUTPUT``.

Runs one job over the tables in ``DATA_DIR`` and writes its result as Parquet
to ``OUTPUT``.  ``python -m logweave --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweave.plans import catalog, changes, history, logs, orders, reports, schema_log, telemetry, words
from logweave.session import build_session
from logweave.sources import ranges
from logweave.streaming import (
    arrival_join, device_join, log_copy, order_stream, order_table, row_state, table_sync, topic_join, word_counts,
)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that takes (spark, data_dir), by name."""
    found: dict[str, Job] = {}
    for module in (words, logs, orders, changes, telemetry, reports, history, catalog, schema_log):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    found.update({
        "log_copy": log_copy.log_copy,
        "word_count_restartable": word_counts.word_count_restartable,
        "word_count_updates_stream": word_counts.word_count_updates_stream,
        "order_table_live": order_table.order_table_live,
        "device_measure_join_stream": device_join.device_measure_join_stream,
        "device_measure_join_late_arrivals": arrival_join.device_measure_join_late_arrivals,
        "device_measure_topic_join": topic_join.device_measure_topic_join,
        "telemetry_range_load": ranges.telemetry_range_load,
        "union_logs": logs.union_text_and_orders,
        "telemetry_state_stream": row_state.telemetry_state_stream,
        "telemetry_sync_stream": table_sync.telemetry_sync_stream,
        "order_number_stream_live": order_stream.order_number_stream_live,
    })
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave", description="Run a logweave job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in available:
        parser.print_usage(sys.stderr)
        return 2
    spark = build_session(args.master) if args.master else SparkSession.builder.appName("logweave").getOrCreate()
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0
