import datetime as dt
import os
import subprocess
import sys

import pytest

from logweave.sinks import streams

LATER_SESSION = """
import sys
from logweave.session import build_session
from logweave.sinks import streams
spark = build_session("local[2]")
streams.shared_dir = lambda spark: sys.argv[2]
print(sorted(map(tuple, streams.read_stream(spark, sys.argv[1]).select("a", "b").collect())))
"""


def test_stream_keeps_each_batch_once_and_is_found_by_later_sessions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "shared_dir", lambda spark: str(tmp_path))
    t = dt.datetime(2025, 3, 1, 2, 3, 4, 567891)
    frame = lambda *rows: spark.createDataFrame(rows, "a long, b string, t timestamp_ntz")
    name = "made_up_results"
    streams.create_stream(spark, name, frame().schema)
    assert streams.read_stream(spark, name).count() == 0
    streams.append_batch(name, frame((1, "x", t), (1, "x", t)), 0)
    streams.append_batch(name, frame((2, None, None), (9, "half", t)), 1)
    streams.append_batch(name, frame((2, None, None)), 1)
    streams.create_stream(spark, name, frame().schema)
    assert sorted(map(tuple, streams.read_stream(spark, name).collect())) == [(1, "x", t), (1, "x", t), (2, None, None)]
    assert spark.newSession().table(name).count() == 3
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    run = [sys.executable, "-c", LATER_SESSION, name, str(tmp_path)]
    done = subprocess.run(run, env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("[(1, 'x'), (1, 'x'), (2, None)]"), done.stdout + done.stderr[-2000:]
    spark.sql(f"DROP TABLE {name}")


def test_unknown_stream_is_an_error(spark):
    with pytest.raises(Exception):
        streams.read_stream(spark, "never_created")
