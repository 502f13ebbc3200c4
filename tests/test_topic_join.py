import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from logweave.sinks.streams import read_stream
from logweave.sources.tables import read_table
from logweave.streaming import topic_join

from tests.sql_check import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_join_of_topics_equals_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(topic_join.device_measure_topic_join(spark, data_dir).collect(), duckdb_rows(data_dir, topic_join.TOPIC_JOIN_SQL))


def test_slices_and_restarts_change_nothing(spark, data_root, tmp_path):
    data_dir, name = os.path.join(data_root, "sf0.001"), "topic_join_" + uuid.uuid4().hex[:12]
    log, state = str(tmp_path / "log"), str(tmp_path / "state")
    days = [dt.datetime(1, 1, 1), dt.datetime(2025, 3, 9), dt.datetime(2025, 3, 20), dt.datetime(9999, 1, 1)]
    counts = []
    for since, until in zip(days, days[1:]):
        for table in topic_join.VALUES:
            rows = read_table(spark, data_dir, table).where((F.col("created_at") >= F.lit(since)) & (F.col("created_at") < F.lit(until)))
            topic_join.publish(rows, table, log)
        topic_join.join_topics(spark, log, name, state, closing=until == days[-1])
        counts.append(read_stream(spark, name).count())
    assert counts == sorted(set(counts))
    assert_same_rows(read_stream(spark, name).collect(), duckdb_rows(data_dir, topic_join.TOPIC_JOIN_SQL))
    with pytest.raises(RuntimeError, match="closed"):
        topic_join.join_topics(spark, log, name, state)
