import os
import uuid

import pytest
from pyspark.sql import functions as F

from logweave.streaming.arrival_join import LATE_ARRIVAL_JOIN_SQL, ArrivalJoin, device_measure_join_late_arrivals

from tests.sql_check import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_join_equals_sql(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(device_measure_join_late_arrivals(spark, data_dir).collect(), duckdb_rows(data_dir, LATE_ARRIVAL_JOIN_SQL))


def test_cuts_and_restarts_change_nothing(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    # The two logs are cut at different places, so that each runs ahead of the other at times.
    cuts = {"device_arrivals": [0, 100, 900, 1000, 10**9], "measure_arrivals": [0, 500, 600, 1400, 10**9]}
    name = "arrival_join_" + uuid.uuid4().hex[:12]
    join = lambda: ArrivalJoin(spark, name, str(tmp_path / "job"))
    paths = [str(tmp_path / name) for name in cuts]
    for part in range(4):
        for (name, at), path in zip(cuts.items(), paths):
            table = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
            table.where(F.col("arrival").between(at[part] + 1, at[part + 1])).coalesce(1).write.mode("append").parquet(path)
        join().run(*paths, closing=part == 3)
    rows = join().results().collect()
    assert {r.outcome for r in rows} == {"joined", "lost", "unmatched"}
    assert_same_rows(rows, duckdb_rows(data_dir, LATE_ARRIVAL_JOIN_SQL))
    with pytest.raises(RuntimeError, match="closed"):
        join().run(*paths)
