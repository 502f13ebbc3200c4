"""The order-number rule on a stream and on a table, with rejects."""

import datetime as dt

from logweave.plans.orders import emitted_orders, order_changes, order_table, rejected_orders

# Order events made up for the test, covering every branch of the rule.
ROWS = [
    (0, "a", "orderNumber-1001"), (1, "b", "orderNumber-1000"), (2, "c", "ordernumber-5000"),
    (3, "a", "orderNumber-999"), (4, "d", "my orderNumber-02000"), (5, "e", "orderNumber--5000"),
    (6, None, "orderNumber-3000"), (7, "f", "orderNumber-4000"), (8, "f", None),
    (9, "g", "x-orderNumber-2000"), (10, "h", "orderNumber- 2000"), (11, "i", "orderNumber-9223372036854775808"),
]


def _log(spark):
    base = dt.datetime(2024, 1, 1)
    data = [(k, v, "orders", 0, o, base + dt.timedelta(seconds=o)) for o, k, v in ROWS]
    return spark.createDataFrame(data, "key string, value string, topic string, partition int, offset long, "
                                       "timestamp timestamp")


def test_stream_emits_numbers_above_threshold(spark):
    out = sorted((r["offset"], r["value"]) for r in emitted_orders(_log(spark)).collect())
    assert out == [(0, "1001"), (4, "02000"), (6, "3000"), (7, "4000")]


def test_rejects_carry_reasons(spark):
    out = sorted((r["offset"], r["reason"]) for r in rejected_orders(_log(spark)).collect())
    assert out == [(8, "null_value"), (9, "not_a_number"), (10, "not_a_number"), (11, "out_of_range")]


def test_table_deletes_keys_that_stop_qualifying(spark):
    changes = order_changes(_log(spark))
    assert sorted(map(tuple, order_table(changes).collect())) == [("d", "02000")]
    tombstones = sorted(r["key"] for r in changes.collect() if r["value"] is None)
    assert tombstones == ["a", "b", "c", "e", "f"]


def test_repartitioned_log_keeps_keys_together_with_dense_offsets(spark, data_root):
    import os

    from logweave.plans.orders import repartition_log
    from logweave.sources.logs import read_log

    log = read_log(spark, os.path.join(data_root, "odd", "order_log.parquet"))
    rows = repartition_log(log, 6).collect()
    assert len(rows) == log.count()
    partitions_of = {}
    for r in rows:
        if r["key"] is not None:
            partitions_of.setdefault(r["key"], set()).add(r["partition"])
    assert all(len(p) == 1 for p in partitions_of.values())
    by_partition = {}
    for r in rows:
        by_partition.setdefault(r["partition"], []).append(r)
    for part in by_partition.values():
        part.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in part] == list(range(len(part)))
        times = [r["timestamp"] for r in part]
        assert times == sorted(times)


def test_appending_to_a_keyed_log_continues_offsets(spark, tmp_path):
    from logweave.sinks.logs import append_keyed

    path = str(tmp_path / "log")
    first, second = _log(spark).where("offset < 6"), _log(spark).where("offset >= 6")
    append_keyed(first, path, 3)
    append_keyed(second, path, 3)
    rows = spark.read.parquet(path).collect()
    assert len(rows) == len(ROWS)
    by_partition = {}
    for r in rows:
        by_partition.setdefault(r["partition"], []).append(r["offset"])
    for offsets in by_partition.values():
        assert sorted(offsets) == list(range(len(offsets)))
    keys = {}
    for r in rows:
        if r["key"] is not None:
            keys.setdefault(r["key"], set()).add(r["partition"])
    assert all(len(p) == 1 for p in keys.values())


def test_observed_stage_counts_agree_with_the_aggregate(spark, data_root, monkeypatch):
    import os

    from logweave import session
    from logweave.plans import orders

    data_dir = os.path.join(data_root, "odd")
    folders = []
    real_job_dir = session.job_dir

    def remember(spark_, job):
        folders.append(real_job_dir(spark_, job))
        return folders[-1]

    monkeypatch.setattr(orders, "job_dir", remember)
    emitted = orders.order_number_stream(spark, data_dir)
    observed = {r["stage"]: r["records"] for r in spark.read.parquet(folders[-1] + "/stage_counts").collect()}
    counted = {r["stage"]: r["records"] for r in orders.order_stage_counts(spark, data_dir).collect()}
    assert observed == counted
    assert emitted.count() == counted["emitted"]
    rejects = spark.read.parquet(folders[-1] + "/rejects").count()
    assert rejects == counted["rejected"]
