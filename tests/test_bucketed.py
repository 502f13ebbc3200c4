import os
import random

from logweave.sinks import bucketed

SCHEMA = "topic string, key string, value string, offset long"


def merge(spark, table, batches, first=0):
    for k, rows in enumerate(batches, first):
        bucketed.merge_batch(spark.createDataFrame(rows, SCHEMA), table, k, ["topic", "key"], ["offset"], buckets=8)


def test_merged_batches_keep_the_latest_document(spark, tmp_path):
    # Made-up changes: null values delete, keys may be null, topics look like numbers, records come out of order.
    rng, table = random.Random(5), str(tmp_path / "table")
    rows = [(rng.choice(["007", "a b"]), rng.choice([None, *"abcdefghij"]), rng.choice([None, "x", "y"]), i) for i in range(400)]
    rng.shuffle(rows)
    batches = [rows[:150], rows[150:160], [], rows[160:]]
    merge(spark, table, batches)
    latest = {}
    for topic, key, value, offset in sorted(rows, key=lambda r: r[3]):
        latest[topic, key] = (value, offset)
    want = sorted(((*k, *v) for k, v in latest.items() if v[0] is not None), key=str)
    read = lambda: sorted(map(tuple, bucketed.read_documents(spark, table).collect()), key=str)
    assert read() == want
    merge(spark, table, batches[3:], first=3)      # the last batch once more
    assert read() == want


def test_batch_writes_only_the_buckets_it_touches_and_reading_does_not_aggregate(spark, tmp_path):
    table = str(tmp_path / "table")
    merge(spark, table, [[("t", str(i), "x", i) for i in range(200)], [("t", "5", "new", 900)]])
    written = [d for d in os.listdir(f"{table}/buckets/batch_id=1") if d.startswith("bucket=")]
    assert len(written) == 1
    documents = bucketed.read_documents(spark, table)
    assert documents.count() == 200 and documents.where("value = 'new'").count() == 1
    plan = documents._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
