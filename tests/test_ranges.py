import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.sources import ranges
from logweave.sources.tables import TABLE_NAMES, TELEMETRY_TABLES, read_table


def check(found, ids):
    """``found``: (range_no, first, last, rows); ``ids`` of all rows, with repeats."""
    counts, total = Counter(ids), len(ids)
    assert [r[0] for r in found] == list(range(1, len(found) + 1)) and len(found) <= 64
    assert sum(r[3] for r in found) == total
    last = None
    for number, first, end, rows in found:
        if first is None:
            assert number == len(found) and rows == counts[None]
            continue
        assert last is None or last < first
        held = [i for i in counts if i is not None and first <= i <= end]
        assert rows == sum(counts[i] for i in held) and (len(held) == 1 or rows * 16 <= total)
        last = end


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ranges_cover_each_row_once(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = ranges.telemetry_range_load(spark, data_dir).collect()
    for table in TABLE_NAMES:
        kind = str if table == "device" else int
        id_of = lambda v: v if v is None else v.encode() if kind is str else int(v)
        ids = [id_of(r[0]) for r in read_table(spark, data_dir, table).select(TELEMETRY_TABLES[table][0]).collect()]
        check(sorted(((r.range_no, id_of(r.first_id), id_of(r.last_id), r.rows) for r in rows if r.topic == f"pg_topic_{table}"), key=lambda r: r[0]), ids)


@pytest.mark.parametrize("hot", [[], [5], [0, 5, 6, 99], list(range(31))])
def test_ids_with_many_rows_have_their_own_range(spark, tmp_path, hot):
    ids = [*range(100), *[i for i in hot for _ in range(60 if len(hot) > 9 else 900)], None, None]
    frame = spark.createDataFrame([(i,) for i in ids], "id long").repartition(5)
    check([tuple(r.values()) for r in ranges.plan_ranges(frame, "id", str(tmp_path / "counts"))], ids)


def test_stopped_load_copies_only_unfinished_ranges(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.01")
    load = lambda: ranges.RangeLoad(spark, data_dir, "measure", str(tmp_path / "log"))
    assert load().run(most_groups=1) == 1
    written = lambda: {f for f in os.listdir(tmp_path / "log" / "pg_topic_measure" / "group=0") if f.startswith("part")}
    first = written()
    assert load().run() > 0 and load().run() == 0 and written() == first
    copied = load().read_log()
    table = read_table(spark, data_dir, "measure").select(F.col("measure_id").cast("string").alias("key"))
    assert copied.select("key").exceptAll(table).count() == table.exceptAll(copied.select("key")).count() == 0
