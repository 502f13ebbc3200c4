"""Hot keys split into chunks give the same results as one ordered window per key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators.ordered import previous_values, running_count, running_max_before


def _rows(spark):
    # One hot key with ties and repeats, two small keys, a null order value.
    data = [("hot", i // 3, i % 5, float(i % 7)) for i in range(60)]
    data += [("hot", 7, 0, 1.0)] * 3 + [("cold", 3, 1, 2.0), ("cold", 1, 2, None), ("x", None, 0, 5.0)]
    return spark.createDataFrame(data, "k string, t long, s long, v double")


def test_running_count_with_chunks_matches_window(spark):
    df = _rows(spark)
    chunked = running_count(df, ["k"], [F.col("t"), F.col("s")], F.col("t"), "n", rows_per_chunk=4)
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("t", "s")).cast("long"))
    key = ["k", "t", "s", "n"]
    assert sorted(map(tuple, chunked.select(key).collect()), key=str) == \
        sorted(map(tuple, plain.select(key).collect()), key=str)


def test_global_running_count_is_dense(spark):
    df = _rows(spark)
    out = running_count(df, [], [F.col("t"), F.col("s")], F.col("t"), "n", rows_per_chunk=5)
    assert sorted(r["n"] for r in out.collect()) == list(range(1, df.count() + 1))


def test_running_max_before_with_chunks_matches_window(spark):
    df = _rows(spark).where(F.col("t").isNotNull())
    chunked = running_max_before(df, ["k"], F.col("t"), F.col("v"), "m", rows_per_chunk=4)
    w = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("m", F.max("v").over(w))
    key = ["k", "t", "s", "v", "m"]
    assert sorted(map(tuple, chunked.select(key).collect()), key=str) == \
        sorted(map(tuple, plain.select(key).collect()), key=str)


def test_previous_values_with_chunks_matches_lag(spark):
    data = [("d", i, i % 4 if i % 5 else None) for i in range(50)] + [("e", 1, 1), ("e", 2, 1)]
    df = spark.createDataFrame(data, "k string, t long, v long")
    chunked = previous_values(df, ["k"], ["t", "v"], F.col("t"), ["v"], rows_per_chunk=3)
    w = Window.partitionBy("k").orderBy("t", "v")
    plain = df.withColumn("prev_v", F.lag("v").over(w)).withColumn(
        "_has_prev", F.row_number().over(w) > 1)
    key = ["k", "t", "v", "prev_v", "_has_prev"]
    assert sorted(map(tuple, chunked.select(key).collect()), key=str) == \
        sorted(map(tuple, plain.select(key).collect()), key=str)


def test_running_count_with_sampled_hot_keys_matches_window(spark):
    df = _rows(spark)
    sample = (df.sample(fraction=0.3, seed=3), 0.3)
    chunked = running_count(df, ["k"], [F.col("t"), F.col("s")], F.col("t"), "n", rows_per_chunk=4, sample=sample)
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("t", "s")).cast("long"))
    key = ["k", "t", "s", "n"]
    assert sorted(map(tuple, chunked.select(key).collect()), key=str) == \
        sorted(map(tuple, plain.select(key).collect()), key=str)


def test_running_word_counts_with_forced_chunks_match_plain(spark, data_root):
    import os

    from logweave.plans.words import running_word_counts
    from logweave.sources.logs import read_log

    log = read_log(spark, os.path.join(data_root, "odd", "text_log.parquet"))
    chunked = running_word_counts(log, rows_per_chunk=500)
    plain = running_word_counts(log, rows_per_chunk=10 ** 12, sample_fraction=None)
    assert chunked.exceptAll(plain).count() == 0 and plain.exceptAll(chunked).count() == 0


def test_sampled_running_max_and_previous_values_match_windows(spark):
    df = _rows(spark).where(F.col("t").isNotNull())
    chunked = running_max_before(df, ["k"], F.col("t"), F.col("v"), "m", rows_per_chunk=4, sample_fraction=0.5)
    w = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    plain = df.withColumn("m", F.max("v").over(w))
    key = ["k", "t", "s", "v", "m"]
    assert sorted(map(tuple, chunked.select(key).collect()), key=str) == \
        sorted(map(tuple, plain.select(key).collect()), key=str)
    data = [("d", i, i % 4 if i % 5 else None) for i in range(50)]
    seq = spark.createDataFrame(data, "k string, t long, v long")
    got = previous_values(seq, ["k"], ["t", "v"], F.col("t"), ["v"], rows_per_chunk=3, sample_fraction=0.5)
    lag = seq.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t", "v")))
    assert sorted(map(tuple, got.select("k", "t", "v", "prev_v").collect()), key=str) == \
        sorted(map(tuple, lag.select("k", "t", "v", "prev_v").collect()), key=str)
