"""Streaming word counts: restartable totals and per-occurrence running counts.

Totals use Spark's stateful aggregation (one count per word in the state
store); each micro-batch's changed totals are written as a batch of a keyed
table, so a replayed batch overwrites itself.  The per-occurrence count numbers
each micro-batch's occurrences in order of arrival with the batch operator and continues every word from
its total in the state store, so every occurrence yields one update and counts carry across
restarts.  Micro-batch size is bounded with ``max_files_per_trigger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.text import explode_words
from logweave.plans.words import running_word_counts, word_totals
from logweave.session import job_dir, list_dirs, path_exists, write_text
from logweave.sinks import keyed
from logweave.sources.logs import read_log_stream
from logweave.streaming.runs import run_available, use_rocksdb_state

COMPACT_EVERY = 16   # micro-batches between snapshots of a keyed table
SLICE = "slice"      # number of the micro-batch in which occurrences arrived


def count_totals(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """One run of the restartable word-total stream into the keyed table ``table``."""
    use_rocksdb_state(spark)
    words = explode_words(read_log_stream(spark, source, max_files_per_trigger), "value", [], lower=True)
    totals = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed.write_changes(batch.withColumnRenamed("count", "value"), table, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            keyed.compact(spark, table, ["word"], [keyed.BATCH], batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals: per word the value written by the latest batch."""
    docs = keyed.read_documents(spark, table, ["word"], [keyed.BATCH])
    return docs.select("word", F.col("value").alias("count"))


def count_updates(spark: SparkSession, source: str, output: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """One run of the per-occurrence running count stream, appending updates to ``output``.

    A first stream keeps the lines of each micro-batch and sums their words up to one increment for each
    word.  A second stream adds the increments to the words' totals in the state store.  The occurrences of
    each micro-batch are then numbered with the batch running count (frequent words are split into chunks),
    from the totals before it on, and written once.  A batch thus costs in proportion to its own words,
    however many earlier batches held.
    """
    work = output + "_work"

    def collect(batch: DataFrame, batch_id: int) -> None:
        kept = f"{work}/lines/{batch_id}"
        batch.write.mode("overwrite").parquet(kept)
        sums = word_totals(spark.read.parquet(kept)).withColumnRenamed("count", "n")
        sums.withColumn(SLICE, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{work}/increments/{batch_id}")

    run_available(read_log_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(collect),
                  f"{checkpoint}/numbers")
    if not path_exists(spark, f"{work}/increments"):
        return
    use_rocksdb_state(spark)
    increments = spark.readStream.schema(f"word string, n long, {SLICE} long").parquet(f"{work}/increments/*")
    totals = increments.groupBy("word").agg(F.sum("n").alias("total"), F.max(SLICE).alias("last"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        """``batch`` has the new total of each word that the increments since the last batch hold."""
        written = f"{work}/totals/{keyed.BATCH}={batch_id}"
        batch.write.mode("overwrite").parquet(written)
        batch = spark.read.parquet(written)
        before = int(spark.read.text(f"{work}/marks/{batch_id - 1}").first()[0]) if batch_id else -1
        last = batch.agg(F.max("last")).first()[0]
        through = before if last is None else last      # slices without words add nothing
        write_text(spark, f"{work}/marks/{batch_id}", str(through))
        if through == before:
            return
        slices = [f"{work}/increments/{k}" for k in range(before + 1, through + 1)]
        added = spark.read.schema(increments.schema).parquet(*slices)
        later = Window.partitionBy("word").orderBy(F.col(SLICE).desc())   # one row for each word and slice
        base = added.withColumn("since", F.sum("n").over(later)).join(batch, "word").select(
            "word", SLICE, (F.col("total") - F.col("since")).alias("base"))
        bases = f"{work}/bases/{batch_id}"
        base.write.mode("overwrite").partitionBy(SLICE).parquet(bases)
        for name in list_dirs(spark, bases):     # a folder for each slice with words
            number(name.removeprefix(f"{SLICE}="), spark.read.parquet(f"{bases}/{name}"))

    def number(batch_id: str, base: DataFrame) -> None:
        """Write the updates of one micro-batch; ``base`` has the total of each of its words before it."""
        counted = running_word_counts(spark.read.parquet(f"{work}/lines/{batch_id}"), by_arrival=True)
        updates = counted.join(base, "word")     # both lie by word, so only ``base`` moves unless words are split
        updates.select("word", (F.col("count") + F.col("base")).alias("count"), "partition", "offset", "position").write.mode(
            "overwrite").parquet(f"{output}/{keyed.BATCH}={batch_id}")

    run_available(totals.writeStream.outputMode("update").foreachBatch(publish), f"{checkpoint}/totals")


def word_count_restartable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals kept by a restartable stream; a second run finds nothing new to count."""
    out_dir = job_dir(spark, "word_count_restartable")
    for _ in range(2):
        count_totals(spark, f"{data_dir}/text_log.parquet", f"{out_dir}/totals", f"{out_dir}/checkpoint")
    return read_totals(spark, f"{out_dir}/totals")


def word_count_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-occurrence running word counts from a restartable stream."""
    out_dir = job_dir(spark, "word_count_updates_stream")
    count_updates(spark, f"{data_dir}/text_log.parquet", f"{out_dir}/updates", f"{out_dir}/checkpoint")
    return read_updates(spark, f"{out_dir}/updates")


def read_updates(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("word", "count", "partition", "offset", "position")
