"""Text-log jobs: copy, split into words, word totals and per-occurrence running counts.

Words follow Java's ``split("\\W+")`` (see :mod:`logweave.functions.text`).
Word totals aggregate partially on every task before the shuffle, so frequent
words cost one row per task.  The running count orders each word's
occurrences by (timestamp, partition, offset, position); frequent words are
split into time-contiguous chunks (see :mod:`logweave.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.numbers import bytes_to_long, long_to_bytes, utf8_bytes, utf8_text
from logweave.functions.text import explode_words
from logweave.operators.ordered import running_count
from logweave.operators.sizing import freeze
from logweave.session import job_dir
from logweave.sinks.logs import write_and_read
from logweave.sources.logs import read_log

TEXT_LOG = "text_log"
OCCURRENCE_ORDER = ["timestamp", "partition", "offset", "position"]
ARRIVAL_ORDER = ["offset", "partition", "position"]   # never against the offsets of a partition


def text_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, f"{data_dir}/{TEXT_LOG}.parquet")


def word_occurrences(log: DataFrame, lower: bool = True) -> DataFrame:
    """One row per token: key, word, position, and the record's order columns."""
    return explode_words(log, "value", ["key", "timestamp", "partition", "offset"], lower=lower)


def word_totals(log: DataFrame) -> DataFrame:
    """(word, count) over lower-cased tokens; the empty token counts like a word."""
    words = explode_words(log, "value", [], lower=True)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


COUNT_LOG_PARTITIONS = 12   # partitions of the log of running counts
HOT_WORD_SAMPLE = 0.02  # share of lines tokenized to find frequent words before numbering


def sampled_words(log: DataFrame, fraction: float = HOT_WORD_SAMPLE) -> tuple[DataFrame, float]:
    """Words of a random share of the lines, and that share, for planning how frequent keys are split.

    The chosen lines are kept, so that all planning together reads the log once.
    """
    lines = freeze(log.select("value", "timestamp", "offset").sample(fraction=fraction, seed=17))
    return explode_words(lines, "value", ["timestamp", "offset"], lower=True), fraction


def running_word_counts(log: DataFrame, rows_per_chunk: int = 2_000_000,
                        sample_fraction: float | None = HOT_WORD_SAMPLE, by_arrival: bool = False,
                        sample: tuple[DataFrame, float] | None = None) -> DataFrame:
    """For every occurrence, the word's count so far: word, count, partition, offset, position.

    Frequent words are found from a sample of lines (tokenizing 2% instead of
    everything twice); the sample only decides how the numbering is split, and
    every occurrence is counted.  ``sample`` gives one that :func:`sampled_words`
    has already taken.  Occurrences are numbered by time, or with ``by_arrival``
    by their place in the log.
    """
    order, value = (ARRIVAL_ORDER, F.col("offset")) if by_arrival else (OCCURRENCE_ORDER, F.unix_micros("timestamp"))
    occ = word_occurrences(log, lower=True)
    if sample is None and sample_fraction is not None and sample_fraction < 1.0:
        sample = sampled_words(log, sample_fraction)
    counted = running_count(
        occ, ["word"], [F.col(c) for c in order], value,
        name="count", rows_per_chunk=rows_per_chunk, sample=sample)
    return counted.select("word", "count", "partition", "offset", "position")


# ---- jobs -------------------------------------------------------------------------------------

def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text log from its earliest record, keys and values as text, every delivery kept."""
    return text_log(spark, data_dir)


def line_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per word (case kept) under the line's key, written to an output log."""
    words = word_occurrences(text_log(spark, data_dir), lower=False)
    out = words.select("key", "word", "partition", "offset", "position")
    return write_and_read(out, job_dir(spark, "line_split"))


def word_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each lower-cased word over the whole text log."""
    return word_totals(text_log(spark, data_dir))


def word_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-occurrence running word counts, written to an output log of count updates."""
    updates = running_word_counts(text_log(spark, data_dir))
    return write_and_read(updates, job_dir(spark, "word_count_updates"))


def word_count_log(spark: SparkSession, data_dir: str, partitions: int = COUNT_LOG_PARTITIONS,
                   rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Every running word count as a byte record: the word's UTF-8 text and an 8-byte count.

    Words are hashed to partitions.  Offsets follow the order of arrival, so a word's last
    record holds its total.
    """
    log = text_log(spark, data_dir)
    words, share = sample = sampled_words(log)
    slot = F.pmod(F.xxhash64("word"), F.lit(partitions)).cast("int")
    counts = running_word_counts(log, rows_per_chunk, by_arrival=True, sample=sample)
    placed = running_count(
        counts.withColumn("slot", slot), ["slot"], [F.col(c) for c in [*ARRIVAL_ORDER, "count"]], F.col("offset"),
        name="place", rows_per_chunk=rows_per_chunk, sample=(words.withColumn("slot", slot), share))
    records = placed.select(utf8_bytes(F.col("word")).alias("key"), long_to_bytes(F.col("count")).alias("value"),
                            F.col("slot").alias("partition"), (F.col("place") - 1).alias("offset"))
    return write_and_read(records, job_dir(spark, "word_count_log"), ["partition"])


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct lower-cased words (relative std. error 0.5%)."""
    words = explode_words(text_log(spark, data_dir), "value", [], lower=True)
    return words.agg(F.approx_count_distinct("word", 0.005).cast("long").alias("distinct_words"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased words with their counts.

    Counts are exact: the distributed aggregation spills, and the top-k is taken
    per partition before a single merge of ``k`` rows per partition.
    """
    totals = word_totals(text_log(spark, data_dir))
    return totals.orderBy(F.col("count").desc(), F.col("word")).limit(k)


def word_count_long_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals as a byte log (UTF-8 keys, 8-byte big-endian counts), decoded back."""
    totals = word_totals(text_log(spark, data_dir))
    encoded = totals.select(utf8_bytes(F.col("word")).alias("key"), long_to_bytes(F.col("count")).alias("value"))
    return encoded.select("key", "value", utf8_text(F.col("key")).alias("word"),
                          bytes_to_long(F.col("value")).alias("count"))


def text_log_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and values as UTF-8 bytes, as a byte log stores them, and decoded back."""
    log = text_log(spark, data_dir)
    raw = log.select("partition", "offset", utf8_bytes(F.col("key")).alias("key_bytes"),
                     utf8_bytes(F.col("value")).alias("value_bytes"))
    return raw.select("partition", "offset", "key_bytes", "value_bytes",
                      utf8_text(F.col("key_bytes")).alias("key"), utf8_text(F.col("value_bytes")).alias("value"))


# ---- equivalent SQL (DuckDB over tables registered as views under their names) -----------------
# Java's split("\\W+") rules in SQL: RE2's \W is ASCII-only like Java's; "İ" is expanded to "i" plus
# a combining dot before lower(), as Java's full Unicode lower-casing does.

_TOKENS_SQL = r"""
    CASE WHEN v IS NULL THEN NULL
         WHEN v = '' THEN ['']
         WHEN regexp_replace(v, '\W+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(v, '\W+$', ''), '\W+') END"""

WORD_COUNT_TOTALS_SQL = f"""
WITH lines AS (SELECT lower(replace(value, 'İ', 'i' || chr(775))) AS v FROM text_log),
     words AS (SELECT unnest({_TOKENS_SQL}) AS word FROM lines)
SELECT word, count(*) AS count FROM words GROUP BY word
"""

LINE_SPLIT_SQL = f"""
WITH lines AS (SELECT key, value AS v, "partition", "offset" FROM text_log),
     toks AS (SELECT key, "partition", "offset", {_TOKENS_SQL} AS t FROM lines)
SELECT key, t[i] AS word, "partition", "offset", CAST(i - 1 AS INTEGER) AS position
FROM toks, range(1, len(t) + 1) AS r(i)
"""

_RUNNING_COUNT_SQL = f"""
WITH lines AS (SELECT lower(replace(value, 'İ', 'i' || chr(775))) AS v, "timestamp", "partition", "offset"
               FROM text_log),
     toks AS (SELECT "timestamp", "partition", "offset", {_TOKENS_SQL} AS t FROM lines),
     occ AS (SELECT t[i] AS word, "timestamp", "partition", "offset", CAST(i - 1 AS INTEGER) AS position
             FROM toks, range(1, len(t) + 1) AS r(i))
SELECT word, row_number() OVER (PARTITION BY word ORDER BY {{order}}) AS count,
       "partition", "offset", position
FROM occ
"""

WORD_COUNT_UPDATES_SQL = _RUNNING_COUNT_SQL.format(order='"timestamp", "partition", "offset", position')
WORD_COUNT_ARRIVALS_SQL = _RUNNING_COUNT_SQL.format(order='"offset", "partition", position')

LOG_SCAN_SQL = """SELECT key, value, topic, "partition", "offset", "timestamp" FROM text_log"""


# Jobs of this module that take (spark, data_dir).
JOBS = (
    "log_scan",
    "line_split",
    "word_count_totals",
    "word_count_updates",
    "word_count_log",
    "approx_distinct_words",
    "approx_top_words",
    "word_count_long_encoding",
    "text_log_bytes",
)
