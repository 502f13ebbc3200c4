"""Tokenizing and counting text like Java's split("\\W+") and an uncached running count."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions.text import explode_words, split_words
from logweave.plans.words import running_word_counts, word_totals


def java_split(text):
    """Brute-force model of String.split("\\W+") with ASCII word characters."""
    if text is None:
        return None
    if text == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["t"] for r in df.select(split_words(F.col("v")).alias("t")).collect()]


def test_tokenizer_edges(spark):
    cases = {
        "a b.": ["a", "b"], " a": ["", "a"], "": [""], "...": [], "a_b c-1": ["a_b", "c", "1"],
        "l'été": ["l", "t"], "Straße": ["Stra", "e"], "\tx\t\ty  ": ["", "x", "y"], "—": [], None: None,
    }
    assert tokens(spark, list(cases)) == list(cases.values())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab_1 .,-\t'éß—İ", max_size=12), min_size=1, max_size=40))
def test_tokenizer_matches_java_split(spark, values):
    assert tokens(spark, values) == [java_split(v) for v in values]


def _log(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(k, v, "lines", p, o, base + dt.timedelta(seconds=s)) for k, v, p, o, s in rows]
    return spark.createDataFrame(data, "key string, value string, topic string, partition int, offset long, "
                                       "timestamp timestamp")


def test_running_count_golden_output(spark):
    # Two typed console lines, made up for the test.
    log = _log(spark, [(None, "Hello kafka streams", 0, 0, 0), (None, "Hello world", 0, 1, 1)])
    rows = running_word_counts(log).orderBy("offset", "position").collect()
    assert [(r["word"], r["count"]) for r in rows] == [
        ("hello", 1), ("kafka", 1), ("streams", 1), ("hello", 2), ("world", 1)]


def test_running_count_orders_by_time_then_position(spark):
    # The later offset is stamped earlier, so its words are counted first; the repeated
    # delivery (same partition and offset) counts twice.
    log = _log(spark, [("a", "b a", 0, 5, 10), ("a", "A", 0, 6, 1), ("a", "A", 0, 6, 1), (None, None, 1, 0, 0)])
    rows = sorted((r["word"], r["count"], r["offset"], r["position"]) for r in running_word_counts(log).collect())
    assert rows == [("a", 1, 6, 0), ("a", 2, 6, 0), ("a", 3, 5, 1), ("b", 1, 5, 0)]


def test_totals_count_empty_token_and_ignore_case(spark):
    log = _log(spark, [(None, "", 0, 0, 0), ("k", " Ab ab", 0, 1, 0), ("k", "...", 0, 2, 0), (None, None, 0, 3, 0)])
    assert sorted(map(tuple, word_totals(log).collect())) == [("", 2), ("ab", 2)]


def test_full_unicode_lower_case(spark):
    log = _log(spark, [(None, "İx", 0, 0, 0)])
    # "İ" lower-cases to "i" plus a combining dot, which is a separator.
    assert sorted(map(tuple, word_totals(log).collect())) == [("i", 1), ("x", 1)]


def test_words_of_a_table_follow_the_same_rules(spark):
    values = ["", None, " ...", "-The İ", "Dog, the end.", "a  b", "Straße 9!"]
    lines = spark.createDataFrame(list(enumerate(values * 2)), "line int, v string")
    words = explode_words(lines, "v", ["line"], lower=True).orderBy("line", "position").collect()
    tokens = lines.select("line", split_words(F.lower("v")).alias("t")).orderBy("line").collect()
    assert [(r["line"], r["position"], r["word"]) for r in words] == \
        [(r["line"], i, word) for r in tokens for i, word in enumerate(r["t"] or [])]


def test_a_line_is_lowered_and_stripped_once(spark, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.001/text_log.parquet")
    plan = explode_words(log, "value", ["offset"], lower=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lower(") == 1 and plan.count("regexp_replace(") == 1
