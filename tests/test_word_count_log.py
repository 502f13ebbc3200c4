"""The log of running word counts keeps each word in one partition, in order, without gaps."""

import datetime as dt
import os
from collections import defaultdict
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from logweave.plans.words import sampled_words, word_count_log, word_count_totals
from logweave.sources.logs import LOG_SCHEMA, read_log


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_rise_with_offset_up_to_the_total(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    counts, offsets = defaultdict(list), defaultdict(list)
    for r in word_count_log(spark, data_dir).orderBy("partition", "offset").collect():
        counts[r["key"].decode(), r["partition"]].append(int.from_bytes(r["value"], "big", signed=True))
        offsets[r["partition"]].append(r["offset"])
    assert all(found == list(range(1, len(found) + 1)) for found in counts.values())
    assert all(found == list(range(len(found))) for found in offsets.values())
    totals = {r["word"]: r["count"] for r in word_count_totals(spark, data_dir).collect()}
    assert sorted((word, len(found)) for (word, _), found in counts.items()) == sorted(totals.items())


def _made_up_log(spark, folder):
    """Made-up lines for the test: one very common word, repeats, empty, blank and missing values."""
    values = ["the cat", "The dog, the end.", "", None, " ...", "-the İ", "the"]
    rows = [(None if i % 5 == 0 else f"k{i % 3}", values[i % 7], "lines", i % 2, i // 2, dt.datetime(2025, 3, 1, 0, i % 60))
            for i in range(3000)]
    rows += rows[:40]     # delivered twice
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{folder}/text_log.parquet")


def test_split_words_and_partitions_give_the_same_log(spark, tmp_path):
    _made_up_log(spark, str(tmp_path))
    whole = word_count_log(spark, str(tmp_path), partitions=3)
    split = word_count_log(spark, str(tmp_path), partitions=3, rows_per_chunk=100)
    assert whole.count() > 4000
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))


def test_only_the_log_itself_is_written(spark, data_root):
    written = word_count_log(spark, os.path.join(data_root, "sf0.001"))
    files = {unquote(urlparse(f).path) for f in written.inputFiles()}
    job = next(folder for folder in Path(min(files)).parents if folder.parent.name == "word_count_log")
    assert {str(f) for f in job.rglob("*.parquet")} == files


def test_planning_reads_the_log_once(spark, data_root):
    words, share = sampled_words(read_log(spark, os.path.join(data_root, "sf0.001", "text_log.parquet")), 0.5)
    assert share == 0.5 and words.count() > 0
    assert not words.inputFiles()     # the chosen lines are kept, not read again
