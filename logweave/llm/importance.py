"""Drawing documents that resemble a target corpus, by importance resampling.

Texts are bags of word runs, hashed to buckets.  A bucket that is more common in the target
than in the documents gains, a rarer one loses, and a document weighs the mean gain of its
runs.  Adding seeded Gumbel noise to the weights and taking the highest sums draws documents
in proportion to the exponential of their weights, without replacement.

Line ends separate words, so a text's runs are those of its lines plus those that cross a line
end.  Each distinct line of the corpus is counted once and multiplied by its occurrences; runs
across line ends are counted apart.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.plain_words import plain_words
from logweave.llm.tables import keep

#: Runs are hashed to this many buckets.
BUCKETS = 10_000
#: Most distinct runs or lines that a task remembers at once.
REMEMBERED = 1 << 20
#: Weights and scores are whole thousandths.
SCALE = 1000
COUNTS = "bucket int, count long"


class Buckets(dict):
    """The bucket of each run of words, remembered once computed."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[run] = zlib.crc32(run) % self.buckets
        return found


def runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` words, joined by a space."""
    out = list(words)
    for n in range(2, longest + 1):
        out += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return out


def crossing_runs(lines: Iterable[list[bytes]], longest: int) -> list[bytes]:
    """The runs of up to ``longest`` words that start in one line and end in a later one."""
    out, before = [], []
    for line in lines if longest > 1 else ():
        near = before + line[: longest - 1]
        for start in range(len(before)):
            out += [b" ".join(near[start:end]) for end in range(len(before) + 1, min(start + longest, len(near)) + 1)]
        before = (before + line)[1 - longest :]
    return out


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """How often each bucket occurs in all texts: ``bucket, count``, without empty buckets."""

    def count(batches: Iterator[pa.RecordBatch], runs_of) -> Iterator[pa.RecordBatch]:
        bucket_of, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text, times in zip(batch["text"], batch["times"].to_pylist()):
                found = np.fromiter(map(bucket_of.__getitem__, runs_of(text.as_py())), np.int64)
                np.add.at(total, found, times)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "count": pa.array(total[used])})

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count(batches, lambda line: runs(plain_words(line), longest))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count(batches, lambda text: crossing_runs(map(plain_words, text.split("\n")), longest))

    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text != ''")
    counts = lines.groupBy("text").agg(F.count(F.lit(1)).alias("times")).mapInArrow(within, COUNTS)
    if longest > 1:
        broken = texts.where(F.contains("text", F.lit("\n"))).select("text", F.lit(1).alias("times"))
        counts = counts.unionByName(broken.mapInArrow(across, COUNTS))
    return counts.groupBy("bucket").agg(F.sum("count").alias("count"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """Per bucket the logarithm of its share in the target over that in the documents, in thousandths.

    Each bucket counts once more than it occurs.  Only the bucket counts reach the driver.
    """
    wanted, present = [0] * buckets, [0] * buckets
    for counts, texts in ((wanted, target), (present, documents)):
        for bucket, count in bucket_counts(texts, buckets, longest).collect():
            counts[bucket] = count
    all_wanted, all_present = sum(wanted) + buckets, sum(present) + buckets
    ratios = (float((t + 1) * all_present) / float((s + 1) * all_wanted) for t, s in zip(wanted, present))
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def text_weight(text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """``struct(n_words, n_features, weight)``: a text's words and runs, and the mean gain of its runs, rounded down."""
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def weigh(texts: pa.Array) -> pa.Array:
        gain_of, seen, rows = Gains(gains), {}, []
        for text in texts:
            lines, n_words, n_features, total = text.as_py().split("\n"), 0, 0, 0
            for line in lines:
                if line not in seen:
                    words = plain_words(line)
                    found = runs(words, longest)
                    seen[line] = len(words), len(found), sum(map(gain_of.__getitem__, found))
                words, features, gain = seen[line]
                n_words, n_features, total = n_words + words, n_features + features, total + gain
            crossing = crossing_runs(map(plain_words, lines), longest) if longest > 1 and len(lines) > 1 else []
            n_features, total = n_features + len(crossing), total + sum(map(gain_of.__getitem__, crossing))
            rows.append((n_words, n_features, total // n_features if n_features else 0))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))

    weigh.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    returned = "n_words long, n_features long, weight long"
    return F.arrow_udf(weigh, returned).asNondeterministic()(F.coalesce(text, F.lit("")))


class Gains(Buckets):
    """The gain of each run of words, remembered once looked up."""

    def __init__(self, gains: np.ndarray):
        super().__init__(len(gains))
        self.gains = gains.tolist()

    def __missing__(self, run: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[run] = self.gains[zlib.crc32(run) % self.buckets]
        return found


def weigh(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """The documents with ``n_words, n_features, weight`` towards the texts of ``target``.

    Both tables have a column ``text``; null counts as empty, and a text without words weighs 0.
    Columns of the same names are replaced.
    """
    gains = bucket_gains(documents, target, buckets, longest)
    found = documents.withColumn("_weight", text_weight(F.col("text"), gains, longest))
    return found.withColumns({c: F.col(f"_weight.{c}") for c in ("n_words", "n_features", "weight")}).drop("_weight")


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place, from 1, among all rows in ``order``.

    Rows are sorted in ranges and written with their places in the range; only the sizes of the
    ranges meet in one task.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = keep(placed, "numbered").withColumn("_range", F.shiftright("_at", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = ranges.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(starts), "_range").withColumn(name, place).drop("_at", "_range", "_start")


def draw(weighed: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``least_words`` words, by weight.

    Adds ``score``, the weight plus noise that depends on ``seed`` and ``doc_id`` alone, and
    ``rank``: 1, 2, 3 and so on for the drawn documents by falling score, equal scores by
    ``doc_id``, and null for the others.  A null id counts as an empty one and comes first.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-float(SCALE)) * F.log(-F.log(uniform)))
    long_enough = F.col("n_words") >= least_words
    scored = keep(weighed.withColumn("score", F.col("weight") + noise), "scored")
    drawn = scored.where(long_enough).count() * percent // 100
    placed = numbered(scored, [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc()], "rank")
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
