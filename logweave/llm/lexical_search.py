"""Ranked full-text search that skips documents by the bounds of terms and of term pairs.

Documents are indexed in segments of a few thousand.  A segment lists, for each term, the
documents that hold it and how often.  A document's score sums, over the terms it shares with a query, the term's
weight (rare terms weigh more) times its impact (more occurrences count more, less so in long documents).

A query takes its terms by falling bound: the most that a term adds to any document of the
segment.  Once the terms left can't lift a document into the result by themselves, only documents found so far
go on, and those that fall behind drop out.  For the most frequent terms the index also holds the joint maximum
of each pair, taken over the documents with both.  Matching the terms left in pairs gives a
lower bound than their own maxima do, so skipping starts earlier.  No result is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.plain_words import plain_words
from logweave.llm.tables import keep
from logweave.operators.sizing import checked_join

#: A segment is closed at this many documents or words.
SEGMENT_DOCUMENTS, SEGMENT_WORDS = 4096, 4_000_000
#: The most frequent terms of a segment, whose pairs get joint maxima.
PAIRED_TERMS = 48
#: Segments searched first, to learn which scores can't reach the result.
TRIAL_SEGMENTS = 8
#: How much of the document length counts, in percent, and how soon repeats stop to count, in tenths.
LENGTH_PERCENT, SATURATION_TENTHS = 25, 12


@dataclass
class Index:
    """``postings`` by segment and term, ``terms`` with their weights, ``segments`` with joint maxima."""

    postings: DataFrame
    terms: DataFrame
    segments: DataFrame
    documents: int
    words: int


class Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = len(self)
        return found


def _segment_rows(segment: int, ids: pa.Array, numbers: Numbers, texts: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each term of a segment, and one without a term for its documents in order of their ids.

    ``texts`` holds the numbers of each document's words.
    """
    order = pc.sort_indices(ids, null_placement="at_start")
    ids, found = ids.take(order), [texts[i] for i in order.to_pylist()]
    lengths, terms = np.array([len(f) for f in found]), np.concatenate(found).astype(np.int64)
    keys, counts = np.unique(terms * len(found) + np.repeat(np.arange(len(found)), lengths), return_counts=True)
    starts = np.searchsorted(keys, np.arange(len(numbers) + 1) * len(found))
    frequent = np.zeros(len(numbers) + 1, bool)
    frequent[np.argsort(-np.diff(starts), kind="stable")[:PAIRED_TERMS]] = True
    lists = lambda parts: pa.ListArray.from_arrays(pa.array([*starts, len(keys) + len(found)], pa.int32()), pa.array(np.concatenate(parts), pa.int32()))
    return pa.record_batch({
        "segment": pa.array([segment] * (len(numbers) + 1), pa.int64()),
        "term": pa.array([*numbers, None], pa.binary()).cast(pa.string()),
        "documents": lists([keys % len(found), np.arange(len(found))]), "counts": lists([counts, lengths]),
        "frequent": pa.array(frequent),
        "ids": pa.concat_arrays([pa.nulls(len(numbers), pa.list_(ids.type)), pa.ListArray.from_arrays([0, len(ids)], ids)]),
    })


def _impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What occurrences of a term count for in documents of some lengths, in whole numbers."""
    slow = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // max(words, 1)
    return 1_000_000_000 * counts // (1000 * counts + SATURATION_TENTHS * slow)


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy().astype(np.int64)


def build_index(documents: DataFrame) -> Index:
    """Index the ``text`` of each document under its ``doc_id``; null has no words."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def segments_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, numbers, ids, found, size = TaskContext.get().partitionId() << 32, Numbers(), [], [], 0
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                found.append(np.fromiter(map(numbers.__getitem__, plain_words(text.as_py())), np.int32))
                ids.append(batch["doc_id"].slice(i, 1))
                size += len(found[-1])
                if len(found) == SEGMENT_DOCUMENTS or size >= SEGMENT_WORDS:
                    yield _segment_rows(segment, pa.concat_arrays(ids), numbers, found)
                    segment, numbers, ids, found, size = segment + 1, Numbers(), [], [], 0
        if found:
            yield _segment_rows(segment, pa.concat_arrays(ids), numbers, found)

    schema = f"segment long, term string, documents array<int>, counts array<int>, frequent boolean, ids array<{id_type}>"
    rows = keep(documents.select("doc_id", "text").mapInArrow(segments_of, schema), "index")
    postings = rows.where("term is not null").drop("ids")
    whole = rows.where("term is null").select(*(F.col(c).alias(c) for c in ("segment", "counts", "ids")))  # own names, for the join with postings
    lengths = whole.select(F.explode("counts").alias("n")).where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0)))
    n_documents, n_words = lengths.first()
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("holding") + 1)))
    terms = keep(postings.groupBy("term").agg(F.sum(F.size("documents")).alias("holding")).withColumn("weight", weight), "terms")

    def pairs(lists: pa.Table, segment: pa.Table) -> pa.Table:
        lengths = _flat(segment, "counts")
        impacts = np.zeros((len(lists), len(lengths)), np.int64)
        for row, (at, counts, weight) in enumerate(zip(lists["documents"], lists["counts"], lists["weight"].to_pylist())):
            at = at.values.to_numpy()
            impacts[row, at] = weight * _impacts(counts.values.to_numpy().astype(np.int64), lengths[at], n_documents, n_words)
        joint = [np.where((impacts > 0) & (one > 0), impacts + one, 0).max(1) for one in impacts]
        return pa.table({
            "segment": segment["segment"], "ids": segment["ids"], "lengths": segment["counts"],
            "paired": pa.array([lists["term"].to_pylist()], pa.list_(pa.string())),
            "joint": pa.array([np.concatenate(joint) if joint else []], pa.list_(pa.int64())),
        })

    frequent = postings.where("frequent")
    common = keep(frequent.select("term").distinct().join(terms, "term"), "frequent_terms")
    frequent = checked_join(frequent, common.select("term", "weight"), "term", "inner")
    schema = f"segment long, ids array<{id_type}>, lengths array<int>, paired array<string>, joint array<long>"
    segments = frequent.groupBy("segment").cogroup(whole.groupBy("segment")).applyInArrow(pairs, schema)
    return Index(postings.drop("frequent"), terms, keep(segments, "segments"), n_documents, n_words)


class Segment:
    """The lists of one segment for the terms of some queries."""

    def __init__(self, lists: pa.Table, segment: pa.Table, documents: int, words: int):
        lengths, at, counts = _flat(segment, "lengths"), _flat(lists, "documents"), _flat(lists, "counts")
        sizes = pc.list_value_length(lists["documents"]).to_numpy()
        starts = np.cumsum(sizes) - sizes
        impacts = np.repeat(lists["weight"].to_numpy(), sizes) * _impacts(counts, lengths[at], documents, words)
        self.size, terms = len(lengths), lists["term"].to_pylist()
        self.lists = {t: (at[i : i + n], impacts[i : i + n]) for t, i, n in zip(terms, starts, sizes)}
        self.best = dict(zip(terms, np.maximum.reduceat(impacts, starts).tolist())) if terms else {}
        paired = segment["paired"][0].as_py()
        self.paired = {term: i for i, term in enumerate(paired)}
        self.joint = segment["joint"][0].values.to_numpy().reshape(len(paired), len(paired)).tolist()

    def pair_bound(self, one: str, other: str, repeats: Counter) -> int:
        """The most that two terms add to a document together."""
        a, b = repeats[one] * self.best[one], repeats[other] * self.best[other]
        joint, common = self.joint[self.paired[one]][self.paired[other]], min(repeats[one], repeats[other])
        both = common * joint + (repeats[one] - common) * self.best[one] + (repeats[other] - common) * self.best[other]
        return max(a, b, both if joint else 0)

    def bounds_left(self, terms: list[str], repeats: Counter) -> list[int]:
        """For each place in ``terms``, the most that the terms from there on add to a document."""
        out, single = [0], []
        for term in reversed(terms):
            bound = repeats[term] * self.best[term]
            if term in self.paired:
                saved = [(bound + repeats[s] * self.best[s] - self.pair_bound(term, s, repeats), s) for s in single]
                saving, partner = max(saved, default=(0, None))
                if saving > 0:
                    single.remove(partner)
                    bound -= saving
                else:
                    single.append(term)
            out.append(out[-1] + bound)
        return out[::-1]

    def search(self, repeats: Counter, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` documents that score at least ``least``, and their scores; the best first, then by place."""
        terms = sorted((t for t in repeats if t in self.lists), key=lambda t: -repeats[t] * self.best[t])
        left = self.bounds_left(terms, repeats)
        scores, done = np.zeros(self.size, np.int64), 0
        while done < len(terms) and left[done] >= least:
            at, impacts = self.lists[terms[done]]
            scores[at] += repeats[terms[done]] * impacts
            done += 1
            if done % 4 == 0 and self.size > top:
                least = max(least, int(np.partition(scores, -top)[-top]))
        found = np.flatnonzero(scores + left[done] >= least)
        for term, rest in zip(terms[done:], left[done + 1 :]):
            at, impacts = self.lists[term]
            place = np.minimum(np.searchsorted(at, found), len(at) - 1)
            scores[found] += np.where(at[place] == found, repeats[term] * impacts[place], 0)
            found = found[scores[found] + rest >= least]
        found = found[scores[found] >= least]
        found = found[np.argsort(-scores[found], kind="stable")[:top]]
        return found, scores[found]


def _query_blocks(queries: DataFrame, most: int) -> Iterator[list[tuple[object, Counter]]]:
    """The queries' ids and terms with repeats, in blocks of about ``most`` words."""
    block, size = [], 0
    for item, text in queries.select("item_id", "text").toLocalIterator():
        words = plain_words(text)
        block.append((item, Counter(word.decode() for word in words)))
        size += len(words)
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(index: Index, queries: DataFrame, top: int = 20, block_words: int = 200_000) -> DataFrame:
    """The ``top`` documents for each query's ``text``: ``item_id, rank, doc_id, score``.

    Only scores above 0 count; equal ones are ranked by ``doc_id``, null first.  A query without
    words finds nothing.  Queries are taken in blocks, each of which reads the lists of its terms once.
    """
    spark = queries.sparkSession
    id_type, item_type = index.segments.schema["ids"].dataType.elementType, queries.schema["item_id"].dataType
    out = spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id {id_type.simpleString()}, score long")
    trial = [r.segment for r in index.segments.select("segment").orderBy(F.xxhash64("segment")).limit(TRIAL_SEGMENTS).collect()]
    for block in _query_blocks(queries, block_words):
        known = spark.createDataFrame([(term,) for term in set().union(*(q for _, q in block))], "term string")
        wanted = F.broadcast(keep(index.terms.join(F.broadcast(known), "term").select("term", "weight"), "query_terms"))
        lists, first = index.postings.join(wanted, "term"), F.col("segment").isin(trial)
        found = _best(_search_segments(index, lists.where(first), index.segments.where(first), block, top, {}), top)
        least = {r.query: r.score for r in found.where(F.col("rank") == top).collect()}
        found = keep(_search_segments(index, lists, index.segments, block, top, least), "found")
        items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query int, item_id {item_type.simpleString()}")
        out = out.unionByName(_best(found, top).join(F.broadcast(items), "query").drop("query"))
    return out


def _best(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` rows of each query with their rank."""
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_segments(index: Index, lists: DataFrame, segments: DataFrame, block: list, top: int, least: dict[int, int]) -> DataFrame:
    """The best documents of each segment for each query that may be among its ``top``: ``query, doc_id, score``."""
    n_documents, n_words = index.documents, index.words

    def run(lists: pa.Table, segment: pa.Table) -> pa.Table:
        ids = segment["ids"].combine_chunks().flatten()
        queries, places, scores = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(lists) and len(segment):
            held = Segment(lists, segment, n_documents, n_words)
            for query, (_, repeats) in enumerate(block):
                found, score = held.search(repeats, top, least.get(query, 1))
                queries.append(np.full(len(found), query, np.int32))
                places.append(found)
                scores.append(score)
        return pa.table({"query": np.concatenate(queries), "doc_id": ids.take(pa.array(np.concatenate(places))), "score": np.concatenate(scores)})

    id_type = segments.schema["ids"].dataType.elementType.simpleString()
    grouped = lists.groupBy("segment").cogroup(segments.groupBy("segment"))
    return grouped.applyInArrow(run, f"query int, doc_id {id_type}, score long")
