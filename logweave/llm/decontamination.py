"""Finding benchmark passages in training texts by winnowed fingerprints.

Each run of ``window`` words is represented by the smallest hash of its ``gram``-word
pieces.  Equal runs have equal fingerprints, so joining the fingerprints of training texts
with those of the benchmark misses no shared run of ``window`` words or more.  Every hit is
then compared word by word and extended over the text.  Benchmark items shorter than a
window are fingerprinted whole.

The join happens inside the scan: a benchmark is a fixed catalogue, read in blocks of
at most ``block_words`` words, and each block meets all training texts.  Training texts are
never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm import words as w

HITS = "struct<n_words:bigint,hits:array<int>,items:array<string>>"
_HITS_TYPE = pa.struct({"n_words": pa.int64(), "hits": pa.list_(pa.int32()), "items": pa.list_(pa.string())})


def _words(text: str | None) -> list[bytes]:
    data = w.LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    found = w.split(data, np.array([0, len(data)]), w.NOT_ALPHANUMERIC)
    return [data[a:b].tobytes() for a, b in zip(found.starts, found.ends)]


def fingerprints(hashes: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Per run of ``length`` words its smallest hash of ``gram`` words, and whether it lies in one text."""
    pieces, _ = w.ngram_hashes(hashes, bounds, min(gram, length))
    least = pieces.copy()
    for i in range(1, min(length - min(gram, length) + 1, len(pieces))):
        np.minimum(least[:-i], pieces[i:], out=least[:-i])
    return least, np.arange(len(least)) + length <= np.repeat(bounds[1:], np.diff(bounds))


class PassageIndex:
    """Windows of a block of benchmark items, by length: fingerprints and the windows' words."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int, gram: int) -> None:
        self.gram = gram
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if length else 0):
                self.items[length][b" ".join(words[i : i + length])] |= {item} - {None}
        self.items = {length: dict(found) for length, found in self.items.items()}
        self.prints = {}
        for length, found in self.items.items():
            data = np.frombuffer(b" ".join(found), np.uint8)
            hashes = w.split(data, np.array([0, len(data)]), w.NOT_ALPHANUMERIC).hashes
            bounds = np.arange(0, len(hashes) + 1, length)
            self.prints[length] = np.unique(fingerprints(hashes, bounds, length, gram)[0][::length])

    def find(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: its number of words, the word ranges of benchmark windows, and their items."""
        for _, data, offsets in w.blocks(texts):
            data = w.LOWER[data]
            words = w.split(data, offsets, w.NOT_ALPHANUMERIC)
            spans, items = defaultdict(list), defaultdict(set)
            for length, known in self.prints.items():
                prints, whole = fingerprints(words.hashes, words.bounds, length, self.gram)
                near = np.minimum(np.searchsorted(known, prints), len(known) - 1)
                for i in np.flatnonzero(whole & (known[near] == prints)):
                    run = range(i, i + length)
                    found = self.items[length].get(b" ".join(data[words.starts[j] : words.ends[j]].tobytes() for j in run))
                    if found is not None:
                        text = int(np.searchsorted(words.bounds, i, "right")) - 1
                        spans[text].append((int(i - words.bounds[text]), int(i - words.bounds[text]) + length))
                        items[text] |= found
            for text, n in enumerate(np.diff(words.bounds)):
                yield int(n), spans.get(text, []), items.get(text, set())


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Disjoint ranges that cover the same words, as one flat list of starts and ends."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item, _words(text)))
        size += len(block[-1][1])
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def passage_hits(text: Column, benchmark: DataFrame, window: int = 10, gram: int = 5, block_words: int = 200_000) -> Column:
    """A column ``struct(n_words, hits, items)`` for a column of texts.

    ``hits`` lists starts and ends of the word ranges that benchmark windows cover, and
    ``items`` the ids of the items they come from.  A null text has no words.  Items
    without words match nothing; an item with a null id marks words but is not listed.
    """
    found = F.lit(None).cast(HITS)
    for block in _blocks(benchmark, block_words):
        found = F.arrow_udf(_search(PassageIndex(block, window, gram)), HITS).asNondeterministic()(text, found)
    return found


def _search(index: PassageIndex):
    """Looks texts up in one block of the benchmark and adds to what earlier blocks found."""

    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for before, (n, spans, items) in zip(earlier.to_pylist(), index.find(texts)):
            if before:
                spans = spans + list(zip(before["hits"][::2], before["hits"][1::2]))
                items = items | set(before["items"])
            rows.append({"n_words": n, "hits": _merged(spans), "items": sorted(items)})
        return pa.array(rows, _HITS_TYPE)

    return search


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how much of it benchmark passages of ten words cover, and from which items.

    Returns ``doc_id, n_words, n_hit, n_items, items, contaminated``.
    """
    hits = documents.select("doc_id", passage_hits(F.col("text"), benchmark).alias("found"))
    n_hit = F.aggregate(
        F.transform("found.hits", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0), lambda a, x: a + x
    ).cast("long")
    return hits.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        "found.items", (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, without any that hold a benchmark passage."""
    rows = documents.select(F.struct("*").alias("document"), passage_hits(F.col("text"), benchmark).alias("found"))
    return rows.where(F.size("found.hits") == 0).select("document.*")
