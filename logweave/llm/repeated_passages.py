"""Removing passages that an earlier document holds as well.

Anchors are hashes of a few words, taken only at positions in a difference cover modulo
seven: for any two positions some step below seven leads both into the cover.  So two equal
runs of ``WINDOW`` words always share an anchor at the same place of the run, though each
document chose its positions alone and only three in seven were hashed.  Anchors
that a single document holds rule out their surroundings.  The others are extended:
every run of ``WINDOW`` words around them is looked up, and its words go if the run starts in a
document with a smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logweave.llm import text_groups as tg
from logweave.llm import words as w

WINDOW = 13
PERIOD = 7
#: Every difference modulo PERIOD is one of two members.
COVER = (0, 1, 3)
_ANCHOR = WINDOW - PERIOD + 1
_LAST = np.iinfo(np.int64).max
_RUN = np.dtype([("key", "<u8"), ("first", "<i8"), ("last", "<i8")])


def _doc_ids(texts: pa.Table) -> np.ndarray:
    return texts["doc_id"].fill_null(_LAST).to_numpy()


def _anchors(words: w.Words, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys (slice and 32 bits more) of the anchors of a block of texts."""
    hashes, whole = words.ngrams(_ANCHOR)
    place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
    at = np.flatnonzero(whole & np.isin(place % PERIOD, COVER))
    found = hashes[at]
    return at, (tg.slice_of(found, slices) << np.uint64(32)) | (found & np.uint64(0xFFFFFFFF))


def _send_anchors(slices: int):
    """Each anchor of a group of texts once, or twice if several documents hold it."""

    def send(texts: pa.Table) -> pa.Table:
        ids, keys, docs = _doc_ids(texts), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, data, offsets in w.blocks(texts["text"]):
            words = w.split(data, offsets)
            at, found = _anchors(words, slices)
            keys.append(found)
            docs.append(ids[row + words.text_index()[at]])
        keys, docs = np.concatenate(keys), np.concatenate(docs)
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        other = np.append(False, ~new[1:] & (docs[1:] != docs[:-1]))[: len(keys)]
        second = other & (np.cumsum(other) - np.repeat(np.cumsum(other)[new], np.diff(np.append(np.flatnonzero(new), len(keys)))) == 1)
        sent = keys[new | second]
        return tg.messages(texts["part"][0].as_py(), sent.astype("<u4"), sent >> np.uint64(32))

    return send


def _repeated_anchors(table: pa.Table) -> pa.Table:
    keys, rows = tg.received(table, np.dtype("<u4"))
    distinct, index, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = count[index] > 1
    return tg.answers(table, keys[again], rows[again])


def _send_runs(slices: int):
    """The runs around repeated anchors, with the smallest and largest id that holds each."""

    def send(texts: pa.Table, replies: pa.Table) -> pa.Table:
        keys, rows = tg.received(replies, np.dtype("<u4"))
        repeated = np.sort((replies["slice"].to_numpy()[rows].astype(np.uint64) << np.uint64(32)) | keys)
        ids, found = _doc_ids(texts) if len(texts) else None, [np.zeros(0, _RUN)]
        for row, data, offsets in w.blocks(texts["text"]):
            words = w.split(data, offsets)
            at, anchors = _anchors(words, slices)
            near = np.zeros(len(words.hashes) + 1, np.int64)
            hits = at[_contains(repeated, anchors)]
            np.add.at(near, np.maximum(hits - PERIOD + 1, 0), 1)
            np.add.at(near, hits + 1, -1)
            runs, whole = words.ngrams(WINDOW)
            take = np.flatnonzero(whole & (np.cumsum(near)[:-1] > 0))
            doc = ids[row + words.text_index()[take]]
            block = np.zeros(len(take), _RUN)
            block["key"], block["first"], block["last"] = runs[take], doc, doc
            found.append(_merge(block))
        found = _merge(np.concatenate(found))
        part = (texts if len(texts) else replies)["part"][0].as_py()
        return tg.messages(part, found, tg.slice_of(found["key"], slices))

    return send


def _contains(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def _merge(runs: np.ndarray) -> np.ndarray:
    """One entry per run, in order of the keys."""
    if not len(runs):
        return runs
    runs = runs[np.argsort(runs["key"], kind="stable")]
    at = np.flatnonzero(np.append(True, runs["key"][1:] != runs["key"][:-1]))
    out = runs[at]
    out["first"], out["last"] = np.minimum.reduceat(runs["first"], at), np.maximum.reduceat(runs["last"], at)
    return out


def _first_holders(table: pa.Table) -> pa.Table:
    """To each group, its runs that a smaller id than its largest one holds, with that id."""
    runs, rows = tg.received(table, _RUN)
    merged = _merge(runs)
    first = merged["first"][np.searchsorted(merged["key"], runs["key"])]
    later = first < runs["last"]
    out = runs[later]
    out["first"] = first[later]
    return tg.answers(table, out, rows[later])


def _remove(texts: pa.Table, replies: pa.Table) -> pa.Table:
    runs = np.sort(tg.received(replies, _RUN)[0], order="key")
    ids, counts, removed, kept = texts["doc_id"], [], [], []
    for row, data, offsets in w.blocks(texts["text"]):
        words = w.split(data, offsets)
        hashes, whole = words.ngrams(WINDOW)
        known = np.flatnonzero(whole & _contains(runs["key"], hashes))
        doc = _doc_ids(texts)[row + words.text_index()[known]]
        start = known[runs["first"][np.searchsorted(runs["key"], hashes[known])] < doc] if len(known) else known
        cover = np.zeros(len(hashes) + 1, np.int64)
        cover[start] += 1
        cover[start + WINDOW] -= 1
        gone = np.cumsum(cover)[:-1] > 0
        sums = np.append(0, np.cumsum(gone))[words.bounds]
        counts.append(np.diff(words.bounds))
        removed.append(np.diff(sums))
        for i, n in enumerate(np.diff(sums)):
            found = data[offsets[i] : offsets[i + 1]].tobytes().split()
            if n:
                found = [x for x, drop in zip(found, gone[words.bounds[i] : words.bounds[i + 1]]) if not drop]
            kept.append(b" ".join(found).decode())
    numbers = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (counts, removed)]
    return pa.table([ids, *numbers, pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents without the words of every run of 13 words that also starts in an earlier one.

    Words are separated by ASCII white space and kept as they are; an earlier document is one
    with a smaller ``doc_id``, and a null id comes last.  All runs are judged on the texts
    as given.  Null and empty texts have no words.  Rows that share an id don't affect each other.

    Returns ``doc_id, n_words, n_removed, text``, the remaining words joined by single spaces.
    """
    slices = tg.group_count(documents)
    texts = tg.group_texts(documents, slices)
    anchors = tg.ask(texts.groupBy("part").applyInArrow(_send_anchors(slices), tg.MESSAGE), _repeated_anchors)
    runs = tg.ask(tg.tell(texts, anchors, _send_runs(slices), tg.MESSAGE), _first_holders)
    return tg.tell(texts, runs, _remove, "doc_id long, n_words long, n_removed long, text string")
