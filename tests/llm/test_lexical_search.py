import math
import random
import re
from collections import Counter

import pytest

from logweave.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or ""))


def expected(docs, queries, top):
    found = [(doc_id, terms(text)) for doc_id, text in docs]
    found = [(i, t, sum(t.values())) for i, t in found if t]
    n, words = len(found), sum(x for _, _, x in found)
    holding = Counter(term for _, t, _ in found for term in t)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for t, h in holding.items()}
    out = []
    for item, text in queries:
        scored = []
        for doc_id, t, length in found:
            m = 75 + 25 * length * n // words
            score = sum(r * weight[x] * (10**9 * t[x] // (1000 * t[x] + 12 * m)) for x, r in terms(text).items() if x in t)
            scored += [(-score, doc_id)] if score > 0 else []
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [7, 60, 4096])
def test_results_match_scoring_every_document(spark, monkeypatch, size):
    # Made-up texts whose words have very different frequencies, with copies and odd rows.
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", size)
    rng = random.Random(size)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 300}"
    docs = [(i, rng.choice([" ", "-", ". "]).join(word() for _ in range(rng.randrange(1, 60)))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "..."), (2003, "É_É w1 " * 3000)]
    rng.shuffle(docs)
    queries = [(f"q{i}", " ".join(word() for _ in range(rng.randrange(1, 40)))) for i in range(30)]
    queries += [("copy", docs[3][1]), ("none", None), ("unseen", "zzz"), ("É", "é É É W1 w1")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string").repartition(3)
    items = spark.createDataFrame(queries, "item_id string, text string")
    index = lexical_search.build_index(frame)
    for block_words in (50, 10**6):
        got = lexical_search.search(index, items, 5, block_words if size == 60 else 10**6)
        assert sorted(map(tuple, got.collect())) == expected(docs, queries, 5)
        if size != 60:
            break


def test_pair_bounds_are_tighter_than_single_ones_and_never_too_low(spark):
    # "a" and "b" are frequent but never meet, so that together they add no more than one of them.
    docs = [(i, ("a c" if i % 2 else "b c") + f" d{i % 9}" * (i % 4)) for i in range(200)]
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    lists = index.postings.join(index.terms, "term").toArrow()
    held = lexical_search.Segment(lists, index.segments.toArrow(), index.documents, index.words)
    repeats = Counter({"a": 2, "b": 1, "c": 3})
    assert held.pair_bound("a", "b", repeats) == max(2 * held.best["a"], held.best["b"])
    assert held.bounds_left(["a", "b", "c"], repeats)[0] < sum(repeats[t] * held.best[t] for t in repeats)


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical_search.search(lexical_search.build_index(documents.limit(0)), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(documents), items.limit(0)).count() == 0
