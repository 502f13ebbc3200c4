import random

import pytest

from logweave.llm import near_duplicates
from logweave.llm.components import connected_components


def ngrams(text, n=5):
    words = (text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def classes(docs, threshold=0.8):
    sets = [ngrams(t) for _, t in docs]
    root = list(range(len(docs)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if docs[i][1] == docs[j][1] or (not a and not b) or (a & b and len(a & b) >= threshold * len(a | b)):
                root[top(i)] = top(j)
    groups = {}
    for i, (doc_id, _) in enumerate(docs):
        groups.setdefault(top(i), []).append(doc_id)
    return sorted(sorted(g) for g in groups.values())


def variants(seed=3):
    # Made-up texts: originals with copies in which single words are replaced, and odd rows.
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    docs = []
    for size in (1, 2, 5, 60, 1, 3):
        base = [word() for _ in range(rng.randrange(60, 150))]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = word()
            docs.append(" ".join(text))
    docs += ["a b", "a b", "a  b", "b a", None, None, "w " * 20_000, "w " * 20_001]
    return [(i, t) for i, t in enumerate(docs)]


def test_classes_match_comparing_all_pairs(spark):
    docs = variants()
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, node int, key string")
    got = near_duplicates.similarity_classes(frame).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.class_id, []).append(r.doc_id)
        assert r.class_id <= r.doc_id
    assert sorted(sorted(g) for g in groups.values()) == classes(docs)
    assert all(r.class_size == len(groups[r.class_id]) for r in got)
    kept = near_duplicates.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(g[0] for g in classes(docs))


def changed(text, places):
    out = list(text)
    for place in places:
        out[place] = f"new{random.getrandbits(60)}"
    return out


def test_large_groups_fall_apart_only_where_texts_differ(spark):
    # Made-up texts: variants that are similar only to their original, and pages on one
    # template of which a few have near copies.
    rng = random.Random(8)
    fresh = lambda n: [f"w{rng.getrandbits(60)}" for _ in range(n)]
    original = fresh(100)
    texts = [original] + [changed(original, (rng.randrange(5, 45), rng.randrange(50, 95))) for _ in range(400)]
    template = fresh(160)
    pages = [template + fresh(40) for _ in range(300)]
    texts += pages + [changed(page, (180,)) for page in pages[:30]]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    want = classes(docs)
    assert max(map(len, want)) > 390 and sum(len(g) == 2 for g in want) == 30
    rows = near_duplicates.similarity_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.class_id, []).append(r.doc_id)
    assert sorted(sorted(g) for g in groups.values()) == want


def test_crowded_groups_are_compared_in_blocks(spark, monkeypatch):
    # Made-up pages that share almost the similarity wanted, so that rare n-grams don't part them.
    monkeypatch.setattr(near_duplicates, "BLOCK", 30)
    rng = random.Random(9)
    fresh = lambda n: [f"w{rng.getrandbits(60)}" for _ in range(n)]
    template = fresh(170)
    pages = [template + fresh(22) for _ in range(120)]
    texts = pages + [changed(page, (180,)) for page in pages[:20]]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(g[0] for g in classes(docs))


def test_every_link_counts(spark, monkeypatch):
    # Made-up texts: families of variants of which some are similar to each other and some only to
    # their original, with copies.
    rng = random.Random(11)
    fresh = lambda n: [f"w{rng.getrandbits(60)}" for _ in range(n)]
    texts = []
    for size in (90, 40, 6):
        original = fresh(100)
        texts += [original, original] + [changed(original, rng.sample(range(100), rng.randrange(1, 4))) for _ in range(size)]
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    sets = {text: ngrams(text) for _, text in docs}
    want = {x: sum(x != y and len(a & b) >= 0.8 * len(a | b) for y, b in sets.items()) for x, a in sets.items()}
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for block, part, columns in ((1000, 250, 1 << 14), (30, 7, 50)):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        monkeypatch.setattr(near_duplicates, "PART", part)
        monkeypatch.setattr(near_duplicates, "COLUMNS", columns)
        got = near_duplicates.similarity_classes(frame).collect()
        assert {r.doc_id: r.n_links for r in got} == {i: want[text] for i, text in docs}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.similarity_classes(none).count() == 0
    assert near_duplicates.drop_near_duplicates(none).count() == 0


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9995), (0.5, 0.99), (0.9, 0.999)])
def test_bands_reach_the_recall(threshold, recall):
    bands, rows = near_duplicates.choose_bands(threshold, recall)
    assert 1 - (1 - threshold**rows) ** bands >= recall


def test_components_match_a_search(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 5001 + i) for i in range(500)]
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want, seen = {}, set()
    for node in sorted(near):
        todo = [] if node in seen else [node]
        while todo:
            x = todo.pop()
            if x not in seen:
                seen.add(x)
                want[x] = node
                todo += near[x]
    got = connected_components(spark.createDataFrame([*links, (7, None)], "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(want.items())
