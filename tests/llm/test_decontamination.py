import random
import re

from logweave.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        found, covered, hit = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(window, len(p))
            windows = {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if n else set()
            for i in range(len(found) - n + 1 if n else 0):
                if tuple(found[i : i + n]) in windows:
                    covered |= set(range(i, i + n))
                    hit.add(str(item))
        out[doc_id] = (len(found), len(covered), sorted(hit))
    return out


def sample(seed=1):
    # Made-up texts over few words, so that windows recur often.
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice(["ab", "É", "c1", "D,", "e-f"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 6, 12, 15]))) for i in range(12)] + [(90, ""), (91, None), (92, "unseen")]
    docs = [(i, text(rng.randrange(60))) for i in range(60)] + [(100, None), (101, ""), (102, "." * 1000)]
    docs += [(200 + i, f"before {(passage or '').upper()} after") for i, passage in items]
    return docs, items


def test_hits_match_a_search_of_every_window(spark):
    docs, items = sample()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (200_000, 30):
        found = frame.select("doc_id", decontamination.passage_hits(frame.text, bench, block_words=block_words).alias("f"))
        got = {r.doc_id: (r.f.n_words, sum(r.f.hits[1::2]) - sum(r.f["hits"][::2]), r.f["items"]) for r in found.collect()}
        assert got == expected(docs, items)


def test_totals_and_filter(spark):
    docs, items = sample(2)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, found string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = expected(docs, items)
    got = decontamination.contamination(frame, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert all(r.contaminated == (r.n_hit > 0) and r.n_items == len(r["items"]) for r in got)
    clean = decontamination.drop_contaminated(frame, bench)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, (_, n, _) in want.items() if n == 0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in decontamination.contamination(docs, none).collect()] == [(1, 2, 0, 0, [], False)]
    assert decontamination.contamination(docs.limit(0), none).count() == 0
