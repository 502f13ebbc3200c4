import random

from pyspark.sql import functions as F

from logweave.llm import mixing


def fill(budget, children):
    """Shares of children (weight, capacity) by raising the level in steps."""
    share, left = dict.fromkeys(children, 0.0), dict(children)
    while left and budget > 1e-9:
        total = sum(w for w, _ in left.values())
        full = {k for k, (w, c) in left.items() if budget * w / total >= c - share[k]}
        if not full:
            for k, (w, _) in left.items():
                share[k] += budget * w / total
            break
        for k in full:
            budget -= left.pop(k)[1]
            share[k] = children[k][1]
    return share


def test_budgets_match_filling_by_hand(spark):
    rng = random.Random(1)
    leaves = [(d, s, rng.randrange(1, 10 ** rng.randrange(1, 5))) for d in "abc" for s in "pqrst"]
    weights = {"d": {"a": 5, "b": 0.5, None: 1}, "s": {"q": 3, "t": 0, None: 4}}
    frame = spark.createDataFrame(leaves, "d string, s string, tokens long")
    for budget in (100, 5_000, 10**7):
        got = {(r.d, r.s): r.share for r in mixing.leaf_budgets(frame, ["d", "s"], weights, budget, 2).collect()}
        size = {(d, s): 2 * n for d, s, n in leaves if s != "t"}
        others = {d: sum(size[d, s] for s in "prs") for d in "abc"}
        weight = lambda d, s: 3 if s == "q" else 4 * size[d, s] / others[d]
        top = fill(budget, {d: (weights["d"].get(d, 1), sum(n for (x, _), n in size.items() if x == d)) for d in "abc"})
        want = {}
        for d in "abc":
            want |= {(d, s): v for s, v in fill(top[d], {s: (weight(d, s), size[d, s]) for s in "pqrs"}).items()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - want[k]) < 1e-6 * max(1, want[k]) for k in want)


def test_unlisted_and_null_values_share_one_weight(spark):
    langs = ["en"] * 3000 + ["de"] * 3000 + ["zh"] * 2000 + [None] * 1000
    frame = spark.createDataFrame([(i, "w w", lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")

    def taken(weights):
        rows = mixing.mix(frame, {"lang": F.col("lang")}, {"lang": weights}, share=0.2).groupBy("lang").count().collect()
        return {r["lang"]: r["count"] for r in rows}

    assert taken({"en": 0.6, "de": 0.3, None: 0.1}) == {"en": 1080, "de": 540, "zh": 120, None: 60}
    assert taken({"en": 0.75, "de": 0.25}) == {"en": 1350, "de": 450}
    assert taken({"en": 0.75, "unknown": 0.25}) == {"en": 1350, None: 450}


def test_leaves_take_prefixes_of_seeded_epochs(spark):
    rng = random.Random(2)
    docs = [(i, "w " * rng.randrange(1, 9), "big" if i % 50 else "small", 7) for i in range(6000)]
    docs += [(None, "w w", "big", 7), (7000, None, "big", 7), (7001, "", None, 7), (5, "w", "big", 7), (5, "w", "big", 7)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, epoch int")
    got = mixing.mix(frame, {"source": F.col("source")}, {}, share=0.6, epochs=3, seed=4)
    assert got.columns == ["doc_id", "text", "source", "epoch"]
    rows = got.collect()
    size = lambda rows: sum(len((r[1] or "").split()) for r in rows)
    total, small = size(docs), [d for d in docs if d[2] == "small"]
    taken = [r for r in rows if r.source == "small"]
    assert size(taken) == 3 * size(small) and {r.epoch for r in taken} == {0, 1, 2}
    big = size([r for r in rows if r.source == "big"])
    assert 0 <= total * 0.6 - size(taken) - big < 20
    again = mixing.mix(frame, {"source": F.col("source")}, {}, share=0.6, epochs=3, seed=4)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert mixing.mix(frame.limit(0), {"source": F.col("source")}, {}).count() == 0
