import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from logweave.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest, buckets, percent, least, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, text in docs for f in features(text, longest)[1])
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    rows = {}
    for doc_id, text in docs:
        n, found = features(text, longest)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n]
    able = sorted((-r[2], i) for i, r in rows.items() if r[4] >= least)
    for rank, (_, i) in enumerate(able[: len(able) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_counting_every_feature(spark, longest):
    # Made-up texts over few words, with repeated lines, short lines and odd characters.
    rng = random.Random(longest)
    lines = [" ".join(rng.choice(["ab", "É", "C1", "D,", "e-f", "\t", "ñu"]) for _ in range(rng.randrange(9))) for _ in range(40)]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(9)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "\n\n"), (303, "zz " * 30_000), (304, docs[0][1])]
    target = ["ab ab É\nC1", None, "", "ñu ñu ab\n" * 3]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, weight string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.draw(importance.weigh(frame, wanted, 50, longest), 30, 5, 7)
    rows = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()}
    assert rows == expected(docs, target, longest, 50, 30, 5, 7)


def test_empty_tables_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert importance.draw(importance.weigh(empty, some)).count() == 0
    drawn = importance.draw(importance.weigh(some, empty), percent=100, least_words=1)
    assert sorted(r["rank"] for r in drawn.collect()) == [1, 2, 3]
