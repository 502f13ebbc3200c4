import random

from logweave.llm import repeated_passages, text_groups


def expected(docs, n=13):
    key = lambda d: float("inf") if d is None else d
    first = {}
    for doc_id, text, *_ in docs:
        words = (text or "").split()
        for i in range(len(words) - n + 1):
            run = tuple(words[i : i + n])
            first[run] = min(first.get(run, float("inf")), key(doc_id))
    out = []
    for doc_id, text, *_ in docs:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - n + 1):
            if first[tuple(words[i : i + n])] < key(doc_id):
                gone |= set(range(i, i + n))
        out.append((doc_id, len(words), len(gone), " ".join(x for i, x in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def test_every_repeated_run_is_removed(spark, monkeypatch):
    # Made-up texts that share passages of 10 to 40 words at any offset, and odd rows.
    rng = random.Random(5)
    word = lambda: rng.choice("abcdé") + str(rng.randrange(300))
    shared = [[word() for _ in range(rng.randrange(10, 40))] for _ in range(12)]
    docs = []
    for i in range(150):
        text = []
        for _ in range(rng.randrange(5)):
            text += [word() for _ in range(rng.randrange(20))] + rng.choice(shared)
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(text), i, "x"))
    docs += [(200, None, 1, "x"), (201, "", 1, "x"), (202, "a " * 30_000, 1, "x"), (203, "a " * 40, 1, "x"), (3, docs[3][1], 1, "x")]
    docs += [(None, docs[7][1], 1, "x"), (None, "none " * 20, 1, "x"), (205, "w" * 100_000, 1, "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, part int, slice string")
    for size in (8 << 20, 20_000):
        monkeypatch.setattr(text_groups, "GROUP_BYTES", size)
        got = repeated_passages.remove_repeated_passages(frame).collect()
        assert sorted(map(tuple, got), key=str) == expected(docs)
    assert repeated_passages.remove_repeated_passages(frame.limit(0)).count() == 0


def test_cover_has_every_difference():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
