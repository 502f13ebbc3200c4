import random

import numpy as np
from pyspark.sql import functions as F

from logweave.llm import quality, toxicity

LABELS = "doc_id long, quality int, toxic int"


def auc(pairs):
    good = [s for s, y in pairs if y == 1]
    bad = [s for s, y in pairs if y == 0]
    return np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])


def corpus(seed, kind):
    # Made-up documents; "vile" words mark toxic ones, repetition and signs mark poor ones.
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "mo", "re", "li", "sun", "ek"]) for _ in range(rng.randrange(1, 4)))
    docs, labels = [], []
    for i in range(600):
        text, bad = [word() for _ in range(rng.randrange(8, 60))], i % 3 == 0
        if bad and kind == "toxic":
            text[rng.randrange(len(text))] = rng.choice(["vilefool", "grubhead"])
        elif bad:
            text = [text[0]] * len(text) if i % 2 else [x + "$$$" for x in text]
        docs.append((i, " ".join(text), "x"))
        labels.append((i, int(not bad), int(bad)))
    return docs + [(900, None, "x"), (901, "", "x"), (902, "ta " * 50_000, "x")], labels + [(901, None, None), (5, 1, 0)]


def test_quality_on_held_out_documents(spark):
    docs, labels = corpus(1, "quality")
    frame, known = spark.createDataFrame(docs, "doc_id long, text string, label string"), spark.createDataFrame(labels, LABELS)
    held_out = F.col("doc_id") % 4 == 1
    model = quality.fit_quality(frame, known, held_out)
    scores = {r.doc_id: r.s for r in frame.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()}
    assert auc([(scores[i], y) for i, y, _ in labels[:600] if i % 4 == 1]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]


def test_toxicity_sees_through_disguise(spark):
    docs, labels = corpus(2, "toxic")
    frame, known = spark.createDataFrame(docs, "doc_id long, text string, label string"), spark.createDataFrame(labels, LABELS)
    held_out = F.col("doc_id") % 4 == 1
    model = toxicity.fit_toxicity(frame, known, held_out)
    scores = {r.doc_id: r.s for r in frame.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert auc([(scores[i], y) for i, _, y in labels[:600] if i % 4 == 1]) > 0.99
    for disguise in ("v1lef00l", "v i l e f o o l", "viiiilefool", "v.i.l.e.f.o.o.l", "gru8he@d"):
        assert model.characters.restore(disguise) in ("vilefool", "grubhead")
    hidden = spark.createDataFrame([(1, "ta mo v1lef00l re"), (2, "ta v i l e f o o l mo"), (3, "ta mo re li")], "doc_id long, text string")
    assert [r.doc_id for r in toxicity.drop_toxic(hidden, model).collect()] == [3]
    assert toxicity.drop_toxic(frame, model).columns == frame.columns
    # Made-up disguises: whole passages spelled out, also long ones, and words with a single odd place.
    assert model.characters.plain_words("m o v i l e f o o l r e") == ["mo", "vilefool", "re"]
    spelled = " ".join("tamoreli" * 40 + "vilefool" + "sunek" * 40)
    hidden = ["ta m o v i l e f o o l r e", spelled, "ta vilefoo1 mo", "ta vvilefool mo", "ta vil.efool mo", "ta vilefo0l mo", "ta m o r e l i", "ta moo re.li"]
    hidden = spark.createDataFrame(list(enumerate(hidden)), "doc_id long, text string")
    assert [r.doc_id for r in toxicity.drop_toxic(hidden, model).collect()] == [6, 7]


def test_toxicity_reads_long_accented_and_separated_disguises(spark):
    # Made-up documents: mild insults mark toxic ones, and one disguise is itself common in them.
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(600):
        text = [rng.choice(["tamo", "reli", "sunek", "motali", "ekré"]) for _ in range(20)]
        if i % 3 == 0:
            text[i % 20] = "vvilefool" if i % 60 == 0 else rng.choice(["vilefool", "grúbhead"])
        docs.append((i, " ".join(text)))
        labels.append((i, 1, int(i % 3 == 0)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.fit_toxicity(frame, spark.createDataFrame(labels, LABELS), F.lit(False))
    assert "vvilefool" in model.characters.words and model.characters.plain_words("vvilefool") == ["vilefool"]
    long = "-".join("tamoreli" * 40 + "vilefool" + "sunek" * 40)
    hidden = ["tamo g r ú b h e a d reli", "v/i/l/e/f/o/o/l tamo", "tamo v(i)le(f)ool", long, "tamo grúb[h]ead", "tamo r e l i", "reli/tamo", "x" * 300_000, "1l" * 100_000]
    hidden = spark.createDataFrame(list(enumerate(hidden)), "doc_id long, text string")
    assert [r.doc_id for r in toxicity.drop_toxic(hidden, model).collect()] == [5, 6, 7, 8]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], LABELS)
    for fit, score in ((quality.fit_quality, quality.quality_score), (toxicity.fit_toxicity, toxicity.toxicity_score)):
        model = fit(docs, none, F.lit(False))
        assert 0 <= docs.select(score(F.col("text"), model)).first()[0] <= 1
        assert docs.limit(0).select(score(F.col("text"), model)).count() == 0


def test_only_features_that_mark_toxic_texts_are_fetched(spark, monkeypatch):
    # Made-up texts with many words of their own, and one word that marks the toxic ones.
    texts = [(" ".join(f"w{i}x{j}" for j in range(300)) + (" fool" if i % 2 else " fine"), i % 2) for i in range(40)]
    sample = spark.createDataFrame(texts, "text string, label int")
    fetched, to_arrow = [], type(sample).toArrow
    monkeypatch.setattr(type(sample), "toArrow", lambda self: fetched.append(to_arrow(self)) or fetched[-1])
    model = toxicity.train(sample, toxicity.CharacterModel({}, {}))
    assert len(model.known)
    assert sum(x.nbytes for x in fetched) < 100_000  # all features take 300,000 and more
