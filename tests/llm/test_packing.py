import math
import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from logweave.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokens_of_whole_texts(spark):
    # Made-up texts with odd white space, special tokens, contractions and combining marks.
    odd = ["", None, " ", "it's  they'll\n\nI'M", "á ́b", "x\x1cy\x85z w", "<|endoftext|> a<|startoftext|>b", "ΑΣ Σ.", "中文 字 1234", "🙂‍🔥 !!?", "Été, ÉTÉ... été$$$ x²y ½, İst ﬁn Ǆ, don't's a'' 's a_b \u0130, e\u0301A! STRASSE ẞ.", "w1 " * 5000]
    docs = [*enumerate(odd), (None, "a null id")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, length string")
    found = defaultdict(list)
    for r in packing.cut_documents(frame, TOKENIZER, 64).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
    plain = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in docs:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        cut = [(i // 64, i, len(ids[i : i + 64]), ids[i : i + 64]) for i in range(0, len(ids), 64)]
        assert sorted(found[doc_id]) == cut


def check(rows, capacity):
    """Sequences are gapless and fit; returns their number."""
    members = defaultdict(list)
    for r in rows:
        members[r.sequence_id].append((r.offset, r.length))
    for found in members.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end <= capacity
    return len(members)


def first_fit(lengths, capacity):
    """Sequences needed when the longest pieces go first, each into the first sequence with room."""
    free = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, room in enumerate(free) if room >= length), None)
        if at is None:
            free.append(capacity - length)
        else:
            free[at] -= length
    return len(free)


def test_every_piece_is_packed_once_and_tightly(spark):
    rng = random.Random(3)
    lengths = [rng.choice([1, 2, 100, rng.randrange(1, 101), rng.randrange(30, 60)]) for _ in range(3000)] + [40] * 1500
    frame = spark.createDataFrame([(i % 7, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    rows = packing.pack(frame, capacity=100, block=500).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == sorted((i % 7, n) for i, n in enumerate(lengths))
    assert math.ceil(sum(lengths) / 100) <= check(rows, 100) <= first_fit(lengths, 100) * 1.005
    assert packing.pack(frame.limit(0)).count() == 0
    assert check(packing.pack(frame.where("length = 100"), 100).collect(), 100) == lengths.count(100)


def test_evolution_finds_what_best_fit_misses():
    # Ten sequences of 60 + 29 + 11 and 45 + 33 + 22 are full.
    lengths = np.array([60, 29, 11, 45, 33, 22] * 5)
    greedy = packing.best_fit(lengths, 100, np.full(30, -1), packing.by_length(lengths, np.arange(30)))
    best = packing.evolve(lengths, 100, [greedy], 2000, [1])[0]
    assert greedy.max() + 1 > 10 == best.max() + 1
    assert max(np.bincount(best, lengths)) <= 100


def test_sequences_join_the_ids_of_their_pieces(spark):
    frame = spark.createDataFrame([(i, "word " * (i % 9)) for i in range(50)], "doc_id long, text string")
    packed = packing.pack(packing.cut_documents(frame, TOKENIZER, 16), 16)
    rows = packing.sequences(packed).collect()
    assert all(len(r.ids) == 4 * r.length <= 64 for r in rows)
    assert sum(r.ids.count(b"\0\0\0\0") for r in rows) >= 50


def test_each_word_is_encoded_once(monkeypatch):
    # Made-up words in many texts, in any case and with stops behind; a few more words than are remembered.
    rng = random.Random(6)
    known = ["".join(rng.choice("aeioubdkst") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    dressed = lambda word: rng.choice([word, word.title(), word.upper()]) + rng.choice(["", ",", ".", "?"])
    texts = [" ".join(dressed(rng.choice(known)) for _ in range(200)) for _ in range(100)]
    tokens, plain, encoded = packing.WordTokens(TOKENIZER), Tokenizer.from_file(TOKENIZER), []
    encode_word = tokens._encode_word
    monkeypatch.setattr(tokens, "_encode_word", lambda word: encoded.append(word) or encode_word(word))

    def check_ids(texts):
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        ids, bounds = tokens.encode(data, np.cumsum([0, *map(len, texts)]))
        for text, i, j in zip(texts, bounds[:-1], bounds[1:]):
            assert ids[i:j].tolist() == plain.encode(text, add_special_tokens=False).ids

    check_ids(texts[:50])
    check_ids(texts[50:])
    assert len(encoded) <= len(set(known)) + 4
    monkeypatch.setattr(packing, "REMEMBERED", 100)
    check_ids(texts[:50])
    assert len(encoded) > len(set(known)) + 4
