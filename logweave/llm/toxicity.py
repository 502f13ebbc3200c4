"""Toxicity scores for texts whose words may be disguised.

A disguised word is read through a noisy channel: digits and signs may stand for letters,
letters may be repeated, and separators may be pushed between them.  Each such word becomes a
lattice of possible letters, and the Viterbi algorithm takes the path that a character
model finds most likely.  In words spelled out letter by letter, the path also
chooses where words end.  The restored text is scored by a logistic model of the
words and word beginnings that mark toxic documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from os.path import commonprefix
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm import words as w
from logweave.llm.labels import labelled_sample
from logweave.llm.tables import keep

#: Letters that a digit or sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Labelled documents used for training, at most.
TRAINING_DOCUMENTS = 6000
#: Features of the logistic model, at most.
FEATURES = 5000
#: Words that come at least twice and make up this share of all words are known as plain ones.
KNOWN_SHARE = 2e-6
#: Signs that may be pushed in between letters.
SEPARATORS = ".-_*/\\()[]{}<>~^=#&:;,"
#: Words spelled out letter by letter have at most this many letters.
_SPELLED = 30

_BYTES = np.arange(256)
_SIGN = np.isin(_BYTES, [ord(c) for c in SIGNS])
_LETTER = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_PUSHED_IN = np.isin(_BYTES, [ord(c) for c in SEPARATORS])


@dataclass
class CharacterModel:
    """Letter probabilities after two letters, smoothed by those after one, and counts of frequent words."""

    counts: dict[str, int]
    words: dict[str, int] = field(default_factory=dict)
    contexts: dict[str, int] = field(default_factory=dict)
    costs: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for gram, n in list(self.counts.items()):
            for part in (gram[1:],):
                self.contexts[part] = self.contexts.get(part, 0) + n
            for part in (gram[:2] + ">", gram[1] + ">"):
                self.contexts[part] = self.contexts.get(part, 0) + n

    def cost(self, before: str, letter: str) -> float:
        """Negative log-probability of ``letter`` after the two letters ``before``."""
        found = self.costs.get(before + letter)
        if found is None:
            one = (self.contexts.get(before[1] + letter, 0) + 0.02) / (self.contexts.get(before[1] + ">", 0) + 1)
            found = -log((self.counts.get(before + letter, 0) + one) / (self.contexts.get(before + ">", 0) + 1))
            self.costs[before + letter] = found
        return found

    def _step(self, paths: dict[str, tuple[float, str]], letter: str, optional: bool) -> dict[str, tuple[float, str]]:
        """The best path to each pair of last letters after one more sign or letter."""
        choices, extra = SIGNS.get(letter, letter), 0.5 * (letter in SIGNS and not optional)
        reached = dict(paths) if optional else {}
        for state, (cost, text) in paths.items():
            for c in choices:
                now, total = state[1] + c, cost + extra + self.cost(state, c)
                if now not in reached or total < reached[now][0]:
                    reached[now] = (total, text + c)
        return reached

    def restore(self, word: str, doubled: bool = False) -> str:
        """The most likely letters behind a disguised word; repeated ones stay double if ``doubled``."""
        paths, settled = {"^^": (0.0, "")}, []
        for i, (letter, optional) in enumerate(_letters(_PUSHED.sub("", word.strip(_AROUND)))):
            if i % 64 == 63:  # what all paths agree on is set aside, so that long words take linear time
                same = commonprefix([text for _, text in paths.values()])
                settled.append(same)
                paths = {state: (cost, text[len(same) :]) for state, (cost, text) in paths.items()}
            optional = optional and not doubled
            if len(paths) == 1 and not optional and len(choice := SIGNS.get(letter, letter)) == 1:
                ((state, (cost, text)),) = paths.items()  # without a choice, costs don't matter
                paths = {state[1] + choice: (cost, text + choice)}
            else:
                paths = self._step(paths, letter, optional)
        return "".join(settled) + min((cost + self.cost(state, "$"), text) for state, (cost, text) in paths.items())[1]

    def restore_words(self, letters: str) -> list[str]:
        """The most likely words behind letters without boundaries."""
        letters, total = _letters(letters), sum(self.words.values()) + 1
        best = [(0.0, 0, "")] + [(float("inf"), 0, "")] * len(letters)
        for i in range(len(letters)):
            paths = {"^^": (0.0, "")}
            for j in range(i, min(len(letters), i + _SPELLED)):
                paths = self._step(paths, *letters[j])
                for state, (cost, text) in paths.items():
                    cost += self.cost(state, "$") + 3
                    if text in self.words:
                        cost = min(cost, log(total / self.words[text]))
                    if text and best[i][0] + cost < best[j + 1][0]:
                        best[j + 1] = (best[i][0] + cost, i, text)
        found, end = [], len(letters)
        while end:
            _, end, text = best[end]
            found.append(text)
        return found[::-1]

    def plain_words(self, word: str) -> list[str]:
        """What a word, or a run of single letters, may hide.

        A known plain word hides nothing, unless what it would hide is a more frequent one.
        """
        bare = word.strip(_AROUND)
        if bare in self.words:
            restored = self.restore(word)
            return [restored] if self.words.get(restored, 0) > self.words[bare] else []
        parts = _PUSHED.split(bare)
        if len(parts) >= 4 and all(len(part) == 1 for part in parts):
            return self.restore_words("".join(parts))
        as_written = self.restore(word, doubled=True) if any(c in SIGNS for c in bare) else "".join(parts)
        return list({self.restore(word), as_written} - {bare})


_AROUND = SEPARATORS + "?!\"' "
_PUSHED = re.compile(f"[{re.escape(SEPARATORS)}\\s]+")


def _letters(text: str) -> list[tuple[str, bool]]:
    """The letters of a word, and whether each may be left out: of repeated ones, two stay, the second optional."""
    return [(run[1], again) for run in re.finditer(r"(?s)(.)\1*", text) for again in (False, True)[: len(run[0])]]


def character_model(texts: DataFrame) -> CharacterModel:
    """Counts of the plain words of ``text`` and of three letters in a row in them."""
    words = texts.select(F.explode(F.split(F.lower("text"), "[\\s.,;:?!]+")).alias("word")).groupBy("word").count()
    words = keep(words.where(F.col("word").rlike("^\\p{L}+$")), "plain_words")
    padded = F.concat(F.lit("^^"), "word", F.lit("$"))
    known = words.withColumn("padded", padded)
    grams = F.transform(F.sequence(F.lit(1), F.length("padded") - 2), lambda i: F.substring(F.col("padded"), i, F.lit(3)))
    rows = known.select(F.explode(grams).alias("gram"), "count").groupBy("gram").agg(F.sum("count"))
    total = words.agg(F.sum("count")).first()[0] or 0
    frequent = words.where((F.col("count") > 1) & (F.col("count") >= KNOWN_SHARE * total))
    return CharacterModel(dict(map(tuple, rows.collect())), dict(map(tuple, frequent.collect())))


def disguised_words(data: np.ndarray, words: w.Words) -> list[tuple[int, str]]:
    """``(text, word)`` for words of a lower-cased block that may be disguised, each once a text.

    These are words of letters with a sign, a doubled letter or a separator inside, and runs of single letters.
    """
    letter = np.append(_LETTER[data], [False] * 3)
    signs = np.append(_SIGN[data], False)
    same = np.append(data[1:] == data[:-1], [False, False])
    apart = np.append(_PUSHED_IN[data], [False] * 3)
    n = len(data)
    odd = signs[:n] | (letter[:n] & same[:n]) | (letter[:n] & apart[1 : n + 1] & letter[2 : n + 2])
    total, letters = np.append(0, np.cumsum(odd)), np.append(0, np.cumsum(letter[:n]))
    text = words.text_index()
    inside = lambda sums: sums[words.ends] > sums[words.starts]
    likely = np.flatnonzero(inside(total) & inside(letters))
    likely = likely[np.unique(w.mix(words.hashes[likely]) + text[likely].astype(np.uint64), return_index=True)[1]]
    found = [(int(text[i]), data[words.starts[i] : words.ends[i]].tobytes().decode()) for i in likely]
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    one = characters[words.ends] - characters[words.starts] == 1
    single = np.concatenate([[False], one & (letter | np.append(signs, [False] * 2))[words.starts], [False]])
    for a, b in zip(np.flatnonzero(single[1:] & ~single[:-1]), np.flatnonzero(~single[1:] & single[:-1])):
        for i, j in _within(text, int(a), int(b)):
            if 4 <= j - i:
                found.append((int(text[i]), " ".join(data[words.starts[i] : words.ends[j - 1]].tobytes().decode().split())))
    return found


def _within(text: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Parts of a range of words that lie in one text each."""
    cuts = [start, *(np.flatnonzero(np.diff(text[start:end])) + start + 1), end]
    yield from zip(cuts[:-1], cuts[1:])


def _word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of words and of their first four and five bytes."""
    parts = [w.hash_spans(data, starts, ends)]
    for n in (4, 5):
        parts.append(w.mix(w.hash_spans(data, starts, np.minimum(ends, starts + n)) + np.uint64(n)))
    return parts


def features(texts: pa.Array, characters: CharacterModel) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For blocks of texts: features of the restored texts, the text of each, and the number of texts."""
    restore = lru_cache(100_000)(characters.plain_words)
    for _, data, offsets in w.blocks(texts):
        data = w.LOWER[data]
        found = disguised_words(data, w.split(data, offsets))
        words = w.split(data, offsets, w.NOT_ALPHANUMERIC)
        parts, owner = _word_features(data, words.starts, words.ends), words.text_index()
        found = [(text, plain) for text, word in found for plain in restore(word)]
        plain = [word.encode() for _, word in found]
        ends = np.cumsum([len(x) for x in plain], dtype=np.int64)
        again = _word_features(np.frombuffer(b"".join(plain), np.uint8), np.append(0, ends)[:-1], ends) if plain else []
        owners = [owner] * len(parts) + [np.array([text for text, _ in found])] * len(again)
        yield np.concatenate(parts + again), np.concatenate(owners), len(offsets) - 1


@dataclass
class ToxicityModel:
    """A logistic model over the features (sorted hashes) that a text holds."""

    characters: CharacterModel
    known: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        shift = np.uint64(42)
        likely = np.zeros(1 << 22, bool)
        likely[self.known >> shift] = True
        out = [np.zeros(0)]
        for found, owner, n in features(texts, self.characters):
            hits = np.flatnonzero(likely[found >> shift])
            place = np.searchsorted(self.known, found[hits])
            exact = self.known[np.minimum(place, len(self.known) - 1)] == found[hits] if len(self.known) else np.zeros(0, bool)
            keys = np.unique(owner[hits][exact] * len(self.known) + place[exact])
            total = np.bincount(keys // max(1, len(self.known)), self.weights[keys % max(1, len(self.known))], n)
            out.append(1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30))))
        return np.concatenate(out)


def _feature_sets(characters: CharacterModel):
    def sets(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(pa.int64()))]
        for found, owner, n in features(texts, characters):
            order = np.lexsort((found, owner))
            found, owner = found[order], owner[order]
            new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[: len(found)]
            ends = np.searchsorted(owner[new], np.arange(n + 1)).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(found[new].view(np.int64))))
        return pa.concat_arrays(out)

    sets.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return sets


def _places(marks: np.ndarray):
    """Where those of a text's features that are among the sorted ``marks`` stand in them."""

    def places(found: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(np.isin(marks, x.values.to_numpy().view(np.uint64))).astype(np.int32) for x in found], pa.list_(pa.int32()))

    places.__annotations__ = {"found": pa.Array, "return": pa.Array}
    return F.arrow_udf(places, "array<int>")


def train(sample: DataFrame, characters: CharacterModel, steps: int = 1000, rate: float = 0.5, penalty: float = 1e-3) -> ToxicityModel:
    """Fit the model to ``text, label``, a sample that fits one machine.

    Features that at least two texts hold, most of them toxic, take part.  The logistic model
    then tells those that mark toxicity from those that merely stand beside them.  Only
    these features come to the driver.
    """
    sets = F.arrow_udf(_feature_sets(characters), "array<bigint>")(F.coalesce("text", F.lit("")))
    kept = keep(sample.select("label", sets.alias("found")), "toxicity_features")
    counts = kept.select("label", F.explode("found").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    # Hashes are unsigned, so negative numbers come last.
    often = counts.where("n >= 2 and toxic > 0.5 * n").orderBy(F.desc("toxic"), F.col("feature") < 0, "feature").limit(FEATURES)
    marks = np.sort(often.select("feature").toArrow()["feature"].to_numpy().astype(np.int64).view(np.uint64))
    rows = kept.select("label", _places(marks)("found").alias("places")).toArrow()
    labels, held = rows["label"].to_numpy().astype(float), [x.values.to_numpy() for x in rows["places"]]
    column, text = np.concatenate([np.zeros(0, np.int32), *held]), np.repeat(np.arange(len(held)), [len(x) for x in held])
    rate_of_toxic = (labels.sum() + 0.5) / (len(labels) + 1)
    weights, bias = np.zeros(len(marks)), log(rate_of_toxic / (1 - rate_of_toxic))
    past = np.full(len(marks) + 1, 1e-6)
    for _ in range(steps if len(marks) else 0):
        score = 1 / (1 + np.exp(-bias - np.bincount(text, weights[column], len(labels))))
        error = (score - labels) / len(labels)
        gradient = np.append(np.bincount(column, error[text], len(marks)) + penalty * weights / len(labels), error.sum())
        past += gradient**2
        change = rate * gradient / np.sqrt(past)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(characters, marks, weights, bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double").asNondeterministic()(F.coalesce(text, F.lit("")))


def fit_toxicity(documents: DataFrame, labels: DataFrame, held_out: Column, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model of ``labels.toxic`` from documents that are not ``held_out``.

    The character model counts all of them, the logistic model at most ``most`` labelled ones.
    """
    return train(labelled_sample(documents, labels, "toxic", held_out, most), character_model(documents.where(~held_out)))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents, all columns, that score below ``threshold``."""
    rows = documents.select(F.struct("*").alias("document"), toxicity_score(F.col("text"), model).alias("score"))
    return rows.where(F.col("score") < threshold).select("document.*")
