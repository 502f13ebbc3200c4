"""A text quality classifier on subword embeddings.

Words and character n-grams are hashed to rows of an embedding matrix.  A document is the mean
of its rows, taken for each kind of feature and summed, and a softmax layer turns it into
class probabilities.  Both are trained
together by stochastic gradient descent.  As the output is linear in the means, a trained
model boils down to one number per hashed feature, which makes scoring a look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm import words as w
from logweave.llm.labels import labelled_sample

BUCKETS = 1 << 15
GRAMS = (2, 3, 4)
#: Labelled documents used for training, at most.
TRAINING_DOCUMENTS = 3000


def features(texts: pa.Array) -> Iterator[tuple[list[np.ndarray], list[np.ndarray], int]]:
    """For blocks of texts: hashed features by kind, the text of each, and the number of texts.

    Features are the words, pairs of neighbouring words, and all runs of a few bytes.  A pair
    is hashed without regard to order, so that all repetitions of a word share one feature.
    """
    for _, data, offsets in w.blocks(texts):
        words = w.split(data, offsets)
        found, owner = [(words.hashes >> np.uint64(49)).astype(np.int32)], [np.searchsorted(offsets, words.starts, "right") - 1]
        pairs = np.flatnonzero(words.ngrams(2)[1])
        found.append(((words.hashes[pairs] ^ words.hashes[np.minimum(pairs + 1, len(words.hashes) - 1)]) >> np.uint64(49)).astype(np.int32))
        owner.append(owner[0][pairs])
        place = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for n in GRAMS:
            size = max(0, len(data) - n + 1)
            mixed = np.full(size, n, np.uint32)
            for i in range(n):
                mixed = (mixed ^ data[i : i + size]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
            whole = place[:size] == place[n - 1 :]
            found.append((mixed >> np.uint32(17)).astype(np.int32)[whole])
            owner.append(place[:size][whole])
        yield found, owner, len(offsets) - 1


@dataclass
class QualityModel:
    """Per hashed feature what it adds to the log-odds of label 1, and the log-odds without any."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for found, owner, n in features(texts):
            total = sum(np.bincount(o, self.weights[f], n) / np.maximum(np.bincount(o, minlength=n), 1) for f, o in zip(found, owner))
            out.append(1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30))))
        return np.concatenate(out)


def _histograms(texts: pa.Array) -> pa.Array:
    """Each text's features, then the share of each, as bytes."""
    out = []
    for found, owner, n in features(texts):
        keys = np.concatenate(owner) * BUCKETS + np.concatenate(found)
        share = np.concatenate([1 / np.bincount(o, minlength=n)[o] if len(o) else np.zeros(0) for o in owner])
        keys, index = np.unique(keys, return_inverse=True)
        share = np.bincount(index, share, len(keys)).astype("<f4") if len(keys) else np.zeros(0, "<f4")
        feature, at = (keys % BUCKETS).astype("<i4"), np.searchsorted(keys // BUCKETS, np.arange(n + 1))
        out += [feature[i:j].tobytes() + share[i:j].tobytes() for i, j in zip(at[:-1], at[1:])]
    return pa.array(out, pa.binary())


_histograms.__annotations__ = {"texts": pa.Array, "return": pa.Array}


def train(sample: DataFrame, size: int = 8, epochs: int = 8, rate: float = 0.5, batch: int = 16, seed: int = 0) -> QualityModel:
    """Fit the embeddings and the softmax layer to ``text, label``, a sample that fits one machine."""
    rows = sample.select("label", F.arrow_udf(_histograms, "binary")(F.coalesce("text", F.lit(""))).alias("found")).toArrow()
    labels = rows["label"].to_numpy()
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0 if not len(labels) else 4.0 * labels[0] - 2.0)
    found = [(np.frombuffer(x, "<i4", len(x) // 8), np.frombuffer(x, "<f4", len(x) // 8, len(x) // 2)) for x in rows["found"].to_pylist()]
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    output, bias = random.normal(0, 0.1, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps, total = 0, epochs * (len(found) // batch + 1)
    past = np.full(BUCKETS, 1e-8, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(found))
        for start in range(0, len(found), batch):
            part, step = order[start : start + batch], rate * (1 - steps / total)
            mean = np.stack([found[i][1] @ embedding[found[i][0]] for i in part])
            logits = mean @ output + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(part)), labels[part]] -= 1
            back = error @ output.T
            output -= step * mean.T @ error
            bias -= step * error.mean(0)
            for i, gradient in zip(part, back):
                ids, share = found[i]
                past[ids] += share**2 * (gradient @ gradient)
                embedding[ids] -= 0.2 * step * (share / np.sqrt(past[ids]))[:, None] * gradient
            steps += 1
    change = output[:, 1] - output[:, 0]
    return QualityModel((embedding @ change).astype(np.float32), float(bias[1] - bias[0]))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability of label 1 for a text; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double").asNondeterministic()(F.coalesce(text, F.lit("")))


def fit_quality(documents: DataFrame, labels: DataFrame, held_out: Column, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """A model of ``labels.quality`` from at most ``most`` documents that are not ``held_out``."""
    return train(labelled_sample(documents, labels, "quality", held_out, most))
