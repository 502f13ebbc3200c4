"""Packing tokenised documents into sequences of a fixed length.

Documents are cut into pieces of at most one sequence.  Full pieces are sequences of their own;
the others are packed by a grouping genetic algorithm, whose individuals are packings and whose
genes are whole sequences.  Crossover injects well-filled sequences of one packing into
another, takes out the sequences that hold the same pieces, and puts the displaced pieces
where they fit best.

The pieces are dealt into blocks.  Several islands evolve packings of the same block, each in
its own task, and send their best packing to the next island.  A block is done once its packing
needs no more sequences than its tokens do.  The emptiest sequences of each block are opened again and
packed with those of other blocks, until one block is left.
"""

from __future__ import annotations

import functools
import math
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm import words as w
from logweave.llm.tables import keep

#: Pieces in a block, on average.
BLOCK = 4000
#: Islands for each block, packings on each, and how often the islands exchange their best after so many crossings.
ISLANDS, PACKINGS, EPOCHS, GENERATIONS = 3, 8, 3, 64
#: Tasks that pack blocks, at most.
MOST_TASKS = 4000
#: After about this many distinct words, a Python worker forgets their tokens and starts anew.
REMEMBERED = 1 << 20
#: Texts are encoded in blocks of about this many bytes; new words are sorted in once a block.
BLOCK_BYTES = 2 << 20


#: Letters, then ASCII punctuation.
_LETTERS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)")
#: How byte-level tokenizers write bytes: visible Latin-1 characters as they are, the others from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_BYTE_LEVEL = {b: 256 + i for i, b in enumerate(_HIDDEN)}
_STOPS = ",.;:!?"
_STOP = np.isin(np.arange(256), list(_STOPS.encode()))
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


class WordTokens:
    """The token ids of words, which are encoded once and then remembered by a 64-bit hash.

    Most words are letters with some punctuation behind.  Where the tokenizer lower-cases
    letters and encodes them apart from punctuation, as two probes tell, both parts go straight to its model,
    which is several times faster.  All other words take the tokenizer's full way.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.direct = all(self._direct(probe) == self._full(probe) for probe in ("Probe,", "\u00c9t\u00c9..."))
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _full(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _part(self, part: str) -> list[int]:
        """The ids of a run of lower-case letters or of punctuation."""
        written = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_LEVEL)
        return [token.id for token in self.model.tokenize(written)]

    def _direct(self, word: str) -> list[int] | None:
        """The ids of letters and the punctuation behind them; ``None`` for any other word."""
        parts = _LETTERS.fullmatch(word)
        if parts is None:
            return None
        letters = parts[1].lower() if word.isascii() else unicodedata.normalize("NFC", parts[1]).lower()
        if not letters.isalpha() or "\u03a3" in word:  # a capital sigma is lower-cased by its place
            return None
        return self._part(letters) + (self._part(parts[2]) if parts[2] else [])

    def _encode_word(self, word: str) -> list[int]:
        if word.isascii() and (word.isalpha() or word in _STOPS) and self.direct:
            return self._part(word.lower())
        found = self._direct(word) if self.direct else None
        return self._full(word) if found is None else found

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of words; a stop behind a letter is a word of its own if the tokenizer parts them."""
        starts, ends = w.spans(data, offsets)
        if not self.direct:
            return starts, ends, w.hash_spans(data, starts, ends)
        apart = np.flatnonzero(_STOP[data[ends - 1]] & _ASCII_LETTER[data[ends - 2]] & (ends - starts > 1))
        stops = ends[apart] - 1
        starts, ends = np.insert(starts, apart + 1, stops), np.insert(ends, apart, stops)
        others = np.append(0, np.cumsum(~_ASCII_LETTER[data]))
        keys = w.hash_spans(w.LOWER[data], starts, ends)
        odd = np.flatnonzero(others[ends] > others[starts])  # only words of plain letters are the same in any case
        keys[odd] = w.hash_spans(data, starts[odd], ends[odd])
        return starts, ends, keys

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Remember the ids of ``words``, none of which is known."""
        found = [self._encode_word(word) for word in words]
        size = np.array([len(ids) for ids in found], np.int64)
        first = len(self.ids) + np.cumsum(size) - size
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), "<u4", size.sum()))
        keys = np.append(self.keys, keys)
        order = np.argsort(keys, kind="stable")
        self.keys, self.first, self.size = keys[order], np.append(self.first, first)[order], np.append(self.size, size)[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts between consecutive ``offsets``, and where those of each text begin and end."""
        starts, ends, keys = self._words(data, offsets)
        order = np.argsort(keys)
        ranked = keys[order]
        new = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
        distinct, one, index = ranked[new], order[new], np.empty(len(keys), np.int64)
        index[order] = np.cumsum(new) - 1
        if len(self.keys) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.keys, distinct)
        unknown = np.append(self.keys, np.uint64(0))[place] != distinct
        unknown |= place == len(self.keys)
        if unknown.any():
            text = data.tobytes()
            self._learn(distinct[unknown], [text[starts[i] : ends[i]].decode() for i in one[unknown]])
            place = np.searchsorted(self.keys, distinct)
        first, size = self.first[place][index], self.size[place][index]
        bounds = np.append(0, np.cumsum(size))
        return self.ids[np.repeat(first - bounds[:-1], size) + np.arange(bounds[-1])], bounds[np.searchsorted(starts, offsets)]


@functools.cache
def word_tokens(tokenizer_file: str) -> WordTokens:
    """The words that this Python worker remembers, shared by its tasks."""
    return WordTokens(tokenizer_file)


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """The documents as token ids, cut into pieces of ``capacity``: ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  Each document ends with the id
    ``end``; a null text is empty.  The tokenizer must drop white space and never join words
    across it, so that words can be encoded one by one.  Its file must be readable on every executor.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file)
        for batch in batches:
            for row, data, offsets in w.blocks(batch["text"], BLOCK_BYTES):
                ids, bounds = tokens.encode(data, offsets)
                ids = np.insert(ids, bounds[1:], end)
                total = np.diff(bounds) + 1
                count = -(-total // capacity)
                text = np.repeat(np.arange(len(total)), count)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
                length = np.minimum(total[text] - piece * capacity, capacity)
                at = np.append(0, np.cumsum(length))
                for i in range(0, len(text), 1000):
                    part = slice(i, i + 1000)
                    ends = at[i : i + 1001]
                    buffers = [None, pa.py_buffer((4 * (ends - ends[0])).astype(np.int32)), pa.py_buffer(ids[ends[0] : ends[-1]])]
                    yield pa.record_batch({
                        "doc_id": batch["doc_id"].take(pa.array(row + text[part])), "piece": pa.array(piece[part].astype(np.int32)),
                        "start": pa.array(piece[part] * capacity), "length": pa.array(length[part]),
                        "ids": pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers),
                    })

    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


class Space:
    """Free room of open sequences, by size."""

    def __init__(self, capacity: int):
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.sizes = 0  # bit i is set while a sequence has i tokens of room

    def add(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self.sizes |= 1 << room

    def take(self, length: int) -> tuple[int, int] | None:
        """The sequence with the least room for ``length`` tokens, and its room."""
        fitting = self.sizes >> length
        if not fitting:
            return None
        room = length + (fitting & -fitting).bit_length() - 1
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.sizes ^= 1 << room
        return sequence, room


def best_fit(lengths: np.ndarray, capacity: int, packing: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Put ``pieces``, those of ``packing`` without a sequence (-1), where they leave the least room.

    Returns the packing with its sequences numbered from 0.
    """
    placed = packing >= 0
    numbers, packed = np.unique(packing[placed], return_inverse=True)
    out = np.full(len(packing), -1, np.int32)
    out[placed] = packed
    space = Space(capacity)
    for sequence, used in enumerate(np.bincount(packed, lengths[placed], len(numbers)).astype(int).tolist()):
        space.add(sequence, capacity - used)
    count, chosen = len(numbers), []
    for length in lengths[pieces].tolist():
        found = space.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        chosen.append(found[0])
        space.add(found[0], found[1] - length)
    out[pieces] = chosen
    return out


def by_length(lengths: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The longest pieces first."""
    return pieces[np.argsort(-lengths[pieces], kind="stable")]


def fitness(lengths: np.ndarray, packing: np.ndarray) -> tuple[int, float]:
    """Fewer sequences are better, then fuller ones; the lower, the better."""
    used = np.bincount(packing, lengths)
    return len(used), -float(used @ used)


def cross(lengths: np.ndarray, capacity: int, one: np.ndarray, other: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``one`` with some of the fullest sequences of ``other``; displaced pieces go where they fit best."""
    used = np.bincount(other, lengths)
    fullest = np.argsort(-used, kind="stable")[: max(1, len(used) // 2)]
    injected = np.zeros(len(used), bool)
    injected[fullest[rng.random(len(fullest)) < rng.uniform(0.1, 0.6)]] = True
    moved = injected[other]
    child = one.copy()
    broken = np.zeros(one.max() + 1, bool)
    broken[one[moved]] = True
    room = capacity - np.bincount(one, lengths)
    broken[np.argsort(-room, kind="stable")[: 1 + int(rng.integers(4))]] = True  # the emptiest ones are opened too
    child[broken[one]] = -1
    child[moved] = other[moved] + len(broken)
    displaced = np.flatnonzero(child < 0)
    return best_fit(lengths, capacity, child, displaced[np.argsort(-lengths[displaced] * rng.uniform(rng.choice([0.5, 0.8, 1]), 1, len(displaced)))])


def evolve(lengths: np.ndarray, capacity: int, packings: list[np.ndarray], generations: int, seed: list[int]) -> list[np.ndarray]:
    """Fill the population up with new packings, let it evolve, and return it, the best packing first."""
    rng, least = np.random.default_rng(seed), math.ceil(lengths.sum() / capacity)
    for _ in range(len(packings), PACKINGS):
        order = np.argsort(-lengths * rng.uniform(0.8, 1, len(lengths)), kind="stable")
        packings.append(best_fit(lengths, capacity, np.full(len(lengths), -1), order))
    ranked = sorted(((fitness(lengths, p), k, p) for k, p in enumerate(packings)), key=lambda x: x[:2])[:PACKINGS]
    for step in range(len(packings), len(packings) + generations):
        if ranked[0][0][0] <= least:
            break
        one, other = rng.choice(len(ranked), 2, replace=False)
        child = cross(lengths, capacity, ranked[one][2], ranked[other][2], rng)
        value = fitness(lengths, child)
        if all(value != known for known, _, _ in ranked):  # packings of equal fitness are mostly the same
            ranked = sorted([*ranked, (value, step, child)], key=lambda x: x[:2])[:PACKINGS]
    return [p for _, _, p in ranked]


STATE = "block long, island int, lengths array<int>, packing array<int>, sequences int, least int"


def _packed(frame: pd.DataFrame, lengths: np.ndarray, capacity: int, packings: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """Rows of the table of packings, for pairs of an island and a packing."""
    return pd.DataFrame({
        "block": frame.block[0], "island": [k for k, _ in packings], "lengths": [lengths.astype(np.int32)] * len(packings),
        "packing": [p for _, p in packings], "sequences": [int(p.max()) + 1 for _, p in packings],
        "least": math.ceil(lengths.sum() / capacity),
    })


def pack_blocks(blocks: DataFrame, capacity: int, tasks: int, seed: int = 0) -> DataFrame:
    """The best packing found for the ``lengths`` of each ``block``: ``block, packing``.

    ``packing`` gives the sequence of each piece, from 0.  The blocks are small but take time, so
    they are dealt over ``tasks`` tasks whatever their size.
    """

    def start(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = np.asarray(frame.lengths[0], np.int64)
        order = by_length(lengths, np.arange(len(lengths)))
        return _packed(frame, lengths, capacity, [(0, best_fit(lengths, capacity, np.full(len(lengths), -1), order))])

    def epoch(number: int):
        def island(frame: pd.DataFrame) -> pd.DataFrame:
            own, lengths = int(frame.island[0]), np.asarray(frame.lengths[0], np.int64)
            packings = sorted((np.asarray(p, np.int32) for p in frame.packing), key=bytes)
            found = evolve(lengths, capacity, packings, GENERATIONS, [seed, int(frame.block[0]), own, number])
            return _packed(frame, lengths, capacity, [(own, p) for p in found] + [((own + 1) % ISLANDS, found[0])])

        return island

    population = keep(blocks.select("block", "lengths").repartition(tasks, "block").groupBy("block").applyInPandas(start, STATE), "packings")
    found = population
    for number in range(EPOCHS):
        unfinished = population.groupBy("block").agg(F.min(F.col("sequences") - F.col("least")).alias("excess")).where("excess > 0")
        population = population.join(unfinished, "block", "left_semi")
        if number == 0:
            population = population.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        if population.isEmpty():
            break
        evolved = population.repartition(tasks, "block", "island").groupBy("block", "island").applyInPandas(epoch(number), STATE)
        population = keep(evolved, "packings")
        found = found.unionByName(population)
    return found.groupBy("block").agg(F.min_by("packing", F.struct("sequences", "packing")).alias("packing"))


def pack(pieces: DataFrame, capacity: int = 2048, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Rows of one sequence lie side by side from offset 0 and have at most ``capacity`` tokens.
    Columns of the same names are replaced.
    """
    rows = keep(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    left, places = rows.where(F.col("length") < capacity).select("_row", "length"), None
    count, turn = left.count(), 0
    while count:
        n_blocks = math.ceil(count / block)
        number = F.pmod(F.xxhash64("_row", F.lit(seed + turn)), F.lit(n_blocks))
        members = F.sort_array(F.collect_list(F.struct("length", "_row")))
        blocks = keep(left.groupBy(number.alias("block")).agg(members.alias("members")), "blocks")
        packings = pack_blocks(blocks.select("block", F.col("members.length").cast("array<int>").alias("lengths")), capacity, min(n_blocks, MOST_TASKS), seed)
        found = keep(_placed(blocks.join(packings, "block"), n_blocks > 1), "places")
        settled = found.where("sequence_id is not null").drop("length")
        places = settled if places is None else places.unionByName(settled)
        left = found.where("sequence_id is null").select("_row", "length")
        count, turn = left.count(), turn + 1
    alone = rows.where(F.col("length") >= capacity).withColumns({"sequence_id": F.col("_row"), "offset": F.lit(0).cast("long")})
    return (alone if places is None else alone.unionByName(rows.join(places, "_row"))).drop("_row")


def _placed(packed: DataFrame, reopen: bool) -> DataFrame:
    """``_row, length, sequence_id, offset`` of each member of the packed blocks.

    A sequence is named by its first row.  With ``reopen``, the pieces of each block's emptiest
    sequence get no place yet.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, packing in zip(batch["members"], batch["packing"]):
                lengths, rows = (members.values.field(name).to_numpy() for name in ("length", "_row"))
                sequences = packing.values.to_numpy()
                emptiest = int(np.argmin(np.bincount(sequences, lengths))) if reopen else -1
                order = np.argsort(sequences, kind="stable")
                lengths, rows, sequences = lengths[order], rows[order], sequences[order]
                before, first = np.cumsum(lengths) - lengths, np.searchsorted(sequences, sequences)
                opened = sequences == emptiest
                yield pa.record_batch({
                    "_row": pa.array(rows), "length": pa.array(lengths),
                    "sequence_id": pa.array(rows[first], mask=opened), "offset": pa.array(before - before[first], mask=opened),
                })

    return packed.select("members", "packing").mapInArrow(place, "_row long, length long, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences as token ids: ``sequence_id, length, ids``."""
    members = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), members.alias("members"))
    joined = F.aggregate("members", F.lit(b""), lambda ids, member: F.concat(ids, member["ids"]))
    return grouped.select("sequence_id", "length", joined.alias("ids"))
