"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A word is a run of bytes outside a separator class.  Bytes of UTF-8 sequences
are never separators, so byte runs are the same words as character runs.  Hashes
are 64 bits wide and depend on a word's bytes alone, so they agree between tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: ASCII characters other than digits and lower-case letters.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not (0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A) for b in range(256)])
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

#: Texts are taken in blocks of about this many bytes.  A task's arrays can take a hundred times as much.
BLOCK_BYTES = 1 << 19
_LONG_WORD = 256
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x + _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a block of texts: byte spans, hashes, and each text's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # text i has words bounds[i] to bounds[i + 1]

    def text_index(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``n`` consecutive words starting at each word, and whether they lie in one text."""
        return ngram_hashes(self.hashes, self.bounds, n)


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for consecutive texts of about ``size`` or BLOCK_BYTES; null counts as empty."""
    row = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        if not len(chunk):
            continue
        _, at, data = chunk.buffers()
        at = np.frombuffer(at, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(chunk):
            last = max(first + 1, int(np.searchsorted(at, at[first] + (size or BLOCK_BYTES), "right")) - 1)
            last = min(last, len(chunk))
            yield row + first, data[at[first] : at[last]], at[first : last + 1] - at[first]
            first = last
        row += len(chunk)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, eight bytes at a time."""
    lengths = ends - starts
    out = mix(lengths.astype(np.uint64))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded.data, strides=(1,))
    active, at = np.arange(len(starts)), starts
    left = np.minimum(lengths, _LONG_WORD)
    while len(active):
        keep = np.minimum(left, 8).astype(np.uint64)
        lane = lanes[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * keep))
        out[active] = mix(out[active] ^ lane)
        more = np.flatnonzero(left > 8)
        active, at, left = active[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > _LONG_WORD):
        rest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] ^= np.frombuffer(rest, "<u8")[0]
    return out


def spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts between consecutive ``offsets`` begin and end."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    first, last = inside.copy(), np.zeros(len(data) + 1, bool)
    first[1:] &= ~inside[:-1]
    first[offsets] = inside[offsets]
    last[1:] = inside[:-1] & (~inside[1:] | first[1:])
    return np.flatnonzero(first), np.flatnonzero(last)


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE) -> Words:
    """The words of the texts that lie in ``data`` between consecutive ``offsets``."""
    starts, ends = spans(data, offsets, separators)
    return Words(data, starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` values from each position on, and whether all of them lie in one text."""
    total = np.zeros(len(hashes), np.uint64)
    for i in range(min(n, len(hashes))):
        total[: len(hashes) - i] += hashes[i:] * np.uint64(pow(int(_MIX[1]), i + 1, 1 << 64))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return mix(total), np.arange(len(hashes)) + n <= ends
