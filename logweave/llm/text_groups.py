"""Texts dealt into groups that exchange numpy arrays of word hashes.

Some questions need a fact about each of very many hashes, such as "in which documents
does this phrase occur?".  One row per hash would shuffle many times the size of the texts.
Instead each group of texts sends its distinct hashes, packed, to the slices of the hash
range; a slice answers each group that sent one.  A hash costs one entry per group, so
frequent phrases don't pile up, and all groups and slices have a bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a group, on average.
GROUP_BYTES = 8 << 20
MESSAGE = "slice int, part int, data binary"
_MESSAGE = pa.schema([("slice", pa.int32()), ("part", pa.int32()), ("data", pa.binary())])


def group_count(documents: DataFrame) -> int:
    """Groups for the texts of ``documents``, by their total size."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total // GROUP_BYTES + 1


def group_texts(documents: DataFrame, groups: int) -> DataFrame:
    """``part, doc_id, text``, evenly dealt."""
    return documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).cast("int").alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each 64-bit hash; it rises with the hash."""
    return ((keys >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)


def messages(part: int, values: np.ndarray, slices: np.ndarray) -> pa.Table:
    """``values``, in order of their ``slices``, as one message to each slice."""
    to, first = np.unique(slices, return_index=True)
    ends = np.append(first[1:], len(values))
    return pa.table([to.astype(np.int32), np.full(len(to), part, np.int32), [values[i:j].tobytes() for i, j in zip(first, ends)]], schema=_MESSAGE)


def received(table: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a table of messages, and the row each came from."""
    data = [np.frombuffer(x, dtype) for x in table["data"].to_pylist()]
    return np.concatenate([np.zeros(0, dtype), *data]), np.repeat(np.arange(len(data)), [len(x) for x in data])


def answers(table: pa.Table, values: np.ndarray, rows: np.ndarray) -> pa.Table:
    """Answers ``values`` to the senders of message ``rows`` (sorted)."""
    at = np.searchsorted(rows, np.arange(len(table) + 1))
    return pa.table([table["slice"], table["part"], pa.array([values[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())], schema=_MESSAGE)


def ask(messages: DataFrame, answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Bring the messages to each slice together and return its answers."""
    return messages.groupBy("slice").applyInArrow(answer, MESSAGE)


def tell(texts: DataFrame, replies: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Bring each group's texts together with the answers to it."""
    return texts.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(use, schema)
