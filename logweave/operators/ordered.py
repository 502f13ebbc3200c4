"""Ordered computations per key that stay parallel when one key is hot.

Running counts, running maxima and "previous row" lookups need the rows of a
key in order.  A plain ``Window.partitionBy(key)`` sends every row of a key to
one task, which fails when one key holds a third of a large log.  Here keys
with more than ``rows_per_chunk`` rows are split into chunks that are
contiguous in the order (ranges of a numeric order value such as the event
time in microseconds or the offset).  Each chunk is ordered in its own task;
a small per-chunk summary (row count, maximum, last row) carries the state of
earlier chunks forward.  Keys below the threshold keep a single chunk and need
no carry at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.sizing import DEFAULT_BROADCAST_ROWS, checked_join, freeze

DEFAULT_ROWS_PER_CHUNK = 2_000_000
CHUNK = "_chunk"
_ORDER_VALUE = "_order_value"


def _partition_cols(keys: list[str]) -> list[str]:
    return [*keys, CHUNK]


def _layout(chunked: DataFrame, keys: list[str], hot: DataFrame | None) -> tuple[DataFrame, list[str]]:
    """Rows and window partition columns.

    Without hot keys every chunk is 0 and the window partitions by the keys alone
    (one exchange).  With hot keys the rows are hash-partitioned once by
    (keys, chunk); the window and the per-chunk summary both read that exchange.
    """
    if hot is None:
        return chunked, keys
    return chunked.repartition(*_partition_cols(keys)), _partition_cols(keys)


def _sample_of(df: DataFrame, fraction: float | None) -> tuple[DataFrame, float] | None:
    """A random sample of the rows for planning the chunks (``None`` keeps the exact pass)."""
    if fraction is None or fraction >= 1.0:
        return None
    return df.sample(fraction=fraction, seed=29), fraction


def _keyed(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """A global order (no keys) is treated as one key holding every row."""
    if keys:
        return df, keys
    return df.withColumn("_all", F.lit(0)), ["_all"]


def with_chunks(df: DataFrame, keys: list[str], order_value: Column,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                sample: tuple[DataFrame, float] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Add ``_chunk``: 0 for ordinary keys, an order-contiguous range number for hot keys.

    ``order_value`` is a numeric column that never decreases along the order.
    ``sample`` optionally gives a random sample of the same rows and its
    fraction; key sizes and ranges are then estimated from it, which only
    decides how the work is split (every row is still placed, and values
    outside an estimated range are clamped into the first or last chunk).
    Returns the chunked rows and the hot-key table (``None`` when no key is hot).
    """
    staged = df.withColumn(_ORDER_VALUE, order_value.cast("long"))
    source, fraction = (staged, 1.0) if sample is None else (
        sample[0].withColumn(_ORDER_VALUE, order_value.cast("long")), sample[1])
    stats = source.groupBy(*keys).agg(
        (F.count(F.lit(1)) / F.lit(fraction)).alias("_n"),
        F.min(_ORDER_VALUE).alias("_lo"),
        F.max(_ORDER_VALUE).alias("_hi"),
    ).where(F.col("_n") > rows_per_chunk)
    # At most (rows / rows_per_chunk) keys can be hot, so this table is small by construction.
    # Counting first keeps the common case (no hot key) to one aggregation job.
    candidates = stats.select(
        *keys, "_lo", "_hi",
        (F.ceil(F.col("_n") / F.lit(rows_per_chunk)) * 4).cast("long").alias("_splits"),
    )
    if candidates.count() == 0:
        return staged.withColumn(CHUNK, F.lit(0).cast("long")).drop(_ORDER_VALUE), None
    hot = freeze(candidates)
    n_hot = hot.count()
    side = F.broadcast(hot) if n_hot <= broadcast_rows else hot
    joined = staged.join(side, keys, "left")
    if sample is not None:
        cell_map = _cell_map(source, hot, keys)
        with_cell = joined.withColumn("_cell", _cell_of(F.col(_ORDER_VALUE), _cells_per_key()))
        mapped = checked_join(with_cell, cell_map, [*keys, "_cell"], "left", max_rows=broadcast_rows)
        chunk = F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(F.col("_mapped")).cast("long")
        return mapped.withColumn(CHUNK, chunk).drop("_lo", "_hi", "_splits", "_cell", "_mapped",
                                                   _ORDER_VALUE), hot
    span = (F.col("_hi") - F.col("_lo") + 1).cast("double")
    raw = F.floor((F.col(_ORDER_VALUE) - F.col("_lo")).cast("double") / span * F.col("_splits"))
    # Ordinary keys keep chunk 0.  A hot key's chunks start at 1; null order values sort
    # first in ascending order, so they join the first chunk.
    chunk = (F.when(F.col("_splits").isNull(), F.lit(0))
             .when(F.col(_ORDER_VALUE).isNull(), F.lit(1))
             .otherwise(F.least(F.greatest(raw, F.lit(0)), F.col("_splits") - 1) + 1)).cast("long")
    return joined.withColumn(CHUNK, chunk).drop("_lo", "_hi", "_splits", _ORDER_VALUE), hot


GRID_CELLS = 16_384    # most histogram cells per hot key when chunk bounds come from a sample
CELLS_PER_CHUNK = 64   # histogram cells per chunk, the resolution of chunk bounds


def _cells_per_key() -> Column:
    return F.least(F.col("_splits") * CELLS_PER_CHUNK, F.lit(GRID_CELLS))


def _cell_of(value: Column, cells: Column) -> Column:
    """The grid cell of an order value within its key's [lo, hi] (null values in cell 0)."""
    span = (F.col("_hi") - F.col("_lo") + 1).cast("double")
    raw = F.floor((value - F.col("_lo")).cast("double") / span * cells)
    return F.when(value.isNull(), F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), cells - 1)).cast("long")


def _cell_map(sample: DataFrame, hot: DataFrame, keys: list[str]) -> DataFrame:
    """Per hot key and grid cell, the chunk it belongs to, so chunks hold equal shares of the sample.

    Chunk numbers never decrease along the cells, so chunks stay contiguous in
    the order; a burst inside one cell still lands in one chunk.
    """
    counted = (sample.join(F.broadcast(hot), keys, "inner")
               .select(*keys, _cell_of(F.col(_ORDER_VALUE), _cells_per_key()).alias("_cell"))
               .groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_c")))
    grid = hot.select(*keys, "_splits", F.explode(F.sequence(F.lit(0), _cells_per_key() - 1)).alias("_cell"))
    grid = grid.withColumn("_cell", F.col("_cell").cast("long"))
    dense = grid.join(counted, [*keys, "_cell"], "left").fillna(0, subset=["_c"])
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    share = F.coalesce(F.sum("_c").over(before), F.lit(0)) / F.greatest(F.sum("_c").over(whole), F.lit(1))
    mapped = F.least(F.floor(share * F.col("_splits")), F.col("_splits") - 1) + 1
    return freeze(dense.select(*keys, "_cell", mapped.cast("long").alias("_mapped")))


def running_count(df: DataFrame, keys: list[str], order: list[Column], order_value: Column,
                  name: str = "count", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                  sample: tuple[DataFrame, float] | None = None) -> DataFrame:
    """Add ``name``: the 1-based number of each row within its key, in ``order``.

    Equal rows take consecutive numbers in either order.  With no keys the
    numbering runs over all rows.  ``sample`` (rows, fraction) lets hot keys be
    found from a sample; see :func:`with_chunks`.
    """
    keys_in = keys
    df, keys = _keyed(df, keys)
    if sample is not None and not keys_in:
        sample = (_keyed(sample[0], [])[0], sample[1])
    chunked, hot = with_chunks(df, keys, order_value, rows_per_chunk, sample=sample)
    window_cols = keys if hot is None else _partition_cols(keys)
    numbered = chunked.withColumn("_rn", F.row_number().over(Window.partitionBy(*window_cols).orderBy(*order)))
    if hot is None:
        return numbered.withColumn(name, F.col("_rn").cast("long")).drop("_rn", CHUNK, *_extra(keys, keys_in))
    # Sizes are a job of their own: rows are counted where they are read, and only the counts are shuffled.
    sizes = chunked.where(F.col(CHUNK) > 0).groupBy(*_partition_cols(keys)).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    base = freeze(sizes.select(*_partition_cols(keys),
                               F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base")))
    out = checked_join(numbered, base, _partition_cols(keys), "left")
    return out.withColumn(name, (F.col("_rn") + F.coalesce(F.col("_base"), F.lit(0))).cast("long")).drop(
        "_rn", "_base", CHUNK, *_extra(keys, keys_in))


def running_max_before(df: DataFrame, keys: list[str], order_value: Column, value: Column,
                       name: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                       sample_fraction: float | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the same key with a strictly smaller order value.

    Rows sharing an order value (copies at one offset) do not see each other.
    Null for the first order value of a key.
    """
    keys_in = keys
    df, keys = _keyed(df, keys)
    staged = df.withColumn("_ov", order_value.cast("long")).withColumn("_val", value)
    chunked, hot = with_chunks(staged, keys, F.col("_ov"), rows_per_chunk,
                               sample=_sample_of(staged, sample_fraction))
    parts, window_cols = _layout(chunked, keys, hot)
    w = Window.partitionBy(*window_cols).orderBy("_ov").rangeBetween(Window.unboundedPreceding, -1)
    inner = parts.withColumn("_inner", F.max("_val").over(w))
    if hot is None:
        return inner.withColumnRenamed("_inner", name).drop("_ov", "_val", CHUNK, *_extra(keys, keys_in))
    maxima = parts.where(F.col(CHUNK) > 0).groupBy(*_partition_cols(keys)).agg(F.max("_val").alias("_cmax"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    base = freeze(maxima.select(*_partition_cols(keys), F.max("_cmax").over(before).alias("_base")))
    out = checked_join(inner, base, _partition_cols(keys), "left")
    return out.withColumn(name, F.greatest("_inner", "_base")).drop(
        "_inner", "_base", "_ov", "_val", CHUNK, *_extra(keys, keys_in))


def previous_values(df: DataFrame, keys: list[str], order: list[str], order_value: Column,
                    columns: list[str], prefix: str = "prev_",
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                    sample_fraction: float | None = None) -> DataFrame:
    """Add ``prefix + c`` for each column: its value on the previous row of the key in ``order``.

    ``order`` holds column names, ascending with nulls first.  ``_has_prev``
    tells whether a previous row exists (values may be null).
    """
    keys_in = keys
    df, keys = _keyed(df, keys)
    chunked, hot = with_chunks(df, keys, order_value, rows_per_chunk, sample=_sample_of(df, sample_fraction))
    parts, window_cols = _layout(chunked, keys, hot)
    w = Window.partitionBy(*window_cols).orderBy(*[F.col(o).asc_nulls_first() for o in order])
    out = parts.withColumn("_pos", F.row_number().over(w))
    for c in columns:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    out = out.withColumn("_has_prev", F.col("_pos") > 1)
    if hot is None:
        return out.drop("_pos", CHUNK, *_extra(keys, keys_in))
    # Last row of every chunk of a hot key, ordered like the rows themselves.
    order_struct = F.struct(*[F.col(o) for o in order])
    last = parts.where(F.col(CHUNK) > 0).groupBy(*_partition_cols(keys)).agg(
        F.max_by(F.struct(*columns), order_struct).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(CHUNK)
    carry = freeze(last.select(*_partition_cols(keys), F.lag("_last").over(before).alias("_carry")))
    out = checked_join(out, carry, _partition_cols(keys), "left")
    first = (F.col("_pos") == 1) & F.col("_carry").isNotNull()
    for c in columns:
        out = out.withColumn(prefix + c, F.when(first, F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    out = out.withColumn("_has_prev", F.col("_has_prev") | first)
    return out.drop("_pos", "_carry", CHUNK, *_extra(keys, keys_in))


def _extra(keys: list[str], keys_in: list[str]) -> list[str]:
    return [k for k in keys if k not in keys_in]
