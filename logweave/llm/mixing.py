"""Mixing sources to target weights over a tree such as domain, language, source.

A token budget is handed down the tree by weight.  A branch that can't fill its share takes
all it has, and its siblings share the rest by weight; only what all siblings together
cannot fill goes back to the level above.  Each leaf then takes its documents in a
seeded order up to its budget, in several epochs, each in its own order, where the budget
exceeds its tokens.

A leaf's choice comes down to one number, the largest order key that still fits, so the
texts are filtered where they lie, and no leaf is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.tables import keep

#: By level, the weight of each value, and under None that of all other values together.
Weights = dict[str, dict[str | None, float]]

_BIN_ROWS = 1000


def count_tokens(text: Column) -> Column:
    """Words between ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def share_out(children: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` over its rows by ``weight``, none above its ``capacity``.

    What a full row leaves over goes to the others by weight.  Adds ``share``.
    """
    ratio = F.col("capacity") / F.col("weight")
    order = Window.partitionBy(*parents).orderBy("ratio", "child")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = children.withColumn("ratio", ratio).withColumn("level", (F.col("budget") - before) / weights)
    level = F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(Window.partitionBy(*parents))
    share = F.when(F.col("ratio") <= F.col("level"), F.col("capacity")).otherwise(F.col("weight") * level)
    return levels.withColumn("share", share).drop("ratio", "level")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Weights, budget: float, epochs: int) -> DataFrame:
    """Each leaf's share of ``budget`` tokens in ``share``; at most ``epochs`` times its ``tokens``.

    In a level without ``weights`` all values weigh the same.  In others, the values that are not
    listed share the weight of None by their tokens, and are left out where it is missing.  A
    weight of 0 leaves a branch out.
    """

    def listed(level: str) -> Column:
        return F.col(level).isin([value for value in weights[level] if value is not None])

    def weight(level: str) -> Column:
        out = F.lit(float(weights[level].get(None, 0)) if weights.get(level) else 1.0)
        for value, w in weights.get(level, {}).items():
            if value is not None:
                out = F.when(F.col(level) == value, float(w)).otherwise(out)
        return out

    for level in levels:
        leaves = leaves.where(weight(level) > 0)
    shares = None
    for depth, level in enumerate(levels):
        path, parents = levels[: depth + 1], levels[:depth]
        sizes = leaves.groupBy(*path).agg((F.sum("tokens") * float(epochs)).alias("capacity"))
        sizes = sizes.withColumn("weight", weight(level)).withColumn("child", F.col(level)).where("capacity > 0")
        if weights.get(level):
            siblings = Window.partitionBy(*(parents or [F.lit(0)]), listed(level))
            part = F.col("capacity") / F.sum("capacity").over(siblings)
            sizes = sizes.withColumn("weight", F.when(listed(level), F.col("weight")).otherwise(F.col("weight") * part))
        if shares is None:
            sizes = sizes.withColumn("budget", F.lit(float(budget)))
        else:
            sizes = sizes.join(shares.withColumnRenamed("share", "budget"), parents)
        shares = share_out(sizes, parents or [F.lit(0)]).select(*path, "share")
    return shares


def mixing_plan(documents: DataFrame, levels: dict[str, Column], weights: Weights, share: float, epochs: int, seed: int) -> DataFrame:
    """One row per leaf: its levels, ``whole`` epochs, and ``cut``, the last order key of the next one."""
    names = list(levels)
    rows = keep(documents.select(*_path(levels), F.col("doc_id").cast("string").alias("doc_id"), count_tokens(F.col("text")).alias("n_tokens")), "token_counts")
    leaves = keep(rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("rows")), "leaf_tokens")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaves.join(leaf_budgets(leaves, names, weights, total * share, epochs), names)
    plan = plan.withColumn("whole", F.floor(F.col("share") / F.col("tokens") + 1e-9).cast("int"))
    plan = keep(plan.withColumn("rest", F.greatest(F.lit(0), F.floor(F.col("share") - F.col("whole") * F.col("tokens") + 1e-6))), "leaf_budgets")

    keyed = rows.join(plan, names).select(*names, "rows", "rest", "n_tokens", order_key(seed, F.col("whole"), F.col("doc_id")).alias("key"))
    part = F.floor((F.col("key") / 2.0**64 + 0.5) * F.ceil(F.col("rows") / _BIN_ROWS)).alias("part")
    parts = keyed.groupBy(*names, "rest", part).agg(F.sum("n_tokens").alias("n_tokens"))
    through = lambda order: F.sum("n_tokens").over(Window.partitionBy(*names).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    last = (
        parts.withColumn("through", through("part")).where("through > rest")
        .groupBy(*names).agg(F.min(F.struct("part", (F.col("through") - F.col("n_tokens")).alias("before"))).alias("last"))
    )
    inside = keyed.withColumn("part", part).join(last, names).where("part = last.part")
    keys = inside.groupBy(*names, "rest", "last", "key").agg(F.sum("n_tokens").alias("n_tokens")).withColumn("through", through("key"))
    over = keys.where("last.before + through > rest").groupBy(*names).agg(F.min("key").alias("cut"))
    return plan.join(over, names, "left").select(*names, "whole", "cut")


def _path(levels: dict[str, Column]) -> list[Column]:
    return [F.coalesce(value.cast("string"), F.lit("unknown")).alias(name) for name, value in levels.items()]


def order_key(seed: int, epoch: Column, doc_id: Column) -> Column:
    """The place of a document in an epoch's order."""
    return F.xxhash64(F.lit(seed), epoch, F.coalesce(doc_id.cast("string"), F.lit("")))


def mix(
    documents: DataFrame, levels: dict[str, Column], weights: Weights, share: float = 0.5, epochs: int = 4, seed: int = 0
) -> DataFrame:
    """``documents`` in the proportions of ``weights``, with ``share`` times their tokens in all.

    ``levels`` names the tree's levels from the top and how to find each from a row; null
    counts as ``unknown``, which may be listed like any value.  A document comes once for each epoch that takes it, numbered
    from 0 in the added column ``epoch`` (which replaces one of that name).  Rows of one
    ``doc_id`` are taken or left together, so a leaf may stay short of its budget by less
    than one document.  Documents without words are taken with the others.
    """
    plan = keep(mixing_plan(documents, levels, weights, share, epochs, seed), "mixing_plan")
    rows = documents.select(F.struct("*").alias("document"), F.struct(*_path(levels)).alias("leaf"))
    joined = rows.join(plan.select(F.struct(*levels).alias("leaf"), "whole", "cut"), "leaf")
    partly = F.coalesce(order_key(seed, F.col("whole"), F.col("document.doc_id")) < F.col("cut"), F.lit(False))
    times = F.col("whole") + partly.cast("int")
    kept = [F.col(f"document.`{name}`") for name in documents.columns if name != "epoch"]
    return joined.where(times > 0).select(*kept, F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"))
