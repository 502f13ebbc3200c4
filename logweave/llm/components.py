"""Connected components of graphs that no single machine could hold.

Alternates two steps until nothing changes: every node links its larger neighbours to the
smallest one it knows, then its smaller neighbours and itself.  The links end as
stars around the smallest node of each component.  Each step only needs the minimum
per node, which is aggregated before the shuffle, so hubs with very many links are no
bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import join_groups, keep


def _link_to_least(links: DataFrame, far: str) -> DataFrame:
    """Links from ``u``'s neighbours ``v`` to the smallest of ``u`` and its neighbours."""
    least = links.groupBy("u").agg(F.least("u", F.min("v")).alias("least"), F.count("*").alias("n"))
    joined = join_groups(links.where(far), keep(least, "least_neighbours"), "u", "n")
    return joined.select(F.col("v").alias("u"), F.col("least").alias("v"))


def _step(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = keep(_link_to_least(both, "v > u").where("u != v").distinct(), "links")
    least = larger.groupBy("u").agg(F.min("v").alias("least"))
    moved = larger.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.withColumnRenamed("least", "v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, of one type).

    A component is named by its smallest node.  Links with a null end and links of a
    node to itself are left out; a node without other links is not returned.
    """
    ends = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    now = keep(ends.distinct(), "links")
    state = F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    before, after = None, tuple(now.agg(*state).first())
    while after != before and after[0]:
        now = keep(_step(now), "links")
        before, after = after, tuple(now.agg(*state).first())
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
