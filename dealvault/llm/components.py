"""Connected components of a link table that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealvault.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for each node of links (``a``, ``b``): equal roots exactly within a component.

    Each round merges every node into the linked node that comes first in a
    hashed order and keeps only links between merged nodes, so the links shrink
    by a constant share even along chains. A root is some node of its component.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        near, own = [F.struct(F.xxhash64(c, F.lit(len(steps))).alias("order"), F.col(c).alias("node")) for c in ("b", "a")]
        step = both.groupBy("a").agg(F.min(near).alias("near")).select(F.col("a").alias("node"), F.least("near", own)["node"].alias("next"))
        step = stored(step, "merged")
        steps.append(step)
        moved = links.join(step.toDF("a", "a2"), "a").join(step.toDF("b", "b2"), "b").where("a2 <> b2")
        links = stored(moved.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[-1].toDF("node", "root")
    for step in reversed(steps[:-1]):
        later = roots.toDF("next", "root")
        roots = step.join(later, "next", "left").select("node", F.coalesce("root", "next").alias("root"))
    return roots
