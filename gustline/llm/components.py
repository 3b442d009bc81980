"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.common import store


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """One row per linked ``id`` with ``component``, the smallest id it can reach.

    ``links`` has columns ``a`` and ``b``. Each round hangs every id and its
    neighbours below the smallest of them, which keeps the number of links and
    roughly halves the distance to the root; it ends when all ids hang directly
    below theirs. Each round is stored, so a lost executor repeats little.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        # Larger neighbours go below the smallest id around.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Then each id and its smaller neighbours go below the smallest of these.
        root = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (
            large.join(root, "a")
            .select(F.explode(F.array(F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root"))).alias("e"))
            .select("e.a", F.col("e.root").alias("b"))
            .where("a <> b")
            .distinct()
        )
        after = store(small, job)
        parents = after.groupBy("a").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
        nested = after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi").limit(1).count()
        edges = after
        if (parents or 1) == 1 and not nested:
            ids = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return ids.union(edges.select("b", "b").distinct())
