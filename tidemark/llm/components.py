"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest vertex next to it."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    moved = pairs.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.withColumnRenamed("least", "v")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of each vertex of ``links`` (a, b): id, component (its smallest vertex).

    Large-star and small-star steps turn the graph into stars around the smallest vertices in a
    number of passes that grows with the logarithm of its size. Each pass aggregates before it
    shuffles, keeps at most one row a link, and is written to the shared folder.
    """
    pairs = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    state = None
    while True:
        pairs = stored(_small_star(_large_star(pairs)), "stars")
        last, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 30))).first()
        if state == last:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
