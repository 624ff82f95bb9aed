"""Mixing sources to target weights: which documents to take, and how often, to fill each budget.

Only the numbers of documents by source and exact size are needed to fill a budget. Most of it is
filled in proportion, which keeps each source's spread of sizes; a bounded knapsack over the sizes
that are left then fills the remainder as exactly as they allow. The documents of each size are
drawn by a seeded hash, so the same input gives the same mix.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import stored
from tidemark.sources.tables import load

WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix against that of all documents.
SHARE = 1.5
#: How often a document may be taken.
REPEATS = 2
#: Parts of the hash range that the documents of one source and size are ranked in.
PARTS = 4096
#: Largest remainder that the knapsack fills; more is first filled with the largest sizes left.
KNAPSACK = 1 << 16


def word_count(text: Column) -> Column:
    """The number of words, parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Each source's target size from (source, source_size): source, source_size, target.

    Sources in code-point order, null last, have the given weights in turn. No target is above
    ``REPEATS`` times its source's size; what others may not take is shared out by weight. This is
    one row a source, so windows over all of them stay small.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*map(F.lit, weights))
    weighed = sizes.withColumn("weight", table[(F.row_number().over(order) - 1) % len(weights)]).withColumn(
        "most", REPEATS * F.col("source_size")
    )
    # By the level at which a source is full: those before the first that isn't full are at their most.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest, everything = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing), Window.partitionBy()
    budget = share * F.sum("source_size").over(everything) - (F.sum("most").over(everything) - F.sum("most").over(rest))
    level = budget / F.sum("weight").over(rest)
    levels = weighed.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    filled = levels.withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), F.col("most") / F.col("weight"))).over(everything))
    return filled.select(
        "source", "source_size", F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("most")), F.col("most")).cast("double").alias("target")
    )


def subset_sum(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many of each size to take so that their sum comes as near ``budget`` from below as it can.

    A bounded knapsack over the sums that can be reached, kept as the bits of one integer for each
    step; a count is split into powers of two, so a size takes few steps.
    """
    reach, steps, full = 1, [], (1 << (budget + 1)) - 1
    for k, (size, left) in enumerate(zip(sizes, counts)):
        left, many = min(left, budget // size), 1
        while left:
            many = min(many, left)
            steps.append((reach, k, many))
            reach |= (reach << (many * size)) & full
            left -= many
            many *= 2
        if reach >> budget:
            break
    taken, total = [0] * len(sizes), reach.bit_length() - 1
    for before, k, many in reversed(steps):
        if not before >> total & 1:
            taken[k] += many
            total -= many * sizes[k]
    return taken


def fit_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """For one source's (size, n, target): how many documents of each size to take once more.

    Whole copies of the source come first; ``taken`` counts the documents taken beyond them.
    """
    rows = rows[rows["size"] > 0].sort_values("size", ascending=False)
    sizes, counts = rows["size"].tolist(), rows["n"].tolist()
    total = sum(s * n for s, n in zip(sizes, counts))
    target = round(float(rows["target"].iloc[0])) if total else 0
    copies = min(target // total, REPEATS) if total else 0
    budget = target - copies * total if copies < REPEATS else 0
    taken = [n * budget // total for n in counts] if total else []
    budget -= sum(s * n for s, n in zip(sizes, taken))
    for k, size in enumerate(sizes):
        more = min(counts[k] - taken[k], max(0, budget - KNAPSACK) // size)
        taken[k] += more
        budget -= more * size
    extra = subset_sum(sizes, [n - t for n, t in zip(counts, taken)], budget)
    return rows[["source", "size"]].assign(copies=copies, taken=[t + e for t, e in zip(taken, extra)])


def _by_source(df: DataFrame, other: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on keys that may be null, keeping those of ``df``."""
    other = other.select(*(F.col(k).alias(f"_{k}") for k in keys), *(c for c in other.columns if c not in keys))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return df.join(other, same, how).drop(*(f"_{k}" for k in keys))


def _sized(docs: DataFrame, seed: int, *columns: Column) -> DataFrame:
    """``columns`` of each document with its source, its size, and the random place that decides when it is taken."""
    # The hash covers the text too, so that rows without an id are drawn apart.
    drawn = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.select(*columns, "source", word_count(F.col("text")).alias("size"), drawn.alias("drawn"))
    return rows.withColumn("part", F.pmod("drawn", F.lit(PARTS)))


def _plan(rows: DataFrame, weights: tuple[float, ...], share: float) -> tuple[DataFrame, DataFrame]:
    """How many documents the mix takes of each source, size and part; and each source's size and target."""
    parts = rows.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    counts = parts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    aims = stored(targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, share), "targets")
    fitted = _by_source(counts, aims.select("source", "target"), "source").groupBy("source").applyInPandas(
        fit_counts, "source string, size long, copies long, taken long"
    )
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("n")
    return _by_source(parts.withColumn("before", before).drop("n"), fitted, "source", "size"), aims


def _times(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows with ``times``, how often the mix takes each. Equal rows may be taken differently often."""
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("drawn"))
    chosen = _by_source(rows.withColumn("rank", rank), plan, "source", "size", "part", how="left")
    return chosen.withColumn("times", F.coalesce(F.col("copies") + (F.col("before") + F.col("rank") <= F.col("taken")).cast("long"), F.lit(0)))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = 1) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, times.

    ``size`` counts words; documents without words are never taken, as they add nothing. Null is a
    source of its own. Rows that repeat a document are separate documents. An empty table, or one
    without words, gives targets of 0. Columns other than doc_id, source and text are not read.
    """
    rows = stored(_sized(docs, seed, F.col("doc_id")), "sizes")
    plan, aims = _plan(rows, weights, share)
    return _by_source(_times(rows, plan), aims, "source").select("doc_id", "source", "size", "source_size", "target", "times")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = 1) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as ``mix`` takes them; ids may be missing or repeated."""
    plan, _ = _plan(stored(_sized(docs, seed), "sizes"), weights, share)
    taken = _times(_sized(docs, seed, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), plan).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("long")))).select("row.*")


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken."""
    taken = (F.col("times") * F.col("size")).alias("taken")
    return mix(load(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", taken)
