"""Validation: required fields, batch checks and reconciliation of two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashes import row_hashes


def values_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, two nulls counting as equal."""
    out = F.lit(True)
    for a, b in zip(left, right):
        out = out & a.eqNullSafe(b)
    return out


def reconcile(expected: DataFrame, actual: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Keys that are 'missing' (expected only), 'extra' (actual only) or 'different'.

    Both sides must hold one row per key. Equal keys are left out.
    """
    e = expected.select(*keys, F.struct(*value_cols).alias("__e"), F.lit(True).alias("__in_e"))
    a = actual.select(*keys, F.struct(*value_cols).alias("__a"), F.lit(True).alias("__in_a"))
    j = e.join(a, list(keys), "full_outer")
    status = (
        F.when(F.col("__in_a").isNull(), F.lit("missing"))
        .when(F.col("__in_e").isNull(), F.lit("extra"))
        .when(~values_equal([F.col("__e")[c] for c in value_cols], [F.col("__a")[c] for c in value_cols]), F.lit("different"))
    )
    return j.select(*keys, status.alias("status")).filter(F.col("status").isNotNull())


def differing_groups(expected: DataFrame, actual: DataFrame, keys: Sequence[str], value_cols: Sequence[str], groups: int) -> list[int]:
    """The groups of keys, by hash, whose rows are not the same on both sides.

    Each side is reduced to one digest for each group within its own tasks, so no row is shuffled.
    """

    def digests(rows: DataFrame, side: str) -> DataFrame:
        hashes = rows.select(key_group(keys, groups).alias("group"), *row_hashes([*keys, *value_cols]))
        return hashes.groupBy("group").agg(F.struct(F.count("*"), F.bit_xor("h1"), F.bit_xor("h2")).alias(side))

    both = digests(expected, "e").join(digests(actual, "a"), "group", "full_outer")
    return sorted(r.group for r in both.where(~F.col("e").eqNullSafe(F.col("a"))).select("group").collect())


def key_group(keys: Sequence[str], groups: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(groups))


def reconcile_by_digest(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str], value_cols: Sequence[str], groups: int = 4096
) -> DataFrame:
    """The result of ``reconcile``, joining only rows of key groups whose digests differ.

    Where two large tables mostly agree, next to nothing is shuffled. Both sides are read twice:
    pass stored tables.
    """
    apart = differing_groups(expected, actual, keys, value_cols, groups)
    sides = (df.where(key_group(keys, groups).isin(apart)) for df in (expected, actual))
    return reconcile(*sides, keys, value_cols)


def duplicate_key_flag(df: DataFrame, keys: Sequence[str], out: str = "duplicate_key") -> DataFrame:
    """Flag rows whose key occurs more than once; a null key is never a duplicate.

    Counts are aggregated per key (partially, before the shuffle) and joined
    back, so a hot key is not gathered into one window partition.
    """
    nonnull = F.lit(True)
    for k in keys:
        nonnull = nonnull & F.col(k).isNotNull()
    counts = df.filter(nonnull).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    flagged = df.join(counts, list(keys), "left")
    return flagged.withColumn(out, F.col("__n").isNotNull()).drop("__n")
