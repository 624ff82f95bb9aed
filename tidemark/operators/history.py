"""Time travel over a table's history of row versions.

A history holds one row per (key, commit) that wrote the key (``deleted``
false, with its values) or removed it (``deleted`` true, values null). Commit
stamps are fixed-width text, so text order is commit order. Everything here is
a filter, a per-key aggregate or a per-key window over the history, which has
at most one row per key and commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.merge import latest_per_key
from tidemark.operators.quality import values_equal

COMMIT = "_commit_time"


def _keys(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def latest_versions(history: DataFrame, keys: Sequence[str] | str, upto: str | None = None) -> DataFrame:
    """Each key's latest version at or before commit ``upto`` (all commits if None)."""
    h = history if upto is None else history.filter(F.col(COMMIT) <= F.lit(upto))
    return latest_per_key(h, _keys(keys), [F.col(COMMIT)])


def as_of(history: DataFrame, keys: Sequence[str] | str, upto: str | None = None) -> DataFrame:
    """The live rows as they stood after commit ``upto``, with the commit that wrote them."""
    return latest_versions(history, keys, upto).filter(~F.col("deleted")).drop("deleted")


def incremental(history: DataFrame, keys: Sequence[str] | str, begin: str, end: str) -> DataFrame:
    """Latest state after ``end`` of every key changed by a commit in ``(begin, end]``."""
    latest = latest_versions(history, keys, end)
    return latest.filter(F.col(COMMIT) > F.lit(begin))


def change_feed(history: DataFrame, keys: Sequence[str] | str, value_cols: Sequence[str], begin: str, end: str) -> DataFrame:
    """Every change in ``(begin, end]`` with its kind and before and after images.

    Before-images come from the previous version of the key, found before the
    range is applied, so changes just after ``begin`` still see them.
    """
    keys = _keys(keys)
    image = F.struct(*[F.col(c) for c in value_cols])
    w = Window.partitionBy(*keys).orderBy(COMMIT)
    h = history.select(
        *keys,
        COMMIT,
        "deleted",
        image.alias("image"),
        F.lag(F.struct(F.col("deleted"), image.alias("image"))).over(w).alias("prev"),
    ).filter((F.col(COMMIT) > F.lit(begin)) & (F.col(COMMIT) <= F.lit(end)))
    prev_live = F.col("prev").isNotNull() & ~F.col("prev")["deleted"]
    kind = F.when(F.col("deleted"), F.lit("delete")).when(prev_live, F.lit("update")).otherwise(F.lit("insert"))
    return h.select(
        COMMIT,
        *keys,
        kind.alias("kind"),
        F.when(prev_live, F.col("prev")["image"]).alias("before_image"),
        F.when(~F.col("deleted"), F.col("image")).alias("after_image"),
    )


def audit_trail(history: DataFrame, keys: Sequence[str] | str, value_cols: Sequence[str]) -> DataFrame:
    """Every version with the commit range ``[valid_from, valid_to)`` in which it held."""
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(COMMIT)
    return (
        history.select("*", F.lead(COMMIT).over(w).alias("valid_to"))
        .filter(~F.col("deleted"))
        .select(*keys, *value_cols, F.col(COMMIT).alias("valid_from"), "valid_to")
    )


def diff(old: DataFrame, new: DataFrame, keys: Sequence[str] | str, value_cols: Sequence[str]) -> DataFrame:
    """Keys 'added', 'removed' or 'changed' between two versions (two nulls equal)."""
    keys = _keys(keys)
    image = F.struct(*[F.col(c) for c in value_cols])
    o = old.select(*keys, image.alias("old_row"))
    n = new.select(*keys, image.alias("new_row"))
    j = o.join(n, keys, "full_outer")
    same = values_equal([F.col("old_row")[c] for c in value_cols], [F.col("new_row")[c] for c in value_cols])
    change = (
        F.when(F.col("old_row").isNull(), F.lit("added"))
        .when(F.col("new_row").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return j.select(*keys, change.alias("change"), "old_row", "new_row").filter(F.col("change").isNotNull())


def trend(
    history: DataFrame,
    commits: DataFrame,
    keys: Sequence[str] | str,
    sum_col: str,
    mean_col: str,
) -> DataFrame:
    """Table measures after every commit: live rows, sum of ``sum_col``, mean of ``mean_col``.

    Each version adds to the measures at the commit that writes it and takes
    away at the commit that ends it; running totals over the (small) commit
    list give the measures, without materialising any table version. Sums run
    in decimal so that removals cancel exactly.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(COMMIT)
    live = history.select("*", F.lead(COMMIT).over(w).alias("__to")).filter(~F.col("deleted"))
    s = F.col(sum_col).cast("decimal(38,10)")
    m = F.col(mean_col).cast("decimal(38,0)")

    def deltas(at: str, sign: int) -> DataFrame:
        return live.filter(F.col(at).isNotNull()).select(
            F.col(at).alias("commit_time"),
            F.lit(sign).alias("d_rows"),
            (F.coalesce(s, F.lit(0)) * sign).alias("d_sum"),
            (F.col(sum_col).isNotNull().cast("int") * sign).alias("d_sum_n"),
            (F.coalesce(m, F.lit(0)) * sign).alias("d_mean"),
            (F.col(mean_col).isNotNull().cast("int") * sign).alias("d_mean_n"),
        )

    per_commit = deltas(COMMIT, 1).unionByName(deltas("__to", -1)).groupBy("commit_time").agg(
        *[F.sum(c).alias(c) for c in ("d_rows", "d_sum", "d_sum_n", "d_mean", "d_mean_n")]
    )
    running = Window.orderBy("commit_time").rowsBetween(Window.unboundedPreceding, 0)
    t = commits.select("commit_time").join(per_commit, "commit_time", "left").na.fill(0)
    t = t.select("commit_time", *[F.sum(c).over(running).alias(c) for c in ("d_rows", "d_sum", "d_sum_n", "d_mean", "d_mean_n")])
    return t.select(
        "commit_time",
        F.col("d_rows").cast("bigint").alias("live_rows"),
        F.when(F.col("d_sum_n") > 0, F.col("d_sum").cast("double")).alias(f"total_{sum_col}"),
        F.when(F.col("d_mean_n") > 0, F.col("d_mean").cast("double") / F.col("d_mean_n")).alias(f"avg_{mean_col}"),
    )


def compensation(now: DataFrame, wanted: DataFrame, keys: Sequence[str] | str, value_cols: Sequence[str]) -> DataFrame:
    """Versions of a commit that turns the live rows ``now`` into the rows ``wanted``.

    Only keys that one side lacks or whose values differ are written or removed. The caller stamps the
    result with the new commit and appends it; earlier history is untouched.
    """
    keys = _keys(keys)
    d = diff(wanted, now, keys, value_cols)
    removals = d.filter(F.col("change") == "added").select(*keys, F.lit(True).alias("deleted"))
    rewrites = d.filter(F.col("change") != "added").select(
        *keys, F.lit(False).alias("deleted"), *[F.col("old_row")[c].alias(c) for c in value_cols]
    )
    return rewrites.unionByName(removals, allowMissingColumns=True)


def restore_changes(history: DataFrame, keys: Sequence[str] | str, value_cols: Sequence[str], to_commit: str) -> DataFrame:
    """Versions of a compensating commit that brings the table back to ``to_commit``."""
    return compensation(as_of(history, keys), as_of(history, keys, to_commit), keys, value_cols)


def expire(history: DataFrame, keys: Sequence[str] | str, keep_from: str) -> DataFrame:
    """Versions still needed by any read at or after ``keep_from``.

    A version is kept when its key has no later version or the next one came
    after ``keep_from``; each key's latest removal therefore stays.
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy(COMMIT)
    nxt = F.lead(COMMIT).over(w)
    return history.withColumn("__next", nxt).filter(F.col("__next").isNull() | (F.col("__next") > F.lit(keep_from))).drop(
        "__next"
    )
