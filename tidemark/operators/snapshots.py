"""Comparing a table's history with the snapshots written along the way, for all commits in one pass.

Every version of a row is in the table from the commit that writes it to the commit that ends it. So a
checksum of the table can run along the commits: each adds the hashes of the rows it writes and takes
away those of the rows it ends. Only where it differs from a snapshot's are rows compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashes import row_hashes
from tidemark.operators.history import COMMIT


def _checksum() -> list[Column]:
    # Adding and taking away are the same for exclusive or, and no order matters.
    return [F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2")]


def running_checksums(history: DataFrame, commits: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """For each commit: rows and checksum of the table after it, rows that it wrote and keys that it removed."""
    versions = history.select(
        COMMIT, "deleted", *row_hashes([key, *value_cols, COMMIT]), F.lead(COMMIT).over(Window.partitionBy(key).orderBy(COMMIT)).alias("ended")
    )
    # A removal has no row of its own: it only ends the version before it.
    sides = F.array(F.struct(F.col(COMMIT).alias("commit_time"), F.lit(1).alias("rows")), F.struct(F.col("ended").alias("commit_time"), F.lit(-1).alias("rows")))
    moved = versions.where("NOT deleted").select("h1", "h2", F.inline(sides)).where("commit_time IS NOT NULL")
    written = F.sum(F.when(F.col("rows") > 0, 1).otherwise(0)).alias("written_rows")
    moved = moved.groupBy("commit_time").agg(F.sum("rows").alias("rows"), written, *_checksum())
    removed = history.where("deleted").groupBy(F.col(COMMIT).alias("commit_time")).agg(F.count("*").alias("removed_ids"))
    so_far = Window.orderBy("commit_time").rowsBetween(Window.unboundedPreceding, 0)  # over one row for each commit
    return (
        commits.select("commit_time")
        .join(moved, "commit_time", "left")
        .join(removed, "commit_time", "left")
        .na.fill(0)
        .select(
            "commit_time",
            F.sum("rows").over(so_far).alias("live_rows"),
            "written_rows",
            "removed_ids",
            F.bit_xor("h1").over(so_far).alias("h1"),
            F.bit_xor("h2").over(so_far).alias("h2"),
        )
    )


def compare_with_snapshots(history: DataFrame, commits: DataFrame, snapshots: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Per commit: live_rows, written_rows, removed_ids and differing_ids, the keys that history and snapshot disagree on.

    ``snapshots`` holds the rows of all snapshots: each with ``at``, the first commit whose snapshot has it,
    and ``until``, the first one after that whose snapshot lacks it (null if none does). Without a column
    ``until`` it holds whole snapshots, with the commit of each in ``at``. Keys differ if only one side has
    them or if their values or last writing commits differ, two nulls being equal. Each side is read once
    for the checksums; rows are only joined for commits whose checksums or numbers of rows differ.
    """
    if "until" not in snapshots.columns:
        following = F.lead("commit_time").over(Window.orderBy("commit_time"))  # over one row for each commit
        snapshots = snapshots.join(commits.select(F.col("commit_time").alias("at"), following.alias("until")), "at")
    so_far = Window.orderBy("commit_time").rowsBetween(Window.unboundedPreceding, 0)
    sides = F.array(F.struct(F.col("at").alias("commit_time"), F.lit(1).alias("rows")), F.struct(F.col("until").alias("commit_time"), F.lit(-1).alias("rows")))
    stored = snapshots.select("at", "until", *row_hashes([key, *value_cols, COMMIT])).select("h1", "h2", F.inline(sides)).where("commit_time IS NOT NULL")
    stored = commits.select("commit_time").join(stored.groupBy("commit_time").agg(F.sum("rows").alias("rows"), *_checksum()), "commit_time", "left").na.fill(0)
    stored = stored.select("commit_time", F.sum("rows").over(so_far).alias("stored_rows"), *(F.bit_xor(f"h{i}").over(so_far).alias(f"s{i}") for i in (1, 2)))
    reads = running_checksums(history, commits, key, value_cols).join(stored, "commit_time")
    same = (F.col("live_rows") == F.col("stored_rows")) & (F.col("h1") == F.col("s1")) & (F.col("h2") == F.col("s2"))
    result = reads.select("commit_time", "live_rows", "written_rows", "removed_ids", same.alias("same"))

    # One value for each commit that differs.
    differing = sorted(r.commit_time for r in result.where("NOT same").select("commit_time").collect())
    if not differing:
        return result.select("commit_time", "live_rows", "written_rows", "removed_ids", F.lit(0).cast("bigint").alias("differing_ids"))

    def held(begin: str, end: str) -> Column:
        return F.explode(F.filter(F.lit(differing), lambda c: (c >= F.col(begin)) & (F.col(end).isNull() | (c < F.col(end))))).alias("at")

    row = F.struct(COMMIT, *value_cols)
    ended = F.lead(COMMIT).over(Window.partitionBy(key).orderBy(COMMIT))
    point = history.withColumn("ended", ended).where("NOT deleted").select(key, row.alias("read"), held(COMMIT, "ended"))
    snap = snapshots.select(key, row.alias("stored"), held("at", "until"))
    apart = point.join(snap, ["at", key], "full_outer").where(~F.col("read").eqNullSafe(F.col("stored")))
    counts = apart.groupBy(F.col("at").alias("commit_time")).agg(F.count_distinct(key).alias("differing_ids"))
    return result.join(counts, "commit_time", "left").select(
        "commit_time", "live_rows", "written_rows", "removed_ids", F.coalesce("differing_ids", F.lit(0)).alias("differing_ids")
    )
