"""Totals per group of a keyed table, kept current from its changes instead of from its rows.

Every change takes its old row out of that row's group and puts the new one into its own. A table of
totals therefore only needs the changes made since it was last updated, however large the table that
it sums up. Layout below ``root``::

    changes/_commit_time=<commit>/   every change with the row before and after it
    totals/at=<commit>/              the totals after that commit
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import COMMIT
from tidemark.session import list_dir_names, path_exists
from tidemark.sources.folders import write_in_folders

#: Sums are kept in decimals, so that what is taken away cancels exactly what was added.
EXACT = "decimal(38,10)"


def signed_totals(changes: DataFrame, by: str, measure: str) -> DataFrame:
    """What a set of changes adds to the totals of each value of ``by``.

    ``changes`` holds ``before_image`` and ``after_image`` (null where there is no such row).
    """
    sides = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before_image").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("after_image").alias("row"))
    )
    rows = changes.select(COMMIT, F.inline(sides)).where("row IS NOT NULL")
    value = F.col("row")[measure]
    return rows.groupBy(F.col("row")[by].alias(by)).agg(
        F.sum("sign").alias("live_rows"),
        F.sum(F.when(value.isNotNull(), F.col("sign")).otherwise(0)).alias("filled_rows"),
        F.sum(F.coalesce(value.cast(EXACT), F.lit(0)) * F.col("sign")).cast(EXACT).alias("total"),
        F.max(COMMIT).alias("last_changed"),
    )


class RunningTotals:
    """Live rows and the sum of ``measure`` for each value of ``by``, with the last commit that touched it."""

    def __init__(self, spark: SparkSession, root: str, by: str, measure: str):
        self.spark, self.root, self.by, self.measure = spark, root.rstrip("/"), by, measure

    def add_changes(self, changes: DataFrame) -> None:
        """Store changes by commit. Storing a commit again replaces it, so a retried write counts once."""
        write_in_folders(changes.select(COMMIT, "before_image", "after_image"), COMMIT, f"{self.root}/changes", replace=True)

    def updated_to(self) -> str | None:
        """The last commit that the totals take in."""
        done = [n for n in list_dir_names(self.spark, f"{self.root}/totals") if path_exists(self.spark, f"{self.root}/totals/{n}/_SUCCESS")]
        return done[-1].removeprefix("at=") if done else None

    def _stored(self) -> DataFrame | None:
        at = self.updated_to()
        return None if at is None else self.spark.read.parquet(f"{self.root}/totals/at={at}")

    def update(self, upto: str | None = None) -> None:
        """Take in the changes committed since the last update, up to and with ``upto``."""
        commits = sorted(n.removeprefix(f"{COMMIT}=") for n in list_dir_names(self.spark, f"{self.root}/changes") if n.startswith(COMMIT))
        since = self.updated_to() or ""
        new = [c for c in commits if c > since and (upto is None or c <= upto)]
        if not new:
            return
        # Commits are folders: only those of the new ones are read.
        image = "before_image", "after_image"
        changes = self.spark.read.parquet(f"{self.root}/changes").withColumn(COMMIT, F.col(COMMIT).cast("string"))
        delta = signed_totals(changes.where(F.col(COMMIT).between(new[0], new[-1])).select(COMMIT, *image), self.by, self.measure)
        before = self._stored()
        both = delta if before is None else before.unionByName(delta)
        totals = both.groupBy(self.by).agg(
            *(F.sum(c).alias(c) for c in ("live_rows", "filled_rows")), F.sum("total").cast(EXACT).alias("total"), F.max("last_changed").alias("last_changed")
        )
        # A group without live rows needs no row: whatever fills it again is a later commit.
        totals.where("live_rows > 0").write.mode("overwrite").parquet(f"{self.root}/totals/at={new[-1]}")

    def read(self) -> DataFrame | None:
        """The totals as of the last update, or None before the first one."""
        stored = self._stored()
        return stored and stored.select(
            self.by,
            F.col("live_rows").cast("bigint").alias("live_rows"),
            F.when(F.col("filled_rows") > 0, F.col("total").cast("double")).alias(f"total_{self.measure}"),
            "last_changed",
        )
