"""A keyed table kept as an append-only history plus compacted snapshots.

Layout below ``root``::

    history/_commit_time=<commit>/   versions written or removed by that commit
    snapshots/at=<commit>/           the live rows after that commit

There is no manifest or lock: one writer per table, commit stamps are
fixed-width text that orders commits, and a commit folder is written whole
(re-writing the same commit replaces its folder, so a retried commit is not
applied twice). Reads merge the newest snapshot at or before the requested
commit with the history written after it, so snapshots are an optimisation:
the history alone defines the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import history as H
from tidemark.session import list_dir_names, path_exists, remove_own_path
from tidemark.sources.folders import write_in_folders

COMMIT = "_commit_time"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], values: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.values = values
        key_fields = [values[k] for k in self.keys]
        value_fields = [f for f in values.fields if f.name not in self.keys]
        self.value_cols = [f.name for f in value_fields]
        self.history_schema = T.StructType(
            [*key_fields, T.StructField("deleted", T.BooleanType()), *value_fields, T.StructField(COMMIT, T.StringType())]
        )
        self.snapshot_schema = T.StructType([*key_fields, *value_fields, T.StructField(COMMIT, T.StringType())])
        self._written_snapshots: list[str] = []

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/snapshots"

    # -- writing -----------------------------------------------------------
    def write_history(self, versions: DataFrame, columns: list[str] | None = None) -> None:
        """Write the versions of many commits at once, one folder per commit.

        Only the commit folders present in ``versions`` are replaced (dynamic
        partition overwrite), so re-running a write after a failure cannot
        duplicate versions. ``columns`` limits the stored value columns; reads
        supply the full schema and fill the others with nulls.
        """
        cols = [f.name for f in self.history_schema.fields if columns is None or f.name in (*self.keys, "deleted", COMMIT, *columns)]
        write_in_folders(versions.select(*cols), COMMIT, self.history_path, replace=True)

    def append_commit(self, commit: str, versions: DataFrame) -> None:
        """Write (or re-write) the versions of one commit.

        The commit folder appears only when the write job commits, so a failed
        write leaves no commit behind.
        """
        self.write_history(versions.withColumn(COMMIT, F.lit(commit)))

    def write_snapshot(self, commit: str) -> None:
        """Store the live rows after ``commit`` as a snapshot."""
        state = self.read(upto=commit)
        state.select(*[f.name for f in self.snapshot_schema.fields]).write.mode("overwrite").parquet(
            f"{self.snapshots_path}/at={commit}"
        )
        self._written_snapshots.append(commit)

    def compact(self) -> str | None:
        """Fold all pending commits into a new snapshot; returns its commit."""
        last = self.last_commit()
        if last is not None and last != self.latest_snapshot():
            self.write_snapshot(last)
        return last

    def expire(self, keep_from: str) -> None:
        """Remove versions no read at or after ``keep_from`` needs.

        Only commit folders at or before ``keep_from`` can lose versions. What they keep is complete in
        a staging folder before any of them is replaced, and nothing is removed but by replacing it, so
        a run that stops midway loses nothing and can be repeated. A folder that loses all its versions
        keeps one row without a state, which reads leave out. Snapshots before the retention point are
        no longer needed either; those that this table object wrote are deleted.
        """
        old = [c for c in self.commits() if c <= keep_from]
        if not old:
            return
        kept = H.expire(self.history(), self.keys, keep_from).filter(F.col(COMMIT) <= F.lit(keep_from))
        marks = self.spark.createDataFrame([(c,) for c in old], f"{COMMIT} string")
        staging = f"{self.root}/_staging/expire-{keep_from}-{uuid.uuid4().hex[:8]}"
        # The staging folder is read whole, so it needs no folders of its own.
        kept.unionByName(marks, allowMissingColumns=True).write.parquet(staging)
        self.write_history(self.spark.read.schema(self.history_schema).parquet(staging))
        remove_own_path(self.spark, staging)
        for s in [s for s in self._written_snapshots if s < keep_from]:
            remove_own_path(self.spark, f"{self.snapshots_path}/at={s}")
            self._written_snapshots.remove(s)

    # -- reading -----------------------------------------------------------
    def history(self) -> DataFrame:
        if not path_exists(self.spark, self.history_path):
            return self.spark.createDataFrame([], self.history_schema)
        return self.spark.read.schema(self.history_schema).parquet(self.history_path).where("deleted IS NOT NULL")

    def commits(self) -> list[str]:
        return [n.split("=", 1)[1] for n in list_dir_names(self.spark, self.history_path) if n.startswith(f"{COMMIT}=")]

    def last_commit(self) -> str | None:
        commits = self.commits()
        return commits[-1] if commits else None

    def snapshots(self) -> list[str]:
        """Commits with a complete snapshot; a folder left by a failed write is ignored."""
        names = [n for n in list_dir_names(self.spark, self.snapshots_path) if n.startswith("at=")]
        return [n.split("=", 1)[1] for n in names if path_exists(self.spark, f"{self.snapshots_path}/{n}/_SUCCESS")]

    def latest_snapshot(self, upto: str | None = None) -> str | None:
        snaps = [s for s in self.snapshots() if upto is None or s <= upto]
        return snaps[-1] if snaps else None

    def read_snapshot(self, commit: str) -> DataFrame:
        return self.spark.read.schema(self.snapshot_schema).parquet(f"{self.snapshots_path}/at={commit}")

    def read(self, upto: str | None = None) -> DataFrame:
        """Live rows after commit ``upto`` (latest when None), merged at read time."""
        snap = self.latest_snapshot(upto)
        pending = self.history()
        if snap is not None:
            pending = pending.filter(F.col(COMMIT) > F.lit(snap))
        if upto is not None:
            pending = pending.filter(F.col(COMMIT) <= F.lit(upto))
        if snap is None:
            return H.as_of(pending, self.keys)
        base = self.read_snapshot(snap).withColumn("deleted", F.lit(False))
        merged = base.unionByName(pending)
        return H.as_of(merged, self.keys)
