"""A keyed table fed by a change stream, merged by change order at read time.

Layout below ``root``::

    history/batch_id=<n>/   the batch's changes, one per key (tombstones kept)
    snapshots/at=<n>/       the latest change per key after batch n (tombstones kept)

Each micro-batch writes only its own folder, replacing it if the batch is
replayed after a failure, so a batch is never applied twice. Reading keeps,
per key, the greatest change by the table's order: late or repeated records
cannot win, and deletes stay as tombstones so an older update cannot revive a
deleted key. ``compact`` folds the history into a snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import latest_per_key
from tidemark.session import list_dir_names, path_exists


def _batch_folder(batch_id: int) -> str:
    return f"{batch_id:020d}"


class ChangeTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.schema = schema

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    def _order_cols(self) -> list[Column]:
        return [F.col(c) for c in self.order]

    def write_batch(self, batch_id: int, changes: DataFrame) -> None:
        """Store one micro-batch's changes (replaces the batch's folder if it exists)."""
        one = latest_per_key(changes.select(*self.schema.fieldNames()), self.keys, self._order_cols())
        one.write.mode("overwrite").parquet(f"{self.history_path}/batch_id={_batch_folder(batch_id)}")

    def batches(self) -> list[str]:
        return [n.split("=", 1)[1] for n in list_dir_names(self.spark, self.history_path) if n.startswith("batch_id=")]

    def snapshots(self) -> list[str]:
        """Batches with a complete snapshot; a folder left by a failed write is ignored."""
        names = [n for n in list_dir_names(self.spark, f"{self.root}/snapshots") if n.startswith("at=")]
        return [n.split("=", 1)[1] for n in names if path_exists(self.spark, f"{self.root}/snapshots/{n}/_SUCCESS")]

    def state(self) -> DataFrame:
        """Latest change per key, tombstones included."""
        snaps = self.snapshots()
        pending_schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.StringType())])
        if path_exists(self.spark, self.history_path):
            pending = self.spark.read.schema(pending_schema).parquet(self.history_path)
        else:
            pending = self.spark.createDataFrame([], pending_schema)
        if snaps:
            pending = pending.filter(F.col("batch_id") > F.lit(snaps[-1]))
            base = self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshots/at={snaps[-1]}")
            pending = base.unionByName(pending.drop("batch_id"))
        else:
            pending = pending.drop("batch_id")
        return latest_per_key(pending, self.keys, self._order_cols())

    def read(self, action_col: str = "action") -> DataFrame:
        """Live rows: the latest change per key unless it is a delete."""
        return self.state().filter(F.col(action_col) != "delete")

    def compact(self) -> None:
        batches = self.batches()
        if batches and (not self.snapshots() or self.snapshots()[-1] < batches[-1]):
            self.state().write.mode("overwrite").parquet(f"{self.root}/snapshots/at={batches[-1]}")
