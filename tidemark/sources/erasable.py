"""Tables from which single persons can be erased without rewriting everything.

Rows are laid out in folders by the hash of a key, so all rows of a key are in one folder, and an
erasure rewrites only the folders that hold a requested key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

BUCKET = "_bucket"


class ErasableTable:
    """A Parquet table below ``path`` in ``buckets`` folders by the hash of ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets

    def _bucket(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, **options: str) -> None:
        """Write rows that have a folder. Each folder's are written by one task, or by several if they are many."""
        writer = rows.hint("rebalance", F.col(BUCKET)).write.options(**options)
        writer.mode("overwrite" if options else "error").partitionBy(BUCKET).parquet(self.path)

    def write(self, rows: DataFrame) -> None:
        """Write the table, which must not exist yet."""
        self._write(rows.withColumn(BUCKET, self._bucket(self.key)).withColumn("_kept", F.lit(True)))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).where("_kept").drop("_kept", BUCKET)

    def rewrite(self, keys: DataFrame, change) -> list[int]:
        """Replace the rows of the folders that hold any of ``keys`` by ``change(rows)``; return the folders.

        The new rows are complete in a work folder before any old one is replaced. After a crash the
        same erasure can be repeated: it removes nothing twice.
        """
        # At most as many numbers as there are folders.
        touched = sorted(r[0] for r in keys.where(F.col(self.key).isNotNull()).select(self._bucket(self.key)).distinct().collect())
        if not touched:
            return []
        stored = self.spark.read.parquet(self.path)
        rows = stored.where(F.col(BUCKET).isin(touched) & F.col("_kept"))
        kept = change(rows.drop("_kept", BUCKET)).withColumn(BUCKET, self._bucket(self.key)).withColumn("_kept", F.lit(True))
        # A folder that loses all its rows has to be replaced too, so each gets a row that reads leave out.
        marks = self.spark.createDataFrame([(b, False) for b in touched], f"{BUCKET} int, _kept boolean")
        staged = new_work_dir(self.spark, "erasure")
        kept.unionByName(marks, allowMissingColumns=True).select(*stored.columns).write.parquet(staged)
        self._write(self.spark.read.schema(stored.schema).parquet(staged), partitionOverwriteMode="dynamic")
        return touched
