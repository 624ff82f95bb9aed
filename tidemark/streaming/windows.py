"""Sliding windows over a change stream, with any number of aggregates and no state that grows.

Time is cut into slices that neighbouring windows share. Each micro-batch adds up its records by slice
and stores these partial sums; reading a window adds up the slices that it covers. A record therefore
counts in all its windows however late it comes, and no window has to be held open for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timefmt import utc_day, utc_floor
from tidemark.session import path_exists
from tidemark.streaming.jobs import Trigger, _start, foreach_nonempty

#: How the partial results of two slices become one.
MERGE = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Aggregate:
    """A result column: ``kind`` is count, sum, min, max or distinct, and nulls of ``column`` don't count."""

    name: str
    kind: str
    column: str | None = None

    def partial(self) -> Column:
        value = F.lit(1) if self.column is None else F.col(self.column)
        return getattr(F, self.kind)(value).alias(self.name)

    def merged(self) -> Column:
        return (F.count_distinct(self.column) if self.kind == "distinct" else MERGE[self.kind](self.name)).alias(self.name)


def unseen(batch: DataFrame, batch_id: int, keys: Sequence[str], path: str) -> DataFrame:
    """The batch's rows, each once by ``keys``, that no earlier batch stored below ``path``.

    Rows have a ``day``, the same for all copies of a row. Only the stored keys of the batch's own
    days are read, and a replayed batch isn't compared with what it stored itself.
    """
    once = batch.dropDuplicates(list(keys))
    if not path_exists(batch.sparkSession, path):
        return once
    days = [r.day for r in batch.select("day").distinct().collect()]  # one value for each day of time
    known = batch.sparkSession.read.parquet(path).where((F.col("batch") < batch_id) & F.col("day").isin(days))
    return once.join(known.select(*keys), list(keys), "left_anti")


class SlidingWindows:
    """Aggregates over windows of ``size`` that start at every multiple of ``slide`` (UTC), for each value of ``by``."""

    def __init__(self, root: str, size: timedelta, slide: timedelta, aggregates: Sequence[Aggregate], by: Sequence[str] = ()):
        self.root, self.size, self.slide = root.rstrip("/"), int(size.total_seconds()), int(slide.total_seconds())
        self.aggregates, self.by = list(aggregates), list(by)
        self.slice = gcd(self.size, self.slide)
        # Distinct values can't be added up, so slices are kept apart by them.
        self.distinct = sorted({a.column for a in self.aggregates if a.kind == "distinct"})

    def follow(
        self, rows: DataFrame, time_col: str, checkpoint: str, keys: Sequence[str] = ("shard", "sequence"), trigger: Trigger | None = None
    ) -> StreamingQuery:
        """Add a stream's rows to the windows. Rows that are equal in ``keys`` are copies and count once.

        The keys of counted rows are kept in files by the day of ``time_col``, so a batch is compared
        with those of its own days alone.
        """

        def write(batch: DataFrame, batch_id: int) -> None:
            fresh = unseen(batch, batch_id, keys, f"{self.root}/seen").persist()
            try:
                partial = fresh.groupBy("slice", *self.by, *self.distinct).agg(*(a.partial() for a in self.aggregates if a.kind != "distinct"))
                partial.write.mode("overwrite").parquet(f"{self.root}/slices/batch={batch_id:020d}")
                # Written last: until its keys are stored, a batch that failed is simply repeated.
                fresh.select(*keys, "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/seen/batch={batch_id:020d}")
            finally:
                fresh.unpersist()

        timed = rows.withColumns({"slice": utc_floor(F.col(time_col), self.slice), "day": utc_day(F.col(time_col))})
        writer = timed.writeStream.foreachBatch(foreach_nonempty(write)).option("checkpointLocation", checkpoint)
        return _start(writer, trigger).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every window that holds a row: window_start, window_end, ``by`` and the aggregates."""
        window = F.window("slice", f"{self.size} seconds", f"{self.slide} seconds")
        slices = spark.read.parquet(f"{self.root}/slices")
        if self.distinct:
            # First by slice, so that a value that many batches brought is one row.
            merge = [a.merged() for a in self.aggregates if a.kind != "distinct"]
            slices = slices.groupBy("slice", *self.by, *self.distinct).agg(*merge)
        found = slices.groupBy(window.alias("w"), *self.by).agg(*(a.merged() for a in self.aggregates))
        return found.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *self.by, *(a.name for a in self.aggregates))
