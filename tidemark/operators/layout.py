"""Laying a table out in files so that filters on either of two columns read few of them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import new_work_dir


def equal_slices(rows: DataFrame, within: Sequence[str], order: Sequence[str], slices: int, out: str) -> DataFrame:
    """Add ``out``: which of ``slices`` equal parts of its group a row is in, by position in ``order``.

    Groups are the values of ``within``. Positions are exact, so a value that many rows share is cut
    like any other, as long as ``order`` tells its rows apart. Rows are sorted range by range, each in a
    task of its own; how many rows come before a range follows from the ranges' sizes.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "ranges")
    sorted_ranges = rows.repartitionByRange(ranges, *within, *order).withColumn("_range", F.spark_partition_id())
    sorted_ranges.write.parquet(path)
    stored = spark.read.schema(sorted_ranges.schema).parquet(path)
    # One row for each range and group.
    cells = [*within, "_range"]
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    sizes = stored.groupBy(*cells).agg(F.count("*").alias("_n")).select(
        *(F.col(c).alias(f"_of_{c}") for c in cells),
        (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(group).alias("_total"),
    )
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in cells))
    place = F.row_number().over(Window.partitionBy(*cells).orderBy(*order)) - 1 + F.col("_before")
    return stored.join(sizes, same).withColumn(out, F.floor(place * slices / F.col("_total")).cast("int")).select(*rows.columns, out)


def write_in_grid(rows: DataFrame, path: str, first: str, second: str, tie_breakers: Sequence[str], side: int = 8) -> None:
    """Write ``rows`` as ``side`` * ``side`` files of equal size, in folders ``file_no=<n>`` below ``path``.

    The rows are cut by ``first`` into strips, and each strip by ``second`` into files. A value of either
    column then lies in the range of about ``side`` files, plus those that its own rows fill.
    ``tie_breakers`` tell rows with equal values apart.
    """
    strips = equal_slices(rows, [], [first, second, *tie_breakers], side, "_strip")
    cells = equal_slices(strips, ["_strip"], [second, first, *tie_breakers], side, "_cell")
    placed = cells.withColumn("file_no", F.col("_strip") * side + F.col("_cell")).drop("_strip", "_cell")
    placed.repartition(side * side, "file_no").write.partitionBy("file_no").parquet(path)
