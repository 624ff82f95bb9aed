"""Parallel extracts of a whole database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def extract(
    spark: SparkSession,
    url: str,
    table: str,
    split_col: str,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``split_col``.

    The bounds are the column's minimum and maximum, read first. Spark's range
    reads cover every row exactly once: the first range also takes values
    below the lower bound and nulls, the last takes values above the upper.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}) b", properties=props)
    lo, hi = bounds.select(F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_col, lowerBound=lo, upperBound=hi + 1, numPartitions=partitions, properties=props)
