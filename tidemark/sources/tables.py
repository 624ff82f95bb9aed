"""Loading the input tables of a job from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch DataFrame over at least the session's parallelism.

    Used before heavy per-row work (payload parsing). A source with few large
    row groups scans as fewer tasks than there are cores; on a cluster
    reading many files this is a no-op, so no shuffle is added there.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
