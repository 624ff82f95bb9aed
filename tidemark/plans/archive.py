"""Jobs that store the raw change records for later reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.layout import write_in_grid
from tidemark.session import new_work_dir
from tidemark.sources.tables import load


def archive_two_way_layout(spark: SparkSession, tables_dir: str, side: int = 8) -> DataFrame:
    """The change records in ``side`` * ``side`` files, so that one key's or one moment's records are in few of them."""
    path = new_work_dir(spark, "two-way-archive")
    records = load(spark, tables_dir, "change_records").select("sequence", "shard", "partition_key", "arrival_ts", "data")
    write_in_grid(records, path, "partition_key", "arrival_ts", ["sequence", "shard"], side)
    return spark.read.parquet(path).select("file_no", *records.columns)
