"""Writing rows into one folder for each value of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_in_folders(rows: DataFrame, by: str, path: str, replace: bool = False) -> None:
    """Write ``rows`` below ``path`` in folders ``<by>=<value>``.

    The rows of a folder are brought together first, so it holds one file, or several if its rows are
    many; else every task would leave a file in every folder. With ``replace`` folders that exist are
    replaced if ``rows`` has rows for them, and others stay; without it ``path`` must not exist yet.
    """
    writer = rows.hint("rebalance", F.col(by)).write.partitionBy(by)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
