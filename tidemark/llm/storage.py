"""Results of a step that several later steps read, kept where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and return it as read back from there.

    The files outlive any executor, so nothing before them is computed again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
