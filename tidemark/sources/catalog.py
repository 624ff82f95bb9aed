"""Catalog entries for tables written by jobs, and SQL over table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def register_path(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None) -> None:
    """Point catalog table ``name`` ('db.table' or 'table') at the Parquet files in ``path``.

    Re-registering replaces the entry (the files are not touched), so it can
    be refreshed after every write.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")
    if schema is None:
        spark.catalog.createTable(name, path=path, source="parquet")
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def register_folders(spark: SparkSession, path: str, name: str, schema: T.StructType, by: str) -> None:
    """Point catalog table ``name`` at the Parquet files in ``path``, which has a folder for each value of ``by``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{by}`) LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Let catalog entry ``name`` show what ``query`` gives; registering again replaces the entry."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def sql_over_snapshot(spark: SparkSession, snapshot: DataFrame, query: str, args: dict | None = None) -> DataFrame:
    """Run ``query`` with ``{snapshot}`` bound to a DataFrame and ``:name`` values bound as parameters.

    Values never become part of the query text.
    """
    return spark.sql(query, args=args or {}, snapshot=snapshot)
