"""Tables with a folder for each commit hold few files, however many tasks write them."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.running_totals import RunningTotals
from tidemark.sources.versioned import VersionedTable

VALUES = T.StructType([T.StructField("id", T.StringType()), T.StructField("v", T.IntegerType())])


def files_by_folder(path):
    return Counter(f.parent.name for f in Path(path).rglob("part-*.parquet"))


def versions(spark):
    """Made-up versions: 40 keys, each written by 12 commits, spread over 8 partitions."""
    rows = spark.range(0, 480, 1, 8).select((F.col("id") % 40).cast("string").alias("id"), F.lit(False).alias("deleted"), F.col("id").cast("int").alias("v"))
    return rows.withColumn("_commit_time", F.format_string("%03d", F.floor(F.col("v") / 40) + 1)).repartition(8, "id")


def test_a_commit_is_one_file_before_and_after_expiry(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], VALUES)
    table.write_history(versions(spark))
    assert set(files_by_folder(table.history_path).values()) == {1} and len(table.commits()) == 12
    table.expire("006")
    assert set(files_by_folder(table.history_path).values()) == {1} and len(table.commits()) == 12
    assert table.history().count() == 40 * 7


def test_changes_of_a_commit_are_one_file(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path), "v", "v")
    changes = versions(spark).select("_commit_time", F.lit(None).cast("struct<v:int>").alias("before_image"), F.struct("v").alias("after_image"))
    totals.add_changes(changes)
    files = files_by_folder(tmp_path / "changes")
    assert len(files) == 12 and set(files.values()) == {1}
