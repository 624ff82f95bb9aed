"""Exact duplicates: texts that are the same but for their white space.

Copies are combined in three steps so that no group of copies, however large, meets in one task
before it is small: within each task of the scan, then by digest and salt, then the winners of all
salts by digest. Every step groups by the whole text beside its digest, so two texts whose digests
collide stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import stored
from tidemark.sources.tables import load

#: DuckDB: each document's group of equal texts.
EXACT_GROUPS_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size, doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.coalesce(F.sha2(text, 256), F.lit(""))  # never null, so joins need no null check


def text_groups(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct ``body`` of (doc_id, digest, body): digest, keep_id, group_size, body.

    ``body`` is only filled where several texts share a digest.
    """
    salted = rows.groupBy("digest", "body", (F.spark_partition_id() % salts).alias("salt")).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = (
        salted.repartition("digest")
        .groupBy("digest", "body")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    shared = F.count("*").over(Window.partitionBy("digest")) > 1
    return groups.select("digest", "keep_id", "group_size", F.when(shared, F.col("body")).alias("body"))


def _with_groups(docs: DataFrame, salts: int, digest) -> tuple[DataFrame, DataFrame, Column]:
    """The rows with digest and body, the groups, and the condition that joins them."""
    rows = docs.withColumn("body", normalised(F.col("text"))).withColumn("digest", digest(F.col("body")))
    groups = stored(text_groups(rows, salts), "text-groups").alias("g")
    same = F.col("d.digest") == F.col("g.digest")
    if not groups.where("body IS NOT NULL").isEmpty():
        same = same & (F.col("g.body").isNull() | (F.col("g.body") == F.col("d.body")))
    return rows.alias("d"), groups, same


def duplicate_groups(docs: DataFrame, salts: int = 16, digest=sha256) -> DataFrame:
    """Each document's group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    The row with the smallest doc_id stays. A null text equals an empty one. Null ids count in
    ``group_size`` and only stay where the whole group has none. A row that is repeated with its
    id has the same values each time. An empty table gives an empty result; columns other than
    ``doc_id`` and ``text`` are not read.
    """
    rows, groups, same = _with_groups(docs.select("doc_id", "text"), salts, digest)
    return rows.join(groups, same).select(
        "d.doc_id",
        "keep_id",
        "group_size",
        F.col("d.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("d.digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, each distinct text once.

    Of rows that repeat both id and text one stays, whichever their other columns.
    """
    whole = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows, groups, same = _with_groups(whole, salts, sha256)
    kept = rows.join(groups, same & F.col("d.doc_id").eqNullSafe(F.col("g.keep_id")))
    once = kept.select("d.digest", "d.doc_id", "row").dropDuplicates(["digest", "doc_id"])
    return once.select("row.*")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return duplicate_groups(load(spark, tables_dir, "documents"))
