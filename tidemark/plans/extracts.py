"""Extract jobs: raw-layer CSV files, partitioned Parquet and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lists import list_to_string
from tidemark.session import new_work_dir
from tidemark.sources.csvfiles import read_csv, write_csv
from tidemark.sources.tables import load


def extract_lists_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The question table with its list column flattened, written as CSV and read back."""
    rows = load(spark, tables_dir, "question_sets").select(
        "id", "title", list_to_string(F.col("questions")).alias("questions_text"), "updated_at"
    )
    path = new_work_dir(spark, "questions-csv")
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)


def conversation_transcripts(conversations: DataFrame) -> DataFrame:
    """Per conversation: its turn count and its texts joined with ',' in turn order.

    Turns are ordered by turn, then role, then text, nulls first; null texts
    are skipped and empty ones kept.
    """
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return conversations.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("turns"), list_to_string(F.transform(ordered, lambda t: t["text"])).alias("transcript")
    )


def conversations_list_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversation transcripts written as CSV and read back."""
    rows = conversation_transcripts(load(spark, tables_dir, "conversations"))
    path = new_work_dir(spark, "conversations-csv")
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)


def folder_of(value: Column) -> Column:
    """The folder value of a text: null has Spark's default folder, and empty text one of its own."""
    return F.concat(F.lit("is-"), value)


def partitioned_write(df: DataFrame, path: str, column: str) -> None:
    """Write Parquet laid out in one folder per value of a text column, which the files keep too."""
    df.withColumn(f"{column}_folder", folder_of(F.col(column))).write.mode("overwrite").partitionBy(f"{column}_folder").parquet(path)


def rows_with(stored: DataFrame, column: str, value: str) -> DataFrame:
    """The rows of one value of a table written by ``partitioned_write``, read from its folder alone."""
    return stored.where(F.col(f"{column}_folder") == folder_of(F.lit(value)))


def partitioned_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person extract laid out in one folder per gender value, read back."""
    extract = load(spark, tables_dir, "person_extract")
    path = new_work_dir(spark, "person-by-gender")
    partitioned_write(extract, path, "gender")
    back = spark.read.schema(extract.schema).parquet(path)
    return back.select("id", "name", "gender", "time_stamp", "extracted_at")


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten person-extract rows with the smallest id, in id order."""
    return preview(load(spark, tables_dir, "person_extract"), 10, ["id"])


# SQL stating the expected result (DuckDB dialect).
PERSON_PREVIEW_SQL = "SELECT id, name, gender, time_stamp, extracted_at FROM person_extract ORDER BY id LIMIT 10"
PERSON_EXTRACT_SQL = "SELECT id, name, gender, time_stamp, extracted_at FROM person_extract"

QUESTION_LISTS_SQL = """
SELECT id, title,
       CASE WHEN questions IS NULL THEN NULL
            ELSE array_to_string(list_filter(questions, lambda q: q IS NOT NULL), ',') END AS questions_text,
       updated_at
FROM question_sets
"""

CONVERSATION_TRANSCRIPTS_SQL = """
SELECT conv_id, count(*) AS turns,
       coalesce(string_agg(text, ',' ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST), '') AS transcript
FROM conversations GROUP BY conv_id
"""
