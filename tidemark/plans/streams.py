"""Streaming jobs over the change stream, run to completion over the available records.

Each job streams ``change_records`` from the tables folder with the file
source, writes to a fresh folder below the shared scratch root (output and
checkpoints kept apart) and returns its output read back as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import CHANGE_OPERATIONS, normalized_operation
from tidemark.functions.timefmt import iso_instant
from tidemark.operators.changelog import meta, parsed_records
from tidemark.operators.merge import latest_per_key
from tidemark.session import is_folder, new_work_dir
from tidemark.sources.change_table import ChangeTable
from tidemark.functions.envelope import decode_payload
from tidemark.sources.records import RECORD_SCHEMA, read_records_stream
from tidemark.streaming import jobs as J
from tidemark.streaming.windows import Aggregate, SlidingWindows

RECORDS_FILE = "change_records.parquet"
RESUMED_FILE = "resumed_records.parquet"
KEPT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("op_timestamp", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("sequence", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)
STREAM_START = dt.datetime(2025, 3, 8, tzinfo=dt.timezone.utc)
TAP_SECONDS = 10.0


def stream_table(spark: SparkSession, tables_dir: str, glob: str = RECORDS_FILE, max_files: int | None = None, **kw) -> DataFrame:
    """Stream the tables that match ``glob``, be they single files or folders with many part files."""
    root = tables_dir.rstrip("/")
    folder, name = (f"{root}/{glob}", None) if is_folder(spark, f"{root}/{RECORDS_FILE}") else (root, glob)
    return read_records_stream(spark, folder, name, max_files_per_trigger=max_files, **kw)


def kept_rows_table(spark: SparkSession, root: str) -> ChangeTable:
    return ChangeTable(spark, f"{root}/table", ["id"], J.KEPT_ROW_ORDER, KEPT_SCHEMA)


def stream_to_keyed_table(
    spark: SparkSession, tables_dir: str, root: str | None = None, glob: str = RECORDS_FILE, max_files: int | None = None
) -> DataFrame:
    """The live job: parse, drop incomplete rows, upsert by id ordered by time_stamp."""
    root = root or new_work_dir(spark, "stream-upsert")
    table = kept_rows_table(spark, root)
    rows = J.kept_person_rows(parsed_records(stream_table(spark, tables_dir, glob, max_files)))
    J.wait_all(J.upsert_stream(rows, table, f"{root}/_checkpoints/upsert"))
    return table.read().select("id", "name", "gender", "time_stamp", "operation")


def stream_restart_equivalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after a stop and restart between two tables of records, compared with a run without a stop.

    An id that only one run has would be listed with ``same_as_uninterrupted`` false.
    """
    root, both = new_work_dir(spark, "stream-restart"), f"{{{RECORDS_FILE},{RESUMED_FILE}}}"
    once = stream_to_keyed_table(spark, tables_dir, f"{root}/once", both)
    first = stream_to_keyed_table(spark, tables_dir, f"{root}/restarted", RECORDS_FILE)
    first.write.parquet(f"{root}/at_stop")
    restarted = stream_to_keyed_table(spark, tables_dir, f"{root}/restarted", both)

    row = F.struct("name", "gender", "time_stamp", "operation")
    runs = restarted.select("id", row.alias("row")).join(once.select("id", row.alias("other")), "id", "full_outer")
    stopped = spark.read.schema(first.schema).parquet(f"{root}/at_stop").select("id", row.alias("before"))
    return runs.join(stopped, "id", "left").select(
        "id",
        "row.*",
        (~F.col("row").eqNullSafe(F.col("before"))).alias("changed_after_restart"),
        F.col("row").eqNullSafe(F.col("other")).alias("same_as_uninterrupted"),
    )


def change_log_table(spark: SparkSession, root: str) -> ChangeTable:
    return ChangeTable(spark, f"{root}/table", ["id"], ["changed_at", "sequence", "shard"], CHANGE_SCHEMA)


def cdc_stream_apply(
    spark: SparkSession, tables_dir: str, root: str | None = None, glob: str = RECORDS_FILE, max_files: int | None = None
) -> DataFrame:
    """The person change-log apply as a restartable stream; ignored records quarantined."""
    root = root or new_work_dir(spark, "stream-cdc")
    table = change_log_table(spark, root)
    query = J.apply_change_log_stream(stream_table(spark, tables_dir, glob, max_files), table, f"{root}/quarantine", f"{root}/_checkpoints/cdc")
    J.wait_all(query)
    return table.read().select("id", "name", "gender", "time_stamp", "changed_at")


def stream_console_tap(spark: SparkSession, tables_dir: str, seconds: float = TAP_SECONDS) -> DataFrame:
    """The parsed, filtered stream shown on a second sink beside the main job, then stopped."""
    root = new_work_dir(spark, "stream-tap")
    table = kept_rows_table(spark, root)
    rows = J.kept_person_rows(parsed_records(stream_table(spark, tables_dir)))
    main = J.upsert_stream(rows, table, f"{root}/_checkpoints/upsert")
    shown = rows.select("id", "name", "gender", "time_stamp", "operation")
    J.tap(shown, seconds, f"{root}/shown", f"{root}/_checkpoints/tap")
    J.wait_all(main)
    return spark.read.schema(shown.schema).parquet(f"{root}/shown")


def raw_stream_archive(
    spark: SparkSession, tables_dir: str, root: str | None = None, glob: str = RECORDS_FILE, max_files: int | None = None
) -> DataFrame:
    """Every payload archived unparsed as JSON lines with one text field, ``record``."""
    root = root or new_work_dir(spark, "archive")
    J.wait_all(J.archive_raw(stream_table(spark, tables_dir, glob, max_files), f"{root}/archive", f"{root}/_checkpoints/archive"))
    return spark.read.schema("record string").json(f"{root}/archive")


def replay_archive(archive: DataFrame) -> DataFrame:
    """The live job's keyed table rebuilt from archived record texts."""
    rows = J.kept_person_rows(J.parse_text_records(archive, "record"))
    order = [F.col(c) for c in J.KEPT_ROW_ORDER]
    return latest_per_key(rows, "id", order).select("id", "name", "gender", "time_stamp", "operation")


def archive_replay_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the records as text first, then rebuild the keyed table from the archive alone."""
    root = new_work_dir(spark, "archive-replay")
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/{RECORDS_FILE}")
    records.select(decode_payload(F.col("data")).alias("record")).write.json(f"{root}/archive")
    return replay_archive(spark.read.schema("record string").json(f"{root}/archive"))


def drop_redelivered_records(
    spark: SparkSession, tables_dir: str, root: str | None = None, glob: str = RECORDS_FILE, max_files: int | None = None
) -> DataFrame:
    """Each (shard, sequence) record once, however often the stream delivered it."""
    root = root or new_work_dir(spark, "dedupe")
    J.wait_all(J.drop_redelivered(stream_table(spark, tables_dir, glob, max_files), f"{root}/records", f"{root}/_checkpoints/dedupe"))
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{root}/records")


def stream_from_latest(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = STREAM_START,
    root: str | None = None,
    glob: str = RECORDS_FILE,
    max_files: int | None = None,
) -> DataFrame:
    """Records that arrived after ``start``; the start is fixed at first run and kept on restart."""
    root = root or new_work_dir(spark, "from-start")
    stream = stream_table(spark, tables_dir, glob, max_files, start=start, start_marker=f"{root}/_checkpoints/start_position")
    J.wait_all(J.to_files(stream.select("sequence", "shard", "arrival_ts"), f"{root}/records", f"{root}/_checkpoints/stream"))
    return spark.read.schema("sequence bigint, shard int, arrival_ts timestamp").parquet(f"{root}/records")


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every micro-batch of the change stream."""
    root = new_work_dir(spark, "batch-counts")
    J.wait_all(J.count_batches(stream_table(spark, tables_dir), f"{root}/counts", f"{root}/_checkpoints/counts"))
    return spark.read.parquet(f"{root}/counts").select("batch_id", "rows")


def person_change_stream(records: DataFrame) -> DataFrame:
    """Streamed public.person data changes with a valid operation and change time."""
    parsed = parsed_records(records)
    op = normalized_operation(meta("operation"))
    ts = iso_instant(meta("timestamp"))
    return parsed.filter(
        (meta("schema-name") == "public")
        & (meta("table-name") == "person")
        & (meta("record-type") == "data")
        & op.isin(*CHANGE_OPERATIONS)
        & ts.isNotNull()
    ).select("sequence", "shard", op.alias("operation"), ts.alias("changed_at"))


def stream_window_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person changes per operation in 10-minute windows of change time, late records counted."""
    root, ten_minutes = new_work_dir(spark, "windows"), dt.timedelta(minutes=10)
    windows = SlidingWindows(f"{root}/windows", ten_minutes, ten_minutes, [Aggregate("changes", "count")], ["operation"])
    J.wait_all(windows.follow(person_change_stream(stream_table(spark, tables_dir)), "changed_at", f"{root}/_checkpoints/w"))
    return windows.read(spark)


KNOWN_PERSON_FIELDS = ("id", "name", "gender", "time_stamp")


def evolve_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person changes stored with new columns for data fields the job had not seen.

    Returns each live person's latest row with every field seen so far; fields
    that appeared later read null for rows written before them.
    """
    root = new_work_dir(spark, "evolve")
    parsed = parsed_records(stream_table(spark, tables_dir), data_type=T.MapType(T.StringType(), T.StringType()))
    op = normalized_operation(meta("operation"))
    ts = iso_instant(meta("timestamp"))
    changes = parsed.filter(
        (meta("schema-name") == "public")
        & (meta("table-name") == "person")
        & (meta("record-type") == "data")
        & op.isin(*CHANGE_OPERATIONS)
        & ts.isNotNull()
    ).select(
        "sequence",
        "shard",
        F.when(F.col("data")["id"].rlike(r"^-?[0-9]+$"), F.col("data")["id"].try_cast("int")).alias("id"),
        *[F.col("data")[f].alias(f) for f in KNOWN_PERSON_FIELDS if f != "id"],
        op.alias("operation"),
        ts.alias("changed_at"),
        F.col("data").alias("fields"),
    ).filter(F.col("id").isNotNull())
    J.wait_all(J.evolving_stream(changes, f"{root}/changes", f"{root}/_checkpoints/evolve", KNOWN_PERSON_FIELDS))
    stored = spark.read.option("mergeSchema", "true").parquet(f"{root}/changes").drop("batch")
    latest = latest_per_key(stored, "id", [F.col("changed_at"), F.col("sequence"), F.col("shard")])
    return latest.filter(F.col("operation") != "delete").drop("sequence", "shard")
