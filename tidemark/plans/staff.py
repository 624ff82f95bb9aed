"""Jobs over the staff table's batch log (``staff_batches``).

The staff table is keyed on ``id`` (exact text) with ordering field ``age``.
Its history is derived from the batch log once and stored as a
``VersionedTable``; the time-travel jobs read that stored history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import commits as C
from tidemark.operators import history as H
from tidemark.operators.evolution import alter
from tidemark.operators.quality import duplicate_key_flag
from tidemark.session import new_work_dir
from tidemark.functions.timefmt import day_stamp
from tidemark.sources.catalog import register_path, sql_over_snapshot
from tidemark.sources.commit_writer import write_log
from tidemark.sources.tables import load
from tidemark.sources.versioned import VersionedTable

KEY = "id"
VALUES = ("name", "age", "salary", "pincode")
STAFF_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("pincode", T.IntegerType()),
    ]
)
OUT = [KEY, *VALUES, C.COMMIT]

# Parameters of the published jobs (commit stamps are yyyyMMddHHmmssSSS).
AS_OF = "20250303235959999"
RANGE_BEGIN = "20250305000000000"
RANGE_END = "20250310000000000"
DIFF_OLD = "20250305235959999"
RESTORE_POINT = "20250305235959999"
RESTORE_COMMIT = "20250316000000000"
BAD_BATCH_BY = "20250311235959999"
KEEP_FROM = "20250310000000000"
EARLY_VERSION = "20250302235959999"
SNAPSHOT_BEFORE = "20250308000000000"
ALTER_COMMIT = "20250316000000000"
COMMIT_DAY = "2025-03-03"
ROWS_PER_FILE = 10_000


def staff_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "staff_batches")


def stored_history(batches: DataFrame, name: str, upto: str | None = None) -> tuple[VersionedTable, DataFrame]:
    """The staff history of a batch log, up to a commit, as a versioned table; and the list of its commits.

    The log is scanned once and reduced to one event per commit and key. The events are stored beside
    the history, which is derived from them.
    """
    spark = batches.sparkSession
    table = VersionedTable(spark, new_work_dir(spark, name), [KEY], STAFF_SCHEMA)
    events = C.log_events(batches, VALUES, upto=upto)
    events.write.parquet(f"{table.root}/events")
    events = spark.read.schema(events.schema).parquet(f"{table.root}/events")
    table.write_history(C.version_history(events, VALUES))
    return table, C.applied_commits(events)


def stored_table(spark: SparkSession, tables_dir: str, name: str, upto: str | None = None) -> VersionedTable:
    """The staff history of the batch log as a versioned table."""
    return stored_history(staff_batches(spark, tables_dir), name, upto)[0]


def as_of_snapshot(spark: SparkSession, tables_dir: str, upto: str = AS_OF) -> DataFrame:
    """The staff table as it stood after the last commit at or before ``upto``."""
    table = stored_table(spark, tables_dir, "staff-as-of", upto)
    return table.read(upto=upto).select(*OUT)


def incremental_read(spark: SparkSession, tables_dir: str, begin: str = RANGE_BEGIN, end: str = RANGE_END) -> DataFrame:
    """Latest state of every key changed by commits in ``(begin, end]``, deletions marked."""
    table = stored_table(spark, tables_dir, "staff-incremental", end)
    return H.incremental(table.history(), KEY, begin, end).select(KEY, "deleted", *VALUES, C.COMMIT)


def change_feed(spark: SparkSession, tables_dir: str, begin: str = RANGE_BEGIN, end: str = RANGE_END) -> DataFrame:
    """Each change in ``(begin, end]`` with its kind and before/after images."""
    table = stored_table(spark, tables_dir, "staff-feed", end)
    return H.change_feed(table.history(), KEY, VALUES, begin, end)


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every key with the commit range in which it was valid."""
    table = stored_table(spark, tables_dir, "staff-audit")
    return H.audit_trail(table.history(), KEY, VALUES)


def version_diff(spark: SparkSession, tables_dir: str, old: str = DIFF_OLD) -> DataFrame:
    """Keys added, removed or changed between the version at ``old`` and now."""
    table = stored_table(spark, tables_dir, "staff-diff")
    return H.diff(table.read(upto=old), table.read(), KEY, VALUES)


def version_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows, total salary and mean age after every applied commit."""
    table, commits = stored_history(staff_batches(spark, tables_dir), "staff-trend")
    return H.trend(table.history(), commits, KEY, "salary", "age")


def restore_version(spark: SparkSession, tables_dir: str, to: str = RESTORE_POINT, commit: str = RESTORE_COMMIT) -> DataFrame:
    """Bring the table back to its state at ``to`` by appending a compensating commit."""
    table = stored_table(spark, tables_dir, "staff-restore")
    table.append_commit(commit, H.restore_changes(table.history(), KEY, VALUES, to))
    return table.read().select(*OUT)


def undo_bad_batch(spark: SparkSession, tables_dir: str, upto: str = BAD_BATCH_BY, commit: str = RESTORE_COMMIT) -> DataFrame:
    """Undo the last upsert at or before ``upto`` by a new commit, keeping what all other batches wrote.

    The rows to arrive at come from the history that the log gives without that batch.
    """
    table, commits = stored_history(staff_batches(spark, tables_dir), "staff-undo")
    bad = commits.where((F.col("action") == "upsert") & (F.col("commit_time") <= upto)).agg(F.max("commit_time")).first()[0]
    if bad is not None:
        others = spark.read.parquet(f"{table.root}/events").where(F.col(C.COMMIT) != bad)
        table.append_commit(commit, H.compensation(table.read(), H.as_of(C.version_history(others, VALUES), KEY), KEY, VALUES))
    return table.read().select(*OUT)


def expire_history(spark: SparkSession, tables_dir: str, keep_from: str = KEEP_FROM) -> DataFrame:
    """Remove the versions that no read at or after ``keep_from`` needs; return what is kept."""
    table = stored_table(spark, tables_dir, "staff-expire")
    table.expire(keep_from)
    return table.history().select(KEY, C.COMMIT, "deleted", *VALUES)


def read_old_version_new_schema(spark: SparkSession, tables_dir: str, upto: str = EARLY_VERSION) -> DataFrame:
    """An early version read under the newest schema; later columns read as null.

    Each commit's versions are stored with only the columns its batch carried,
    so old files really lack the newer columns; the read supplies the newest
    schema and Parquet fills what a file lacks with nulls.
    """
    batches = staff_batches(spark, tables_dir).where(F.col("commit_time") <= upto)
    full = stored_table(spark, tables_dir, "staff-all-columns", upto)
    table = VersionedTable(spark, new_work_dir(spark, "staff-schemas"), [KEY], STAFF_SCHEMA)
    # One row per commit: which columns its batch carried (metadata, a few rows).
    carried_by_commit: dict[str, list[str]] = {}
    for r in C.batch_log(batches, key_checks=False).select("commit_time", "batch_columns").collect():
        carried_by_commit.setdefault(r.batch_columns, []).append(r.commit_time)
    for cols, commits in sorted(carried_by_commit.items()):
        names = [c for c in VALUES if c in cols.split(",")]
        # Partition pruning: only the folders of these commits are read.
        part = full.history().filter(F.col(C.COMMIT).isin(commits))
        table.write_history(part, columns=names)
    return table.read(upto=upto).select(*OUT)


def precombine_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per batch and key: greatest age (nulls lowest), then greatest row_no."""
    rows = staff_batches(spark, tables_dir).filter((F.col("action") != "delete") & F.col(KEY).isNotNull())
    return C.precombine(rows.select("batch_id", KEY, "row_no", "name", "age"), ["batch_id", KEY])


def keyed_upsert_event_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, upsert and delete where a stored row yields only to an equal or greater age."""
    return C.event_order_table(staff_batches(spark, tables_dir), VALUES)


def keyed_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and insert batches; an insert never updates a stored key."""
    return C.insert_only_table(staff_batches(spark, tables_dir), VALUES)


def bulk_insert_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load batch plus every bulk-insert row appended unchecked, duplicates flagged."""
    batches = staff_batches(spark, tables_dir)
    base = C.latest_load(batches, VALUES, refuse_null_keys=False)
    bulk = (
        C.carried(batches, VALUES)
        .filter(F.col("action") == "bulk_insert")
        .select(KEY, *VALUES, F.col("commit_time").alias(C.COMMIT))
    )
    return duplicate_key_flag(base.unionByName(bulk), [KEY]).select(*OUT, "duplicate_key")


def _snapshot_commit(commits: DataFrame, before: str) -> str | None:
    return commits.filter(F.col("commit_time") < F.lit(before)).agg(F.max("commit_time")).first()[0]


def merge_on_read_snapshot(spark: SparkSession, tables_dir: str, before: str = SNAPSHOT_BEFORE) -> DataFrame:
    """Snapshot at the last commit before ``before``; later commits merged at read time."""
    table, commits = stored_history(staff_batches(spark, tables_dir), "staff-mor")
    snap = _snapshot_commit(commits, before)
    if snap is not None:
        table.write_snapshot(snap)
    return table.read().select(*OUT)


def compact_table(spark: SparkSession, tables_dir: str, before: str = SNAPSHOT_BEFORE) -> DataFrame:
    """Fold the commits pending after the snapshot into a new snapshot and read it."""
    table, commits = stored_history(staff_batches(spark, tables_dir), "staff-compact")
    snap = _snapshot_commit(commits, before)
    if snap is not None:
        table.write_snapshot(snap)
    last = table.compact()
    if last is None:
        return spark.createDataFrame([], table.snapshot_schema).select(*OUT)
    return table.read_snapshot(last).select(*OUT)


def cluster(df: DataFrame, path: str, by: str, rows_per_file: int) -> None:
    """Rewrite ``df`` into files sorted by ``by`` with disjoint ranges, at most ``rows_per_file`` rows each."""
    (
        df.repartitionByRange(F.col(by))
        .sortWithinPartitions(by)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .parquet(path)
    )


def cluster_files(spark: SparkSession, tables_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The current staff table rewritten into id-sorted files of bounded size."""
    table = stored_table(spark, tables_dir, "staff-cluster")
    path = f"{table.root}/clustered"
    cluster(table.read().select(*OUT), path, KEY, rows_per_file)
    return spark.read.parquet(path).select(*OUT)


def batch_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: row count, null, padded and repeated keys, and whether it is refused."""
    log = C.batch_log(staff_batches(spark, tables_dir))
    return log.select(
        "batch_id", "commit_time", "action", "row_count", "null_ids", "padded_ids", "repeated_ids", "rejected"
    )


def evolve_alter_columns(spark: SparkSession, tables_dir: str, commit: str = ALTER_COMMIT) -> DataFrame:
    """Drop pincode, rename name to full_name and widen age, as one new commit.

    The loaded version and the altered version are stored as separate commit
    folders, each with its own schema, so the old version stays readable as
    it was.
    """
    batches = staff_batches(spark, tables_dir)
    loaded = C.latest_load(batches, VALUES, refuse_null_keys=False)
    root = new_work_dir(spark, "staff-alter")
    first = loaded.select(C.COMMIT).limit(1).collect()
    if first:
        loaded.drop(C.COMMIT).write.parquet(f"{root}/commits/{C.COMMIT}={first[0][0]}")
    altered = alter(
        loaded.drop(C.COMMIT), keys=[KEY], drop=["pincode"], rename={"name": "full_name"}, widen={"age": T.LongType()}
    )
    path = f"{root}/commits/{C.COMMIT}={commit}"
    altered.write.parquet(path)
    return spark.read.parquet(path).select(KEY, "full_name", "age", "salary", F.lit(commit).alias(C.COMMIT))


def keyed_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or replace the staff table from its load batch and register it in the catalog."""
    rows = C.latest_load(staff_batches(spark, tables_dir), VALUES)
    path = f"{new_work_dir(spark, 'staff-load')}/table"
    rows.write.mode("overwrite").parquet(path)
    name = "tidemark.staff"
    register_path(spark, path, name)
    return spark.table(name).select(*OUT)


def keyed_batch_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch applied in commit order, the table written and checked after each commit."""
    root = new_work_dir(spark, "staff-commits")
    final, report = write_log(spark, staff_batches(spark, tables_dir), root, KEY, STAFF_SCHEMA, "tidemark.staff_commits")
    spark.createDataFrame(report.rejected, "batch_id bigint, commit_time string, action string").write.parquet(
        f"{root}/rejected_batches"
    )
    return final.select(*OUT)


def commit_day_rows(spark: SparkSession, tables_dir: str, day: str = COMMIT_DAY) -> DataFrame:
    """Current rows whose last write was committed on ``day`` (yyyy-MM-dd).

    The day is validated, then passed to SQL as a bound parameter.
    """
    current = C.final_table(staff_batches(spark, tables_dir), VALUES)
    return sql_over_snapshot(
        spark, current, "SELECT * FROM {snapshot} WHERE startswith(_commit_time, :day)", {"day": day_stamp(day)}
    ).select(*OUT)


def _carried_sql(col: str) -> str:
    return f"CASE WHEN list_contains(string_split(batch_columns, ','), '{col}') THEN {col} END AS {col}"


# SQL stating the expected result (DuckDB dialect), for the jobs a single query can describe.
PRECOMBINE_LATEST_SQL = """
SELECT batch_id, id, row_no, name, age FROM (
  SELECT batch_id, id, row_no, name, age,
         row_number() OVER (PARTITION BY batch_id, id ORDER BY age DESC NULLS LAST, row_no DESC) AS rn
  FROM staff_batches WHERE action <> 'delete' AND id IS NOT NULL)
WHERE rn = 1
"""

BATCH_VALIDATION_SQL = """
WITH per_key AS (
  SELECT batch_id, id, count(*) AS n FROM staff_batches WHERE id IS NOT NULL GROUP BY batch_id, id),
repeated AS (SELECT batch_id, count(*) AS repeated_ids FROM per_key WHERE n > 1 GROUP BY batch_id)
SELECT b.batch_id, min(commit_time) AS commit_time, min(action) AS action, count(*) AS row_count,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND id <> trim(id)) AS padded_ids,
       coalesce(any_value(r.repeated_ids), 0) AS repeated_ids,
       count(*) FILTER (WHERE id IS NULL) > 0 AS rejected
FROM staff_batches b LEFT JOIN repeated r USING (batch_id)
GROUP BY b.batch_id
"""

_CARRIED = ", ".join(_carried_sql(c) for c in VALUES)
_LOAD_SQL = f"""
WITH loads AS (
  SELECT batch_id, min(commit_time) AS commit_time, count(*) FILTER (WHERE id IS NULL) AS nulls
  FROM staff_batches WHERE action = 'load' GROUP BY batch_id),
chosen AS (SELECT batch_id, commit_time FROM loads
           WHERE commit_time = (SELECT max(commit_time) FROM loads) __REFUSE__),
carried AS (SELECT batch_id, row_no, id, {_CARRIED} FROM staff_batches),
ranked AS (
  SELECT c.*, k.commit_time AS _commit_time,
         row_number() OVER (PARTITION BY c.id ORDER BY c.age DESC NULLS LAST, c.row_no DESC) AS rn
  FROM carried c JOIN chosen k USING (batch_id)),
loaded AS (SELECT id, name, age, salary, pincode, _commit_time FROM ranked WHERE rn = 1)
"""

INITIAL_LOAD_SQL = _LOAD_SQL.replace("__REFUSE__", "AND nulls = 0") + "SELECT * FROM loaded"

BULK_INSERT_APPEND_SQL = (
    _LOAD_SQL.replace("__REFUSE__", "")
    + f""",
bulk AS (
  SELECT id, name, age, salary, pincode, commit_time AS _commit_time
  FROM (SELECT id, commit_time, action, {_CARRIED} FROM staff_batches) WHERE action = 'bulk_insert'),
all_rows AS (SELECT * FROM loaded UNION ALL SELECT * FROM bulk),
repeated AS (SELECT id FROM all_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT a.*, a.id IS NOT NULL AND a.id IN (SELECT id FROM repeated) AS duplicate_key FROM all_rows a
"""
)


def staff_key_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staff key: versions written, removals, first and last commit, and whether it is live now."""
    table = stored_table(spark, tables_dir, "staff-lifecycle")
    h = table.history()
    last = F.max(F.struct(C.COMMIT, "deleted"))
    return h.groupBy(KEY).agg(
        F.count_if(~F.col("deleted")).alias("versions"),
        F.count_if(F.col("deleted")).alias("removals"),
        F.min(C.COMMIT).alias("first_commit"),
        F.max(C.COMMIT).alias("last_commit"),
        (~last["deleted"]).alias("live"),
    )

_APPLIED_SQL = """
WITH log AS (
  SELECT batch_id, min(commit_time) AS commit_time, min(action) AS action,
         count(*) FILTER (WHERE id IS NULL) AS nulls
  FROM staff_batches GROUP BY batch_id),
applied AS (SELECT * FROM log WHERE nulls = 0 AND action IN ({actions})),
last_load AS (SELECT coalesce(max(commit_time), '') AS t FROM applied WHERE action = 'load'),
carried AS (SELECT batch_id, row_no, id, {carried} FROM staff_batches),
rows AS (
  SELECT c.*, a.commit_time, a.action FROM carried c JOIN applied a USING (batch_id)
  WHERE a.commit_time >= (SELECT t FROM last_load)),
pre AS (
  SELECT *, row_number() OVER (PARTITION BY commit_time, id ORDER BY age DESC NULLS LAST, row_no DESC) AS rn
  FROM rows)
"""

INSERT_ONLY_SQL = _APPLIED_SQL.format(actions="'load', 'insert'", carried=_CARRIED) + """
SELECT id, name, age, salary, pincode, commit_time AS _commit_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY commit_time) AS first_write FROM pre WHERE rn = 1)
WHERE first_write = 1
"""

EVENT_ORDER_SQL = _APPLIED_SQL.format(actions="'load', 'upsert', 'delete'", carried=_CARRIED) + """,
last_delete AS (SELECT id, max(commit_time) AS t FROM rows WHERE action = 'delete' GROUP BY id)
SELECT id, name, age, salary, pincode, commit_time AS _commit_time FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.id ORDER BY p.age DESC NULLS LAST, p.commit_time DESC) AS best
  FROM pre p LEFT JOIN last_delete d USING (id)
  WHERE p.rn = 1 AND p.action <> 'delete' AND (d.t IS NULL OR p.commit_time > d.t))
WHERE best = 1
"""
