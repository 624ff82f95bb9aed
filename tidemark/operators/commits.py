"""Batch writes to a keyed table, settled without replaying them one by one.

Input is a log of batches: every row carries ``batch_id``, ``commit_time``
(fixed-width text that orders the commits), ``action``, ``batch_columns``
(the columns the batch carries), ``row_no``, the key and the values.

Actions: ``load`` empties the table then adds the batch; ``upsert`` replaces
stored rows with a batch key and adds the rest; ``insert`` adds only keys not
stored; ``bulk_insert`` appends every row unchecked; ``delete`` removes the
batch keys. A batch holding a null key is rejected whole. Except in
``bulk_insert`` a batch first keeps one row per key (see ``precombine``).

The effect of every commit is derived declaratively: rows are reduced to one
event per (commit, key), and per-key windows over those events (at most one
per commit) decide what each commit did. The history of row versions built
here is what the time-travel queries in ``tidemark.operators.history`` read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.merge import latest_per_key

COMMIT = "_commit_time"
KEYED_ACTIONS = ("load", "upsert", "delete")
ALL_ACTIONS = ("load", "upsert", "insert", "bulk_insert", "delete")


def batch_log(batches: DataFrame, key: str = "id", key_checks: bool = True) -> DataFrame:
    """One row per batch: commit, action, carried columns and key checks.

    Where rows of a batch disagree on commit_time, action or batch_columns the
    least value is taken.
    """
    k = F.col(key)
    log = batches.groupBy("batch_id").agg(
        F.min("commit_time").alias("commit_time"),
        F.min("action").alias("action"),
        F.min("batch_columns").alias("batch_columns"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(k.isNull()).alias("null_ids"),
        F.count_if(k.isNotNull() & (k != F.regexp_replace(k, r"^\s+|\s+$", ""))).alias("padded_ids"),
    )
    log = log.withColumn("rejected", F.col("null_ids") > 0)
    if not key_checks:
        return log
    per_key = batches.groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("n"))
    repeated = per_key.filter(k.isNotNull() & (F.col("n") > 1)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("repeated_ids")
    )
    return log.join(repeated, "batch_id", "left").withColumn(
        "repeated_ids", F.coalesce("repeated_ids", F.lit(0)).cast("bigint")
    )


def carried(batches: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Null the value columns a batch does not carry (not named in batch_columns)."""
    names = F.split("batch_columns", ",")
    return batches.withColumns({c: F.when(F.array_contains(names, c), F.col(c)) for c in value_cols})


def accepted_commits(batches: DataFrame, actions: Sequence[str] = ALL_ACTIONS, key: str = "id") -> DataFrame:
    """Batches that are applied: no null key and an action in ``actions``.

    One small row per batch, with ``last_load``: the latest load commit overall.
    """
    log = batch_log(batches, key, key_checks=False).filter(~F.col("rejected") & F.col("action").isin(*actions))
    last_load = log.filter(F.col("action") == "load").agg(F.max("commit_time")).scalar()
    return log.select("batch_id", "commit_time", "action", last_load.alias("last_load"))


def precombine(rows: DataFrame, group: Sequence[str], order_col: str = "age", tie_col: str = "row_no") -> DataFrame:
    """One row per ``group``: greatest ``order_col`` (nulls lowest), then greatest ``tie_col``."""
    return latest_per_key(rows, group, [F.col(order_col), F.col(tie_col)])


def commit_rows(
    batches: DataFrame,
    value_cols: Sequence[str],
    actions: Sequence[str] = ALL_ACTIONS,
    key: str = "id",
    since_last_load: bool = True,
) -> DataFrame:
    """Rows of applied batches with their commit and action.

    With ``since_last_load`` only commits from the latest load on are kept:
    that load emptied the table, so nothing earlier can survive it.
    """
    commits = accepted_commits(batches, actions, key)
    if since_last_load:
        commits = commits.filter(F.col("last_load").isNull() | (F.col("commit_time") >= F.col("last_load")))
    rows = carried(batches, value_cols).select("batch_id", "row_no", key, *value_cols)
    # The commit list holds one row per batch; adaptive execution broadcasts it
    # once its measured size is small and keeps a shuffle join otherwise.
    return rows.join(commits.select("batch_id", F.col("commit_time").alias(COMMIT), "action"), "batch_id")


def keyed_events(rows: DataFrame, value_cols: Sequence[str], key: str = "id", order_col: str = "age") -> DataFrame:
    """One event per (commit, key), from a single aggregation over the batch rows.

    A write (load, upsert, insert) carries its precombined row: greatest
    ``order_col``, nulls lowest, then greatest ``row_no``. Deletes and bulk
    inserts carry only the key; bulk-insert rows themselves are kept apart
    (see ``final_table``).
    """
    packed = F.struct(F.col(order_col).alias("__o0"), F.col("row_no").alias("__o1"), *[F.col(c) for c in value_cols])
    ev = rows.groupBy(COMMIT, "action", key).agg(F.max(packed).alias("__w"))
    is_write = F.col("action").isin("load", "upsert", "insert")
    return ev.select(COMMIT, "action", key, *[F.when(is_write, F.col("__w")[c]).alias(c) for c in value_cols])


def log_events(batches: DataFrame, value_cols: Sequence[str], key: str = "id", order_col: str = "age", upto: str | None = None) -> DataFrame:
    """What the load, upsert and delete batches do to each key, one row per commit and key, from one scan.

    Commits after ``upto`` are filtered out first. A batch with a null key is still among the events,
    as its event without a key is what tells ``applied_commits`` that the batch was refused.
    """
    wanted = F.col("action").isin(*KEYED_ACTIONS)
    if upto is not None:
        wanted = wanted & (F.col("commit_time") <= upto)
    rows = carried(batches.where(wanted), value_cols)
    return keyed_events(rows.withColumnRenamed("commit_time", COMMIT), value_cols, key, order_col)


def applied_commits(events: DataFrame, key: str = "id") -> DataFrame:
    """One small row for each commit of ``log_events`` that was applied: ``commit_time`` and ``action``."""
    commits = events.groupBy(F.col(COMMIT).alias("commit_time"), "action").agg(F.max(F.col(key).isNull()).alias("refused"))
    return commits.where("NOT refused").drop("refused")


def version_history(events: DataFrame, value_cols: Sequence[str], key: str = "id") -> DataFrame:
    """Row versions written or removed by the commits of ``log_events``.

    Columns: key, ``_commit_time``, ``deleted`` and the value columns (null
    for removals). A delete of a key that is absent at the time is no version;
    a load removes the live keys it does not write. The events are read twice,
    the second time only for the list of commits: store them first.
    """
    w_commit = Window.orderBy(F.desc("commit_time")).rowsBetween(Window.unboundedPreceding, -1)
    next_load = applied_commits(events, key).select(
        F.col("commit_time").alias(COMMIT),
        F.min(F.when(F.col("action") == "load", F.col("commit_time"))).over(w_commit).alias("next_load"),
    )
    w = Window.partitionBy(key).orderBy(COMMIT)
    ev = events.join(next_load, COMMIT).select(
        "*",
        F.lead(COMMIT).over(w).alias("next_commit"),
        F.lag("action").over(w).alias("prev_action"),
        F.lag("next_load").over(w).alias("prev_next_load"),
    )
    is_write = F.col("action") != "delete"
    ends_at_load = is_write & F.col("next_load").isNotNull() & (F.col("next_commit").isNull() | (F.col("next_load") < F.col("next_commit")))
    removes = ~is_write & F.coalesce(F.col("prev_action") != "delete", F.lit(False)) & (F.col("prev_next_load").isNull() | (F.col("prev_next_load") > F.col(COMMIT)))

    def version(at: Column, deleted: bool) -> Column:
        values = (F.lit(None).cast(events.schema[c].dataType) if deleted else F.col(c) for c in value_cols)
        return F.struct(at.alias(COMMIT), F.lit(deleted).alias("deleted"), *(v.alias(c) for v, c in zip(values, value_cols)))

    # An event writes a version, removes one, or does nothing; a load may later end what it wrote.
    versions = F.array(F.when(is_write, version(F.col(COMMIT), False)), F.when(ends_at_load, version(F.col("next_load"), True)), F.when(removes, version(F.col(COMMIT), True)))
    return ev.select(key, F.inline(F.array_compact(versions)))


def final_table(batches: DataFrame, value_cols: Sequence[str], key: str = "id", order_col: str = "age") -> DataFrame:
    """The table after every batch of every action, rows stamped with their commit.

    After ``bulk_insert`` a key may occur more than once; an upsert or delete
    of that key then replaces or removes all its rows.
    """
    rows = commit_rows(batches, value_cols, ALL_ACTIONS, key)
    all_events = keyed_events(rows, value_cols, key, order_col)
    bulk = rows.filter(F.col("action") == "bulk_insert").drop("batch_id", "row_no")

    packed = F.struct(COMMIT, "action", *value_cols)
    resets = all_events.filter(F.col("action").isin("load", "upsert", "delete"))
    last_reset = resets.groupBy(key).agg(F.max(packed).alias("reset"))
    after = all_events.join(last_reset, key, "left").filter(
        F.col("reset").isNull() | (F.col(COMMIT) > F.col("reset")[COMMIT])
    )
    first_after = after.groupBy(key).agg(F.min(packed).alias("first"), F.first("reset").alias("reset"))

    kept_reset = last_reset.filter(F.col("reset")["action"] != "delete").select(
        key, *[F.col("reset")[c].alias(c) for c in (COMMIT, *value_cols)]
    )
    inserted = first_after.filter(
        (F.col("first")["action"] == "insert")
        & (F.col("reset").isNull() | (F.col("reset")["action"] == "delete"))
    ).select(key, *[F.col("first")[c].alias(c) for c in (COMMIT, *value_cols)])
    appended = (
        bulk.join(last_reset.select(key, F.col("reset")[COMMIT].alias("reset_commit")), key, "left")
        .filter(F.col("reset_commit").isNull() | (F.col(COMMIT) > F.col("reset_commit")))
        .select(key, COMMIT, *value_cols)
    )
    return kept_reset.unionByName(inserted).unionByName(appended).select(key, *value_cols, COMMIT)


def event_order_table(batches: DataFrame, value_cols: Sequence[str], key: str = "id", order_col: str = "age") -> DataFrame:
    """Load/upsert/delete where a stored row yields only to an equal or greater ordering value.

    Since the last delete of a key, the surviving row is the write with the
    greatest ordering value (nulls lowest), ties going to the later commit.
    """
    rows = commit_rows(batches, value_cols, KEYED_ACTIONS, key)
    events = keyed_events(rows, value_cols, key, order_col)
    w = Window.partitionBy(key)
    last_delete = F.max(F.when(F.col("action") == "delete", F.col(COMMIT))).over(w)
    writes = events.withColumn("__ld", last_delete).filter(
        (F.col("action") != "delete") & (F.col("__ld").isNull() | (F.col(COMMIT) > F.col("__ld")))
    )
    return latest_per_key(writes.select(key, COMMIT, *value_cols), key, [F.col(order_col), F.col(COMMIT)]).select(
        key, *value_cols, COMMIT
    )


def insert_only_table(batches: DataFrame, value_cols: Sequence[str], key: str = "id", order_col: str = "age") -> DataFrame:
    """Load and insert batches: the first commit to add a key keeps it."""
    rows = commit_rows(batches, value_cols, ("load", "insert"), key)
    events = keyed_events(rows, value_cols, key, order_col)
    return latest_per_key(events.select(key, COMMIT, *value_cols), key, [F.col(COMMIT)], mode="min").select(
        key, *value_cols, COMMIT
    )


def latest_load(
    batches: DataFrame, value_cols: Sequence[str], key: str = "id", order_col: str = "age", refuse_null_keys: bool = True
) -> DataFrame:
    """The latest load batch, one row per key, stamped with its commit.

    With ``refuse_null_keys`` a load holding a null key fails and gives no
    rows; without it, null keys form one group like any other key.
    """
    log = batch_log(batches, key, key_checks=False).filter(F.col("action") == "load")
    newest = log.filter(F.col("commit_time") == log.agg(F.max("commit_time")).scalar())
    if refuse_null_keys:
        newest = newest.filter(~F.col("rejected"))
    rows = carried(batches, value_cols).select("batch_id", "row_no", key, *value_cols).join(
        newest.select("batch_id", F.col("commit_time").alias(COMMIT)), "batch_id"
    )
    return precombine(rows.drop("batch_id"), [key], order_col).select(key, *value_cols, COMMIT)
