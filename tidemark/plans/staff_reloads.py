"""Jobs over the staff table's whole log: its batches (``staff_batches``) and its full reloads (``staff_reloads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import history as H
from tidemark.operators.snapshots import compare_with_snapshots
from tidemark.plans.staff import KEY, STAFF_SCHEMA, VALUES, staff_batches, stored_history
from tidemark.session import new_work_dir
from tidemark.sources.commit_writer import CommitWriter
from tidemark.sources.running_totals import RunningTotals
from tidemark.sources.tables import load

#: The last commit stamp of the day on which the table of totals is first built.
FIRST_BUILD = "20250307235959999"
#: Later than any commit stamp.
END = "9"


def staff_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches and reloads together; no two of them share a commit time."""
    return staff_batches(spark, tables_dir).unionByName(load(spark, tables_dir, "staff_reloads"))


def incremental_staff_totals(spark: SparkSession, tables_dir: str, first_build: str = FIRST_BUILD) -> DataFrame:
    """Headcount and pay per age, built once and then updated from the rows that later commits changed."""
    table, _ = stored_history(staff_log(spark, tables_dir), "staff-totals")
    totals = RunningTotals(spark, new_work_dir(spark, "age-totals"), "age", "salary")
    totals.add_changes(H.change_feed(table.history(), KEY, VALUES, "", END))
    totals.update(first_build)
    totals.update()
    return totals.read()


def history_point_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff table read from its history as of every commit, compared with the snapshot written at that commit.

    The snapshots come from applying the log commit by commit, the reads from the history alone.
    """
    log = staff_log(spark, tables_dir).where("action IN ('load', 'upsert', 'delete')")
    table, commits = stored_history(log, "staff-point-reads")
    writer = CommitWriter(spark, f"{table.root}/applied", KEY, STAFF_SCHEMA)
    writer.apply_log(log)
    return compare_with_snapshots(table.history(), commits, writer.all_versions(), KEY, VALUES)
