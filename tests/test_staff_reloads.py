from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_staff as B
from tidemark.operators import history as H
from tidemark.operators.snapshots import compare_with_snapshots
from tidemark.plans import staff, staff_reloads
from tidemark.sources.running_totals import RunningTotals

TABLES = ("staff_batches", "staff_reloads")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def replay(tables):
    return B.keyed_history(tables, TABLES)


def totals_of(hist, commits):
    """Totals per age from the rows of the last table; the last change from all versions, one by one."""
    touched, live = {}, {}
    for i, commit, deleted, values in sorted(hist, key=lambda h: h[1]):
        for row in ([live.pop(i)] if i in live else []) + ([] if deleted else [values]):
            touched[row[1]] = commit
        if not deleted:
            live[i] = values
    groups = defaultdict(list)
    for values in live.values():
        groups[values[1]].append(values[2])
    out = {}
    for age, pay in groups.items():
        known = [p for p in pay if p is not None]
        out[age] = (len(pay), pytest.approx(sum(known), rel=1e-9) if known else None, touched[age])
    return out


def test_totals_match_a_rebuild(spark, tables, replay):
    got = {r.age: tuple(r[1:]) for r in staff_reloads.incremental_staff_totals(spark, tables).collect()}
    assert got == totals_of(*replay)


def test_any_split_of_the_updates_gives_the_same_totals(spark, data_root, tmp_path):
    table, commits = staff.stored_history(staff_reloads.staff_log(spark, f"{data_root}/sf0.01"), "staff-splits")
    stamps = sorted(r.commit_time for r in commits.collect())
    feed = H.change_feed(table.history(), "id", staff.VALUES, "", staff_reloads.END)
    results = []
    for n, points in enumerate([[], stamps, stamps[1::3]]):
        totals = RunningTotals(spark, str(tmp_path / str(n)), "age", "salary")
        assert totals.read() is None
        totals.add_changes(feed)
        for point in [*points, None, None]:
            totals.update(point)
        results.append(sorted(map(tuple, totals.read().collect()), key=str))
    assert results[0] == results[1] == results[2]


def test_every_commit_reads_as_its_snapshot(spark, tables, replay):
    hist, commits = replay
    want = {}
    for c in commits:
        now = [h for h in hist if h[1] == c]
        want[c] = (len(B.state(hist, c)), sum(not h[2] for h in now), sum(h[2] for h in now), 0)
    got = {r.commit_time: tuple(r[1:]) for r in staff_reloads.history_point_reads(spark, tables).collect()}
    assert got == want


def test_reloads_that_drop_live_ids_are_compared(data_root):
    tables = f"{data_root}/sf0.01"
    hist, commits = B.keyed_history(tables, TABLES)
    reloads = {c for c, _, action, _, _ in B.batches(tables, TABLES) if action == "load"}
    assert any(h[1] in reloads and h[2] for h in hist)


def test_differences_from_a_snapshot_are_counted(spark):
    """A made-up history, and snapshots of which the second was corrupted on purpose."""
    history = spark.createDataFrame(
        [("a", "1", False, 5), ("b", "1", False, None), ("b", "2", False, 7), ("a", "3", True, None), ("c", "2", False, 1)],
        "id string, _commit_time string, deleted boolean, v int",
    )
    commits = spark.createDataFrame([("1",), ("2",), ("3",)], "commit_time string")
    right = {"1": [("a", 5, "1"), ("b", None, "1")], "2": [("a", 5, "1"), ("b", 7, "2"), ("c", 1, "2")], "3": [("b", 7, "2"), ("c", 1, "2")]}
    wrong = right | {"2": [("a", None, "1"), ("b", 7, "2"), ("d", 1, "2")]}

    def compare(snapshots):
        rows = [(at, *r) for at, table in snapshots.items() for r in table]
        df = spark.createDataFrame(rows, "at string, id string, v int, _commit_time string")
        return sorted(map(tuple, compare_with_snapshots(history, commits, df, "id", ["v"]).collect()))

    assert compare(right) == [("1", 2, 2, 0, 0), ("2", 3, 2, 0, 0), ("3", 2, 0, 1, 0)]
    assert compare(wrong) == [("1", 2, 2, 0, 0), ("2", 3, 2, 0, 3), ("3", 2, 0, 1, 0)]
    assert compare({k: v for k, v in right.items() if k != "3"})[2] == ("3", 2, 0, 1, 2)


def test_snapshots_may_share_rows(spark):
    """A made-up history, and snapshots that hold a row once for all commits that have it; one ends too late."""
    history = spark.createDataFrame([("a", "1", False, 5), ("b", "1", False, 6), ("a", "2", True, None)], "id string, _commit_time string, deleted boolean, v int")
    commits = spark.createDataFrame([("1",), ("2",), ("3",)], "commit_time string")
    for until, differing in (("2", [0, 0, 0]), ("3", [0, 1, 0])):
        rows = spark.createDataFrame([("a", 5, "1", "1", until), ("b", 6, "1", "1", None)], "id string, v int, _commit_time string, at string, until string")
        assert [r.differing_ids for r in compare_with_snapshots(history, commits, rows, "id", ["v"]).orderBy("commit_time").collect()] == differing


def test_history_scans_its_log_once(spark, data_root):
    log = staff_reloads.staff_log(spark, f"{data_root}/sf0.01").where(F.col("commit_time") <= staff.AS_OF)
    events = staff.C.log_events(log, staff.VALUES, upto=staff.AS_OF)
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2 and plan.count("Aggregate [") == 1  # one scan of each table
