from collections import Counter

import pytest

from tests import brute_staff as B
from tidemark.operators import history as H
from tidemark.plans import staff


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def replay(tables):
    return B.keyed_history(tables)


def rows_of(df):
    return {r.id: (tuple(r[c] for c in B.VALUES), r._commit_time) for r in df.collect()}


def test_as_of_snapshot(spark, tables, replay):
    hist, _ = replay
    assert rows_of(staff.as_of_snapshot(spark, tables)) == B.state(hist, staff.AS_OF)


def test_incremental_read(spark, tables, replay):
    hist, _ = replay
    after = B.state(hist, staff.RANGE_END)
    changed = {}
    for i, c, d, v in hist:
        if staff.RANGE_BEGIN < c <= staff.RANGE_END:
            changed[i] = max(changed.get(i, c), c)
    want = {i: (i not in after, after[i][0] if i in after else (None,) * 4, c) for i, c in changed.items()}
    got = {r.id: (r.deleted, tuple(r[c] for c in B.VALUES), r._commit_time) for r in staff.incremental_read(spark, tables).collect()}
    assert got == want


def test_change_feed(spark, tables, replay):
    hist, _ = replay
    hist = sorted(hist, key=lambda h: h[1])
    live, want = {}, set()
    for i, c, d, v in hist:
        before = live.get(i)
        if staff.RANGE_BEGIN < c <= staff.RANGE_END:
            kind = "delete" if d else ("update" if before is not None else "insert")
            want.add((c, i, kind, before, None if d else v))
        if d:
            live.pop(i, None)
        else:
            live[i] = v
    got = {
        (r._commit_time, r.id, r.kind, tuple(r.before_image) if r.before_image else None, tuple(r.after_image) if r.after_image else None)
        for r in staff.change_feed(spark, tables).collect()
    }
    assert got == want


def test_audit_trail(spark, tables, replay):
    hist, _ = replay
    per = {}
    for h in sorted(hist, key=lambda h: h[1]):
        per.setdefault(h[0], []).append(h)
    want = set()
    for i, hs in per.items():
        for n, (_, c, d, v) in enumerate(hs):
            if not d:
                want.add((i, v, c, hs[n + 1][1] if n + 1 < len(hs) else None))
    got = {(r.id, tuple(r[c] for c in B.VALUES), r.valid_from, r.valid_to) for r in staff.audit_trail(spark, tables).collect()}
    assert got == want


def test_version_diff(spark, tables, replay):
    hist, _ = replay
    old, new = B.state(hist, staff.DIFF_OLD), B.state(hist)
    want = {}
    for i in set(old) | set(new):
        o, n = old.get(i), new.get(i)
        if o is None:
            want[i] = ("added", None, n[0])
        elif n is None:
            want[i] = ("removed", o[0], None)
        elif o[0] != n[0]:
            want[i] = ("changed", o[0], n[0])
    got = {
        r.id: (r.change, tuple(r.old_row) if r.old_row else None, tuple(r.new_row) if r.new_row else None)
        for r in staff.version_diff(spark, tables).collect()
    }
    assert got == want


def test_version_trend(spark, tables, replay):
    hist, commits = replay
    got = {r.commit_time: r for r in staff.version_trend(spark, tables).collect()}
    assert sorted(got) == sorted(commits)
    for c in commits:
        s = B.state(hist, c)
        sal = [v[0][2] for v in s.values() if v[0][2] is not None]
        ages = [v[0][1] for v in s.values() if v[0][1] is not None]
        r = got[c]
        assert r.live_rows == len(s)
        assert (r.total_salary is None) == (not sal)
        if sal:
            assert r.total_salary == pytest.approx(sum(sal), rel=1e-9)
        if ages:
            assert r.avg_age == pytest.approx(sum(ages) / len(ages), rel=1e-9)


def test_restore_version(spark, tables, replay):
    hist, _ = replay
    then, now = B.state(hist, staff.RESTORE_POINT), B.state(hist)
    want = {i: (v, now[i][1] if i in now and now[i][0] == v else staff.RESTORE_COMMIT) for i, (v, _) in then.items()}
    assert rows_of(staff.restore_version(spark, tables)) == want


def test_undo_bad_batch(spark, tables, replay):
    hist, commits = replay
    upserts = {c for c, _, action, _, _ in B.batches(tables) if action == "upsert"}
    bad = max((c for c in commits if c in upserts and c <= staff.BAD_BATCH_BY), default=None)
    now, wanted = B.state(hist), B.state(B.keyed_history(tables, without=bad)[0])
    want = {i: (v, now[i][1] if i in now and now[i][0] == v else staff.RESTORE_COMMIT) for i, (v, _) in wanted.items()}
    assert rows_of(staff.undo_bad_batch(spark, tables)) == want


def test_expire_history(spark, tables, replay):
    hist, _ = replay
    per = {}
    for h in sorted(hist, key=lambda h: h[1]):
        per.setdefault(h[0], []).append(h)
    want = set()
    for hs in per.values():
        for n, (i, c, d, v) in enumerate(hs):
            if n + 1 == len(hs) or hs[n + 1][1] > staff.KEEP_FROM:
                want.add((i, c, d, v))
    got = {(r.id, r._commit_time, r.deleted, tuple(r[c] for c in B.VALUES)) for r in staff.expire_history(spark, tables).collect()}
    assert got == want


def test_old_version_under_new_schema(spark, tables, replay):
    hist, _ = replay
    assert rows_of(staff.read_old_version_new_schema(spark, tables)) == B.state(hist, staff.EARLY_VERSION)


@pytest.mark.parametrize("job", ["merge_on_read_snapshot", "compact_table", "cluster_files"])
def test_current_table_jobs(spark, tables, replay, job):
    hist, _ = replay
    assert rows_of(getattr(staff, job)(spark, tables)) == B.state(hist)


def test_event_order(spark, tables):
    assert rows_of(staff.keyed_upsert_event_order(spark, tables)) == B.event_order(tables)


def test_insert_only(spark, tables):
    assert rows_of(staff.keyed_insert_only(spark, tables)) == B.insert_only(tables)


def test_batch_upserts_commit_by_commit(spark, tables):
    got = sorted(((r.id, tuple(r[c] for c in B.VALUES), r._commit_time) for r in staff.keyed_batch_upserts(spark, tables).collect()), key=repr)
    assert got == B.full_replay(tables)


def test_commit_day_rows(spark, tables):
    got = Counter((r.id, tuple(r[c] for c in B.VALUES), r._commit_time) for r in staff.commit_day_rows(spark, tables).collect())
    want = Counter(t for t in B.full_replay(tables) if t[2].startswith(staff.COMMIT_DAY.replace("-", "")))
    assert got == want


def test_commit_day_rejects_bad_day(spark, tables):
    with pytest.raises(ValueError):
        staff.commit_day_rows(spark, tables, day="2025-13-40' OR 1=1")


def test_alter_columns(spark, data_root):
    tables = f"{data_root}/sf0.01"
    loaded = {r.id: r for r in staff.keyed_initial_load(spark, tables).collect()}
    out = staff.evolve_alter_columns(spark, tables)
    assert out.columns == ["id", "full_name", "age", "salary", "_commit_time"]
    assert dict(out.dtypes)["age"] == "bigint"
    got = {r.id: (r.full_name, r.age, r.salary, r._commit_time) for r in out.collect()}
    assert got == {i: (r.name, r.age, r.salary, staff.ALTER_COMMIT) for i, r in loaded.items()}


def test_alter_refuses_narrowing_and_key_changes(spark):
    from pyspark.sql import types as T

    from tidemark.operators.evolution import alter

    df = spark.createDataFrame([("1", 5, 2.0)], "id string, age bigint, salary double")
    with pytest.raises(ValueError):
        alter(df, ["id"], widen={"age": T.IntegerType()})
    with pytest.raises(ValueError):
        alter(df, ["id"], rename={"id": "key"})


def test_key_lifecycle(spark, tables, replay):
    hist, _ = replay
    want = {}
    for i, c, d, v in sorted(hist, key=lambda h: h[1]):
        w = want.setdefault(i, [0, 0, c, c, True])
        w[0 if not d else 1] += 1
        w[3], w[4] = c, not d
    got = {r.id: [r.versions, r.removals, r.first_commit, r.last_commit, r.live] for r in staff.staff_key_lifecycle(spark, tables).collect()}
    assert got == want


def test_failed_snapshot_write_is_ignored(spark, data_root):
    import os

    tables = f"{data_root}/sf0.01"
    hist, _ = B.keyed_history(tables)
    table = staff.stored_table(spark, tables, "staff-failed-snapshot")
    commits = table.commits()
    table.write_snapshot(commits[len(commits) // 2])
    # A snapshot folder as a failed write leaves it: no data files, no _SUCCESS.
    os.makedirs(f"{table.snapshots_path.replace('file:', '')}/at={commits[-1]}/_temporary/0", exist_ok=True)
    assert table.snapshots() == [commits[len(commits) // 2]]
    assert rows_of(table.read()) == B.state(hist)


def test_as_of_equals_snapshot_written_then(spark, data_root):
    tables = f"{data_root}/sf0.01"
    table = staff.stored_table(spark, tables, "staff-snapshot-law")
    for c in table.commits()[::4]:
        table.write_snapshot(c)
        from_history = {tuple(r) for r in H.as_of(table.history(), "id", c).select(*staff.OUT).collect()}
        assert {tuple(r) for r in table.read_snapshot(c).select(*staff.OUT).collect()} == from_history


def test_expiry_keeps_every_read_from_the_retention_point(spark, data_root):
    tables = f"{data_root}/sf0.01"
    table = staff.stored_table(spark, tables, "staff-expiry-law")
    later = [c for c in table.commits() if c >= staff.KEEP_FROM]
    points = [staff.KEEP_FROM, *later]
    before = {p: {tuple(r) for r in table.read(upto=p).collect()} for p in points}
    rows_before = table.history().count()
    table.expire(staff.KEEP_FROM)
    assert table.history().count() < rows_before
    for p in points:
        assert {tuple(r) for r in table.read(upto=p).collect()} == before[p]
