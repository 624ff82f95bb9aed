import json
from collections import defaultdict
from datetime import timedelta, timezone

import pytest

from tests import brute
from tidemark.operators.quality import differing_groups, reconcile, reconcile_by_digest
from tidemark.plans import change_log, stream_monitor, streams


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_chain_breaks(spark, tables):
    once, chains = {}, defaultdict(list)
    for c in brute.person_changes(tables, dedupe=True):
        once[c["data"]] = min(once.get(c["data"], c), c, key=lambda c: (c["sequence"], c["shard"]))
    for c in once.values():
        chains[c["id"]].append(c)
    want = set()
    for i, chain in chains.items():
        before = None
        for c in sorted(chain, key=lambda c: (c["changed_at"], c["sequence"], c["shard"])):
            exists, needs = before not in (None, "delete"), c["op"] in ("update", "delete")
            if exists != needs:
                want.add((c["shard"], c["sequence"], i, c["op"], before, c["changed_at"], "absent" if needs else "present"))
            before = c["op"]
    got = change_log.change_chain_breaks(spark, tables).collect()
    assert len(got) == len(want)
    assert {(*r[:5], r.changed_at.astimezone(timezone.utc), r.problem) for r in got} == want


def test_restart_gives_the_table_of_one_run(spark, tables):
    def latest(names):
        best = {}
        for r in (r for n in names for r in brute.rows(tables, n)):
            _, j = brute.parse(r["data"])
            d, m = brute.obj((j or {}).get("data")) or {}, brute.obj((j or {}).get("metadata")) or {}
            i, (name, gender, stamp) = brute.int32(d.get("id")), (brute.text_of(d.get(f)) for f in ("name", "gender", "time_stamp"))
            if None in (i, name, gender, stamp):
                continue
            at, op = brute.text_of(m.get("timestamp")), brute.text_of(m.get("operation"))
            order = tuple((v is not None, (v or "").encode("utf-8", "surrogatepass")) for v in (stamp, at, op, name, gender))
            new = order, (name, gender, stamp, op)
            best[i] = max(best.get(i, new), new, key=lambda b: b[0])
        return {i: row for i, (_, row) in best.items()}

    stopped, want = latest(["change_records"]), latest(["change_records", "resumed_records"])
    got = {r.id: tuple(r[1:]) for r in streams.stream_restart_equivalence(spark, tables).collect()}
    assert got == {i: (*row, stopped.get(i) != row, True) for i, row in want.items()}
    assert {r[-2] for r in got.values()} == {True, False}


def test_trailing_keys_are_estimated_from_stored_sketches(spark, tables):
    keys = defaultdict(set)
    for r in brute.rows(tables, "change_records"):
        _, j = brute.parse(r["data"])
        m = brute.obj((j or {}).get("metadata")) or {}
        at, table = brute.instant(m.get("timestamp")), (m.get("schema-name"), m.get("table-name"))
        if at and m.get("record-type") == "data" and all(isinstance(t, str) for t in table):
            keys[(*table, at.date())].add(r["partition_key"])
    got = {tuple(r[:3]): tuple(r[3:]) for r in stream_monitor.trailing_active_keys(spark, tables).collect()}
    assert got.keys() == keys.keys()
    for (s, t, day), estimates in got.items():
        mine = {d: k for (a, b, d), k in keys.items() if (a, b) == (s, t) and d <= day}
        week = set().union(*(k for d, k in mine.items() if d > day - timedelta(days=7)))
        for estimate, exact in zip(estimates, (len(week), len(set().union(*mine.values())))):
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_digests_find_the_same_differences(spark):
    """Made-up tables that differ in few rows, with nulls and keys that only one side has."""
    left = [(i, f"v{i}" if i % 7 else None) for i in range(500)]
    right = [(i, v) for i, v in left if i != 20] + [(900, None)]
    right[5], right[7] = (5, None), (7, "new")
    a, b = (spark.createDataFrame(rows, "k int, v string") for rows in (left, right))
    want = sorted(map(tuple, reconcile(a, b, ["k"], ["v"]).collect()))
    assert want == [(5, "different"), (7, "different"), (20, "missing"), (900, "extra")]
    assert sorted(map(tuple, reconcile_by_digest(a, b, ["k"], ["v"]).collect())) == want
    assert len(differing_groups(a, b, ["k"], ["v"], 4096)) == 4 and differing_groups(a, a, ["k"], ["v"], 64) == []


def test_fields_named_like_fixed_columns(spark, tmp_path):
    """Made-up changes whose data hold fields called like columns that every change has."""
    data = {"id": 5, "name": "n", "operation": "x", "Sequence": 9, "changed_at": "then", "mail": "m"}
    meta = {"schema-name": "public", "table-name": "person", "record-type": "data", "operation": "load", "timestamp": "2025-03-01T00:00:00Z"}
    payload = json.dumps({"data": data, "metadata": meta}).encode()
    rows = [(1, 0, "5", None, bytearray(payload))]
    schema = "sequence long, shard int, partition_key string, arrival_ts timestamp, data binary"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "change_records.parquet"))
    (row,) = streams.evolve_stream(spark, str(tmp_path)).collect()
    assert (row.id, row.operation, row.data_operation, row.data_Sequence, row.data_changed_at, row.mail) == (5, "load", "x", "9", "then", "m")


def test_texts_of_nuls_survive_csv(spark, tmp_path):
    from tidemark.sources.csvfiles import read_csv, write_csv

    rows = [(1, "\0"), (2, "\0\0"), (3, None), (4, ""), (5, "a\0"), (6, "\0\n"), (7, "\x010\0\x01"), (8, "\0,\"\0")]
    df = spark.createDataFrame(rows, "n int, t string")
    write_csv(df, str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), df.schema).collect())) == rows
