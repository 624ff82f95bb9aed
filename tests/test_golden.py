"""Golden tests on small tables built here.

The records and batches below are made up for the tests; each covers one
edge case of change parsing or one step of a keyed table's lifecycle.
"""

import json
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidemark.plans import change_log, staff

RECORD_SCHEMA = pa.schema(
    [("sequence", pa.int64()), ("shard", pa.int32()), ("partition_key", pa.string()),
     ("arrival_ts", pa.timestamp("us", tz="UTC")), ("data", pa.binary())]
)


def envelope(pid, name="n", gender="F", ts="2025-03-01T00:00:00.000000Z", op="insert", table="person", extra=None, **data):
    d = {"id": pid, "name": name, "gender": gender, "time_stamp": ts[:19].replace("T", " ") + ".000000"}
    d.update(data)
    m = {"timestamp": ts, "record-type": "data", "operation": op, "partition-key-type": "primary-key",
         "schema-name": "public", "table-name": table, "transaction-id": 1}
    m.update(extra or {})
    return json.dumps({"data": d, "metadata": m}).encode()


def arrival(minute):
    return datetime(2025, 3, 1, 0, minute, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def records_dir(tmp_path_factory):
    rows = [
        (1, 0, "1", arrival(1), envelope(1, name="first", ts="2025-03-01T00:01:00.000000Z")),
        (2, 0, "1", arrival(2), envelope(1, name="second", op="Update ", ts="2025-03-01T00:02:00.000000Z")),
        (3, 0, "1", arrival(3), envelope(1, name="stale", op="update", ts="2025-03-01T00:00:30.000000Z")),
        (4, 1, "2", arrival(4), envelope(2, name="", op="insert")),
        (5, 1, "2", arrival(5), json.dumps({"data": {"id": 2}, "metadata": {"timestamp": "2025-03-01T00:05:00.000000Z", "record-type": "data", "operation": "delete", "schema-name": "public", "table-name": "person"}}).encode()),
        (6, 1, "2", arrival(6), envelope(2, name="after delete", op="update", ts="2025-03-01T00:04:00.000000Z")),
        (7, 2, "3", arrival(7), envelope(3, op="insert", extra={"transaction-id": 8589934592})),
        (8, 2, "3", arrival(8), envelope(3, op="insert")[:30]),
        (9, 2, "x", arrival(9), b""),
        (10, 2, "x", arrival(10), b"null"),
        (11, 2, "x", arrival(11), b'[{"data": {"id": 9}}]'),
        (12, 2, "x", arrival(12), b"\xff\xfe\x00\x01"),
        (13, 3, "4", arrival(13), json.dumps({"Data": {"id": 4}, "metadata": {"operation": "insert"}}).encode()),
        (14, 3, "5", arrival(14), envelope("5")),
        (15, 3, "6", arrival(15), envelope(6.5)),
        (16, 3, "7", arrival(16), json.dumps({"data": {"id": 7, "name": "no metadata"}}).encode()),
        (17, 3, "public.person", arrival(17), json.dumps({"metadata": {"record-type": "control", "operation": "create-table", "schema-name": "public", "table-name": "person", "timestamp": "2025-03-01T00:00:00.000000Z"}}).encode()),
        (18, 0, "8", arrival(18), envelope(8, op="truncate")),
        (19, 0, "9", arrival(19), envelope(9, op="insert", extra={"timestamp": "2025-03-01 00:00:00"})),
        (20, 0, "10", arrival(20), envelope(10, name="café", op="load", unknown_field=1)),
        (20, 0, "10", arrival(20), envelope(10, name="café", op="load", unknown_field=1)),
        (21, 1, "11", arrival(21), envelope(11, op="insert", table="employees")),
    ]
    folder = tmp_path_factory.mktemp("records")
    table = pa.Table.from_pylist([dict(zip(RECORD_SCHEMA.names, r)) for r in rows], schema=RECORD_SCHEMA)
    pq.write_table(table, folder / "change_records.parquet")
    return str(folder)


def test_change_log_edge_cases(spark, records_dir):
    live = {r.id: r.name for r in change_log.cdc_apply(spark, records_dir).collect()}
    # 1: the newest change wins, the late older one does not; 2: stays deleted;
    # 3: a 64-bit transaction id does not spoil the row; 10: repeated load counts once.
    assert live == {1: "second", 3: "n", 10: "café"}


def test_quarantine_reasons(spark, records_dir):
    got = {r.sequence: r.reason for r in change_log.change_quarantine(spark, records_dir).collect()}
    assert got == {
        8: "unparsable", 9: "unparsable", 10: "unparsable", 11: "unparsable", 12: "unparsable",
        16: "no_metadata", 14: "no_key", 15: "no_key", 17: "control",
        18: "bad_operation", 19: "bad_timestamp",
    }


def test_stale_changes(spark, records_dir):
    got = {r.sequence for r in change_log.ignored_stale_changes(spark, records_dir).collect()}
    assert got == {3, 6}


def test_required_fields_empty_string_passes(spark, records_dir):
    got = {r.sequence: (r.kept, r.missing) for r in change_log.required_fields_split(spark, records_dir).collect()}
    assert got[4] == (True, "")
    assert got[5] == (False, "name,gender,time_stamp")
    assert got[9] == (False, "id,name,gender,time_stamp")


# The four literal batches of a keyed table's lifecycle: load, upsert with a
# new salary column, delete by key, and an upsert that adds pincode.
LOAD = [("k1", "Maren", 31), ("k2", "Tobias", 27), ("k3", "Ines", 44)]
UPSERT = [("k1", "Maren", 47, 5100.5), ("k5", "Oskar", 38, 4800.0), ("k6", "Lena", 52, 3900.25)]
DELETE = [("k6",)]
EVOLVE = [("k1", "Maren", 33, 5100.5, 1010), ("k4", "Pavel", 29, 4700.0, 2020)]
BATCH_COLUMNS = {"load": "id,name,age", "upsert": "id,name,age,salary", "delete": "id", "evolve": "id,name,age,salary,pincode"}
ROWS = {"load": LOAD, "upsert": UPSERT, "delete": DELETE, "evolve": EVOLVE}


def batches_dir(tmp_path, order):
    out = []
    for n, step in enumerate(order):
        commit = f"202503{n + 2:02d}120000000"
        action = {"evolve": "upsert"}.get(step, step)
        for i, r in enumerate(ROWS[step]):
            vals = dict(zip(("id", "name", "age", "salary", "pincode"), r))
            out.append({"batch_id": n + 1, "commit_time": commit, "action": action, "batch_columns": BATCH_COLUMNS[step],
                        "row_no": i + 1, "id": vals.get("id"), "name": vals.get("name"), "age": vals.get("age"),
                        "salary": vals.get("salary"), "pincode": vals.get("pincode")})
    schema = pa.schema([("batch_id", pa.int64()), ("commit_time", pa.string()), ("action", pa.string()),
                        ("batch_columns", pa.string()), ("row_no", pa.int32()), ("id", pa.string()), ("name", pa.string()),
                        ("age", pa.int32()), ("salary", pa.float64()), ("pincode", pa.int32())])
    folder = tmp_path / "_".join(order)
    folder.mkdir()
    pq.write_table(pa.Table.from_pylist(out, schema=schema), folder / "staff_batches.parquet")
    return str(folder)


COMMON = {"k2": ("Tobias", 27, None, None), "k3": ("Ines", 44, None, None), "k4": ("Pavel", 29, 4700.0, 2020),
          "k5": ("Oskar", 38, 4800.0, None)}


def table(df):
    return {r.id: (r.name, r.age, r.salary, r.pincode) for r in df.collect()}


@pytest.mark.parametrize(
    "order,job,key1",
    [
        (("load", "upsert", "delete", "evolve"), staff.keyed_batch_upserts, ("Maren", 33, 5100.5, 1010)),
        (("load", "upsert", "delete", "evolve"), staff.keyed_upsert_event_order, ("Maren", 47, 5100.5, None)),
        (("load", "evolve", "upsert", "delete"), staff.keyed_batch_upserts, ("Maren", 47, 5100.5, None)),
        (("load", "evolve", "upsert", "delete"), staff.keyed_upsert_event_order, ("Maren", 47, 5100.5, None)),
    ],
)
def test_keyed_lifecycle_in_both_orders_and_policies(spark, tmp_path, order, job, key1):
    assert table(job(spark, batches_dir(tmp_path, order))) == {**COMMON, "k1": key1}


def test_commit_day_against_as_of(spark, tmp_path):
    folder = batches_dir(tmp_path, ("load", "upsert", "delete", "evolve"))
    assert {r.id for r in staff.commit_day_rows(spark, folder, day="2025-03-03").collect()} == {"k5"}
    assert staff.commit_day_rows(spark, folder, day="2025-03-04").count() == 0
    as_of = table(staff.as_of_snapshot(spark, folder, upto="20250303235959999"))
    assert set(as_of) == {"k1", "k2", "k3", "k5", "k6"} and as_of["k1"][1] == 47
    inc = {r.id: (r.deleted, r.age) for r in staff.incremental_read(spark, folder, begin="20250302120000000", end="20991231000000000").collect()}
    assert inc == {"k1": (False, 33), "k4": (False, 29), "k5": (False, 38), "k6": (True, None)}
    diff = {r.id: r.change for r in staff.version_diff(spark, folder, old="20250302120000000").collect()}
    assert diff == {"k1": "changed", "k4": "added", "k5": "added"}
