import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests import brute
from tidemark.plans import arrivals

KEYS = {("public", "person"): "id", ("public", "employees"): "emp_id", ("sales", "orders"): "order_no"}
CUT = datetime(2025, 3, 8, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_only_whole_transactions_are_published(spark, tables):
    once = {}
    for r, _, j, m, d in brute.parsed_all(tables):
        table = ((m or {}).get("schema-name"), (m or {}).get("table-name"))
        at, op = brute.instant((m or {}).get("timestamp")), brute.norm_op((m or {}).get("operation"))
        key = (d or {}).get(KEYS.get(table))
        if (m or {}).get("record-type") != "data" or at is None or op not in brute.OPS or type(key) is not int:
            continue
        transaction = m.get("transaction-id") if type(m.get("transaction-id")) is int else None
        new = (r["arrival_ts"], r["sequence"], r["shard"]), (*table, key), (at, r["sequence"], r["shard"]), op, transaction, d
        once[r["data"]] = min(once.get(r["data"], new), new, key=lambda c: c[0])
    later = {c[4] for c in once.values() if c[0][0] > CUT} - {None}
    latest = {}
    for (arrived, _, _), key, order, op, transaction, d in once.values():
        if arrived <= CUT and transaction not in later:
            latest[key] = max(latest.get(key, (order, op, transaction, d)), (order, op, transaction, d), key=lambda c: c[0])
    want = {key: (t, d) for key, (_, op, t, d) in latest.items() if op != "delete"}
    got = arrivals.transaction_consistent_tables(spark, tables).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: (r.transaction_id, json.loads(r.data)) for r in got} == want


def test_headcounts_as_reported_and_restated(spark, tables):
    changes = defaultdict(list)
    for c in brute.person_changes(tables):
        changes[c["id"]].append((c["changed_at"], c["sequence"], c["shard"], c["op"] != "delete", c["arrival_ts"]))
    want = {}
    for day in {c[4].astimezone(timezone.utc).date() for cs in changes.values() for c in cs}:
        end = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=1)
        live = []
        for only_arrived in (True, False):
            kept = {i: [c for c in cs if c[0] < end and (c[4] < end or not only_arrived)] for i, cs in changes.items()}
            live.append({i for i, cs in kept.items() if cs and max(cs)[3]})
        want[day] = (len(live[0]), len(live[1]), len(live[0] - live[1]), len(live[1] - live[0]))
    got = {r.day: tuple(r[1:]) for r in arrivals.daily_headcount_restated(spark, tables).collect()}
    assert got == want
    assert any(w[2] or w[3] for w in want.values())
