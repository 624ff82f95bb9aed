import random
from datetime import datetime, timedelta, timezone

import pytest

from tests import brute
from tidemark.operators.temporal import with_state_as_of
from tidemark.plans import sales

START = datetime(2025, 3, 1, tzinfo=timezone.utc)



@pytest.mark.parametrize("bucket_seconds", [1, 60, 10**9])
def test_state_as_of_matches_brute_force(spark, bucket_seconds):
    """Made-up histories with a key that holds most rows, equal times, unknown keys and nulls."""
    pick = random.Random(4)
    keys = [1] * 6 + [2, 3, None]
    changes = [(pick.choice(keys), START + timedelta(seconds=pick.randrange(300)), n, pick.choice("uud"), f"v{n}") for n in range(400)]
    rows = [(n, pick.choice([*keys, 9]), START + timedelta(seconds=pick.randrange(-5, 310))) for n in range(300)] + [(300, 1, None)]
    got = with_state_as_of(
        spark.createDataFrame(rows, "n int, k int, at timestamp"), "k", "at",
        spark.createDataFrame(changes, "key int, time timestamp, seq int, action string, value string"), "key",
        ["time", "seq"], ["action", "value"], bucket_seconds,
    )
    want = {}
    for n, k, at in rows:
        before = [(t, s, v) for key, t, s, _, v in changes if k is not None and key == k and at and t <= at]
        want[n] = max(before)[2] if before else None
    assert {r.n: r.state and r.state.value for r in got.collect()} == want


def changes_of(tables, schema, table, key):
    for r in brute.rows(tables, "change_records"):
        _, j = brute.parse(r["data"])
        m, d = brute.obj((j or {}).get("metadata")) or {}, brute.obj((j or {}).get("data")) or {}
        if (m.get("schema-name"), m.get("table-name"), m.get("record-type")) != (schema, table, "data"):
            continue
        at, op = brute.instant(m.get("timestamp")), brute.norm_op(m.get("operation"))
        if type(d.get(key)) is int and at and op in brute.OPS:
            yield (at, r["sequence"], r["shard"]), op, d


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orders_meet_their_customer_as_of_the_change(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    persons, latest = {}, {}
    for when, op, d in changes_of(tables, "public", "person", "id"):
        persons.setdefault(d["id"], []).append((when, op, d))
    for when, op, d in changes_of(tables, "sales", "orders", "order_no"):
        latest[d["order_no"]] = max(latest.get(d["order_no"], (when, op, d)), (when, op, d), key=lambda c: c[0])
    want = {}
    for number, ((at, _, _), op, d) in latest.items():
        if op == "delete":
            continue
        customer = d.get("customer_id") if type(d.get("customer_id")) is int else None
        before = [c for c in persons.get(customer, []) if c[0][0] <= at]
        _, last, person = max(before, key=lambda c: c[0]) if before else (None, "delete", None)
        name, gender = (None, None) if last == "delete" else map(brute.text_of, (person.get("name"), person.get("gender")))
        want[number] = (customer, brute.text_of(d.get("status")), at, last != "delete", name, gender)
    got = sales.orders_with_customer_as_of(spark, tables).collect()
    assert len(got) == len(want)
    assert {r.order_no: (r.customer_id, r.status, r.changed_at.astimezone(timezone.utc), *r[4:]) for r in got} == want
    assert {row[3] for row in want.values()} == {True, False}
