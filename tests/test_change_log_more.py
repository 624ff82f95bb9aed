from datetime import timezone

import pytest

from tests import brute
from tidemark.plans import change_log, stream_monitor


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts is not None and ts.tzinfo is None else ts


def test_envelope_parse(spark, tables):
    got = sorted((tuple(r) for r in change_log.envelope_parse(spark, tables).collect()), key=repr)
    assert got == brute.envelope_parse(tables)


def test_required_fields_split(spark, tables):
    assert sorted(tuple(r) for r in change_log.required_fields_split(spark, tables).collect()) == brute.required_split(tables)


def test_table_selection(spark, tables):
    assert sorted(tuple(r) for r in change_log.table_selection(spark, tables).collect()) == brute.selection(tables)


def test_operation_routing(spark, tables):
    got = sorted((tuple(r) for r in change_log.operation_routing(spark, tables).collect()), key=repr)
    assert got == brute.routing(tables)


def test_table_statistics(spark, tables):
    got = {(r.schema_name, r.table_name): (r.loads, r.inserts, r.updates, r.deletes, r.others, r.total)
           for r in stream_monitor.table_statistics(spark, tables).collect()}
    assert got == brute.table_statistics(tables)


def test_late_arrival_report(spark, tables):
    got = {(r.shard, r.arrival_day): (r.records, r.late_records, round(r.max_lag_seconds, 6))
           for r in stream_monitor.late_arrival_report(spark, tables).collect()}
    assert got == brute.late_arrivals(tables)


def test_lag_quantiles_within_rank_error(spark, tables):
    lags = brute.lags_by_shard(tables)
    import math

    for r in stream_monitor.replication_lag_quantiles(spark, tables).collect():
        xs = sorted(lags[r.shard])
        n = len(xs)
        assert r.records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert any(abs(xs[i - 1] - v) < 1e-6 for i in range(lo, hi + 1))


def test_transaction_summary(spark, tables):
    got = {r.transaction_id: (r.changes, list(r.tables), utc(r.first_change), utc(r.last_change))
           for r in stream_monitor.transaction_summary(spark, tables).collect()}
    assert got == brute.transactions(tables)


def test_field_inventory(spark, tables):
    got = {(r.schema_name, r.table_name, r.field): (r.records, utc(r.first_seen), utc(r.last_seen), r.known)
           for r in stream_monitor.stream_field_inventory(spark, tables).collect()}
    assert got == brute.field_inventory(tables)


def test_replicated_order_totals(spark, tables):
    got = {r.status: (r.orders, r.amount_total) for r in change_log.replicated_order_totals(spark, tables).collect()}
    assert got == brute.order_totals(tables)


def test_person_as_of_with_late_bound_is_current_table(spark, tables):
    got = {r.id: tuple(r) for r in change_log.person_as_of(spark, tables, at="2099-01-01 00:00:00").collect()}
    cur = {r.id: tuple(r) for r in change_log.cdc_apply(spark, tables).collect()}
    assert got == cur


def test_full_load_then_cdc_modes(spark, tables):
    rows = change_log.full_load_then_cdc(spark, tables).collect()
    modes = {m: [r for r in rows if r.mode == m] for m in ("full", "full_cdc", "cdc")}
    for m, rs in modes.items():
        ids = [r.id for r in rs]
        assert len(ids) == len(set(ids)), m
    assert len(modes["full"]) == len(brute.rows(tables, "person_extract"))


def test_distinct_keys_estimate_within_five_percent(spark, tables):
    exact = {}
    for r, text, j, m, d in brute.parsed_all(tables):
        if not m or not isinstance(m.get("schema-name"), str) or not isinstance(m.get("table-name"), str):
            continue
        ts = brute.instant(m.get("timestamp"))
        if m.get("record-type") != "data" or ts is None:
            continue
        exact.setdefault((m["schema-name"], m["table-name"], ts.date()), set()).add(r["partition_key"])
    got = {(r.schema_name, r.table_name, r.change_day): r.approx_keys
           for r in stream_monitor.distinct_keys_changed_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - len(exact[k])) <= 0.05 * len(exact[k])


def test_per_table_fanout(spark, tables):
    import json

    got = {(r.schema_name, r.table_name, r.record_key): json.loads(r.data) for r in change_log.per_table_cdc_fanout(spark, tables).collect()}
    assert got == brute.fanout(tables)


def test_write_verification(spark, tables):
    got = {r.id: r.status for r in change_log.write_verification(spark, tables).collect()}
    assert got == brute.write_verification(tables)
    counts = change_log.reconciliation_counts(spark, tables).first()
    assert (counts.missing, counts.extra, counts.different) == tuple(
        sum(1 for s in got.values() if s == k) for k in ("missing", "extra", "different")
    )


def test_evolve_nested(spark, tables):
    def row(r):
        phones = None if r.phones is None else [None if p is None else tuple(p) for p in r.phones]
        prefs = None if r.prefs is None else {k: None if v is None else tuple(v) for k, v in r.prefs.items()}
        return (r.sequence, r.shard, r.id, None if r.address is None else tuple(r.address), phones, prefs)

    got = sorted((row(r) for r in change_log.evolve_nested(spark, tables).collect()), key=repr)
    assert got == brute.nested(tables)


def test_full_load_then_cdc_exact(spark, tables):
    want = brute.replication_modes(tables)
    got = {}
    for r in change_log.full_load_then_cdc(spark, tables).collect():
        got.setdefault(r.mode, {})[r.id] = (r.name, r.gender, r.time_stamp)
    assert got == want


def test_revived_deletes(spark, tables):
    changes = brute.person_changes(tables, dedupe=True)
    per = {}
    for c in changes:
        per.setdefault(c["id"], []).append(c)
    want = {}
    for i, cs in per.items():
        d = max(cs, key=lambda c: (c["changed_at"], c["sequence"], c["shard"]))
        if d["op"] != "delete":
            continue
        late = [c for c in cs if c["op"] != "delete" and c["arrival_ts"] > d["arrival_ts"]]
        if late:
            want[i] = (d["changed_at"], len(late), max(c["arrival_ts"] for c in late))
    got = {r.id: (utc(r.deleted_at), r.late_updates, utc(r.last_late_arrival)) for r in change_log.revived_deletes(spark, tables).collect()}
    assert got == want


def test_replicated_employees(spark, tables):
    best = {}
    for r, text, j, m, d in brute.parsed_all(tables):
        if not m or m.get("schema-name") != "public" or m.get("table-name") != "employees" or m.get("record-type") != "data":
            continue
        ts = brute.instant(m.get("timestamp"))
        if ts is None or brute.norm_op(m.get("operation")) not in brute.OPS or d is None:
            continue
        key = brute.int64(d.get("emp_id"))
        if key is None:
            continue
        order = (ts, r["sequence"], r["shard"])
        if key not in best or order > best[key][0]:
            best[key] = (order, brute.norm_op(m["operation"]), d, ts)

    def num(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    want = {
        k: (brute.text_of(d.get("first_name")), brute.text_of(d.get("last_name")), num(d.get("salary")),
            brute.text_of(d.get("dept")), brute.text_of(d.get("updated_at")), ts)
        for k, (_, op, d, ts) in best.items() if op != "delete"
    }
    got = {r.emp_id: (r.first_name, r.last_name, r.salary, r.dept, r.updated_at, utc(r.changed_at))
           for r in change_log.replicated_employees(spark, tables).collect()}
    assert got == want
