"""Straightforward single-process versions of the change-log jobs, for comparison.

They read the same Parquet tables with pyarrow and follow the job descriptions
literally, row by row, so that the Spark jobs can be checked on small data.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$")
OPS = ("load", "insert", "update", "delete")


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def parse(b):
    text = b.decode("utf-8", "replace")
    try:
        j = json.loads(text)
    except ValueError:
        return text, None
    return text, (j if isinstance(j, dict) else None)


def obj(v):
    return v if isinstance(v, dict) else None


def text_of(v):
    return v if isinstance(v, str) else None


def int32(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**31) <= v < 2**31 else None


def instant(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    s2 = s.replace("Z", "+00:00")
    m = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)$", s2)
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    return datetime.fromisoformat(m.group(1) + "." + frac + m.group(3)).astimezone(timezone.utc)


def norm_op(v):
    return v.strip().lower() if isinstance(v, str) else None


def person_changes(tables_dir, dedupe=False):
    out = []
    seen = set()
    for r in rows(tables_dir, "change_records"):
        if dedupe:
            if (r["shard"], r["sequence"]) in seen:
                continue
            seen.add((r["shard"], r["sequence"]))
        text, j = parse(r["data"])
        if j is None:
            continue
        m, d = obj(j.get("metadata")), obj(j.get("data"))
        if m is None or m.get("schema-name") != "public" or m.get("table-name") != "person":
            continue
        if m.get("record-type") != "data" or norm_op(m.get("operation")) not in OPS:
            continue
        pid = int32((d or {}).get("id"))
        ts = instant(m.get("timestamp"))
        if pid is None or ts is None:
            continue
        out.append(dict(r, payload=text, id=pid, name=text_of(d.get("name")), gender=text_of(d.get("gender")),
                        time_stamp=text_of(d.get("time_stamp")), op=norm_op(m.get("operation")), changed_at=ts))
    return out


def cdc_apply(tables_dir):
    best = {}
    for c in person_changes(tables_dir):
        k = (c["changed_at"], c["sequence"], c["shard"])
        if c["id"] not in best or k > best[c["id"]][0]:
            best[c["id"]] = (k, c)
    return {i: (c["name"], c["gender"], c["time_stamp"], c["changed_at"]) for i, (k, c) in best.items() if c["op"] != "delete"}


def quarantine(tables_dir):
    out = []
    for r in rows(tables_dir, "change_records"):
        text, j = parse(r["data"])
        if j is None:
            out.append((r["shard"], r["sequence"], "unparsable"))
            continue
        m, d = obj(j.get("metadata")), obj(j.get("data"))
        if m is None:
            out.append((r["shard"], r["sequence"], "no_metadata"))
            continue
        if m.get("schema-name") != "public" or m.get("table-name") != "person":
            continue
        if m.get("record-type") != "data":
            reason = "control"
        elif norm_op(m.get("operation")) not in OPS:
            reason = "bad_operation"
        elif int32((d or {}).get("id")) is None:
            reason = "no_key"
        elif instant(m.get("timestamp")) is None:
            reason = "bad_timestamp"
        else:
            continue
        out.append((r["shard"], r["sequence"], reason))
    return sorted(out)


def scd2(tables_dir):
    changes = person_changes(tables_dir, dedupe=True)
    first = {}
    for c in changes:
        k = (c["id"], c["data"])
        if k not in first or (c["sequence"], c["shard"]) < (first[k]["sequence"], first[k]["shard"]):
            first[k] = c
    per_id = {}
    for c in first.values():
        per_id.setdefault(c["id"], []).append(c)
    out = []
    for i, cs in per_id.items():
        cs.sort(key=lambda c: (c["changed_at"], c["sequence"], c["shard"]))
        for n, c in enumerate(cs):
            if c["op"] == "delete":
                continue
            nxt = cs[n + 1]["changed_at"] if n + 1 < len(cs) else None
            out.append((i, c["name"], c["gender"], c["time_stamp"], c["changed_at"], nxt, nxt is None))
    return sorted(out, key=repr)


def stale(tables_dir):
    changes = person_changes(tables_dir, dedupe=True)
    per_id = {}
    for c in changes:
        per_id.setdefault(c["id"], []).append(c)
    out = []
    for cs in per_id.values():
        for c in cs:
            for o in cs:
                if (o["changed_at"], o["sequence"]) > (c["changed_at"], c["sequence"]) and (
                    (o["arrival_ts"], o["sequence"]) < (c["arrival_ts"], c["sequence"])
                ):
                    out.append((c["shard"], c["sequence"]))
                    break
    return sorted(out)


def parsed_all(tables_dir):
    out = []
    for r in rows(tables_dir, "change_records"):
        text, j = parse(r["data"])
        m = obj(j.get("metadata")) if j else None
        d = obj(j.get("data")) if j else None
        out.append((r, text, j, m, d))
    return out


def envelope_parse(tables_dir):
    out = []
    for r, text, j, m, d in parsed_all(tables_dir):
        d, m = d or {}, m or {}
        tid = m.get("transaction-id")
        tid = tid if isinstance(tid, int) and not isinstance(tid, bool) and -(2**63) <= tid < 2**63 else None
        out.append((r["sequence"], r["shard"], j is not None, int32(d.get("id")), text_of(d.get("name")),
                    text_of(d.get("gender")), text_of(d.get("time_stamp")), text_of(m.get("timestamp")),
                    text_of(m.get("record-type")), text_of(m.get("operation")), text_of(m.get("schema-name")),
                    text_of(m.get("table-name")), tid))
    return sorted(out, key=repr)


def required_split(tables_dir):
    out = []
    for r, text, j, m, d in parsed_all(tables_dir):
        d = d or {}
        vals = {"id": int32(d.get("id")), "name": text_of(d.get("name")), "gender": text_of(d.get("gender")),
                "time_stamp": text_of(d.get("time_stamp"))}
        missing = ",".join(k for k in ("id", "name", "gender", "time_stamp") if vals[k] is None)
        out.append((r["sequence"], r["shard"], missing == "", missing))
    return sorted(out)


def like(pattern, s):
    return re.fullmatch(".*".join(re.escape(p) for p in pattern.split("%")), s, re.DOTALL) is not None


def selected(rules, s, t):
    if not isinstance(s, str) or not isinstance(t, str):
        return False
    inc = any(a == "include" and like(sp, s) and like(tp, t) for _, sp, tp, a in rules)
    exc = any(a == "exclude" and like(sp, s) and like(tp, t) for _, sp, tp, a in rules)
    return inc and not exc


def selection(tables_dir):
    rules = [(r["rule_id"], r["schema_pattern"], r["table_pattern"], r["action"]) for r in rows(tables_dir, "selection_rules")]
    out = []
    for r, text, j, m, d in parsed_all(tables_dir):
        if m and selected(rules, m.get("schema-name"), m.get("table-name")):
            out.append((r["sequence"], r["shard"], m["schema-name"], m["table-name"]))
    return sorted(out)


def routing(tables_dir):
    out = []
    for r, text, j, m, d in parsed_all(tables_dir):
        if m is None:
            continue
        op = text_of(m.get("operation"))
        n = norm_op(op)
        action = "upsert" if n in ("insert", "update", "load") else "delete" if n == "delete" else "reject"
        out.append((r["sequence"], r["shard"], op, action))
    return sorted(out, key=repr)


def distinct_rows(tables_dir):
    seen, out = set(), []
    for r, text, j, m, d in parsed_all(tables_dir):
        if (r["shard"], r["sequence"]) in seen:
            continue
        seen.add((r["shard"], r["sequence"]))
        out.append((r, text, j, m, d))
    return out


def table_statistics(tables_dir):
    acc = {}
    for r, text, j, m, d in distinct_rows(tables_dir):
        if not m or not isinstance(m.get("schema-name"), str) or not isinstance(m.get("table-name"), str):
            continue
        if m.get("record-type") != "data":
            continue
        k = (m["schema-name"], m["table-name"])
        c = acc.setdefault(k, [0] * 6)
        n = norm_op(m.get("operation"))
        c[OPS.index(n) if n in OPS else 4] += 1
        c[5] += 1
    return {k: tuple(v) for k, v in acc.items()}


def late_arrivals(tables_dir):
    acc = {}
    for r, text, j, m, d in distinct_rows(tables_dir):
        ts = instant((m or {}).get("timestamp"))
        if ts is None:
            continue
        lag = (r["arrival_ts"] - ts).total_seconds()
        k = (r["shard"], r["arrival_ts"].astimezone(timezone.utc).date())
        a = acc.setdefault(k, [0, 0, None])
        a[0] += 1
        a[1] += lag > 300
        a[2] = lag if a[2] is None else max(a[2], lag)
    return {k: (a[0], a[1], round(a[2], 6)) for k, a in acc.items()}


def lags_by_shard(tables_dir):
    acc = {}
    for r, text, j, m, d in distinct_rows(tables_dir):
        ts = instant((m or {}).get("timestamp"))
        if ts is not None:
            acc.setdefault(r["shard"], []).append((r["arrival_ts"] - ts).total_seconds())
    return acc


def transactions(tables_dir):
    acc = {}
    for r, text, j, m, d in distinct_rows(tables_dir):
        if not m or m.get("record-type") != "data":
            continue
        tid = m.get("transaction-id")
        if not isinstance(tid, int) or isinstance(tid, bool):
            continue
        a = acc.setdefault(tid, [0, set(), []])
        a[0] += 1
        a[1].add(f"{text_of(m.get('schema-name')) or ''}.{text_of(m.get('table-name')) or ''}")
        ts = instant(m.get("timestamp"))
        if ts is not None:
            a[2].append(ts)
    return {k: (a[0], sorted(a[1]), min(a[2]) if a[2] else None, max(a[2]) if a[2] else None) for k, a in acc.items()}


def field_inventory(tables_dir):
    acc = {}
    for r, text, j, m, d in distinct_rows(tables_dir):
        if not m or d is None or not isinstance(m.get("schema-name"), str) or not isinstance(m.get("table-name"), str):
            continue
        ts = instant(m.get("timestamp"))
        if ts is None:
            continue
        for f in d:
            a = acc.setdefault((m["schema-name"], m["table-name"], f), [0, ts, ts])
            a[0] += 1
            a[1], a[2] = min(a[1], ts), max(a[2], ts)
    return {k: (a[0], a[1], a[2], k[2] in ("id", "name", "gender", "time_stamp")) for k, a in acc.items()}


def order_totals(tables_dir):
    from decimal import Decimal

    best = {}
    for r, text, j, m, d in parsed_all(tables_dir):
        if not m or m.get("schema-name") != "sales" or m.get("table-name") != "orders" or m.get("record-type") != "data":
            continue
        if norm_op(m.get("operation")) not in OPS or instant(m.get("timestamp")) is None:
            continue
        key = (d or {}).get("order_no")
        if not isinstance(key, int) or isinstance(key, bool):
            continue
        k = (instant(m["timestamp"]), r["sequence"], r["shard"])
        if key not in best or k > best[key][0]:
            best[key] = (k, norm_op(m["operation"]), d)
    totals = {}
    for k, op, d in best.values():
        if op == "delete":
            continue
        st = text_of(d.get("status"))
        a = totals.setdefault(st, [0, None])
        a[0] += 1
        amt = d.get("amount")
        amt = amt if isinstance(amt, str) else None
        if amt is not None and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", amt):
            a[1] = (a[1] or Decimal(0)) + Decimal(amt).quantize(Decimal("0.01"))
    return {k: (v[0], v[1]) for k, v in totals.items()}


SOURCE_KEYS = {("public", "person"): "id", ("public", "employees"): "emp_id", ("sales", "orders"): "order_no"}


def int64(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**63) <= v < 2**63 else None


def fanout(tables_dir):
    rules = [(r["rule_id"], r["schema_pattern"], r["table_pattern"], r["action"]) for r in rows(tables_dir, "selection_rules")]
    best = {}
    for r, text, j, m, d in parsed_all(tables_dir):
        if not m or not selected(rules, m.get("schema-name"), m.get("table-name")):
            continue
        if m.get("record-type") != "data" or norm_op(m.get("operation")) not in OPS:
            continue
        ts = instant(m.get("timestamp"))
        field = SOURCE_KEYS.get((m["schema-name"], m["table-name"]))
        if ts is None or field is None or d is None:
            continue
        key = int64(d.get(field))
        if key is None:
            continue
        k = (m["schema-name"], m["table-name"], str(key))
        order = (ts, r["sequence"], r["shard"])
        if k not in best or order > best[k][0]:
            best[k] = (order, norm_op(m["operation"]), d)
    return {k: d for k, (_, op, d) in best.items() if op != "delete"}


def write_verification(tables_dir):
    best = {}
    for r, text, j, m, d in parsed_all(tables_dir):
        if not m or m.get("schema-name") != "public" or m.get("table-name") != "person":
            continue
        if norm_op(m.get("operation")) != "load":
            continue
        pid = int32((d or {}).get("id"))
        if pid is None:
            continue
        ts = instant(m.get("timestamp"))
        order = ((ts is not None, ts or datetime.min.replace(tzinfo=timezone.utc)), r["sequence"], r["shard"])
        if pid not in best or order > best[pid][0]:
            best[pid] = (order, (text_of(d.get("name")), text_of(d.get("gender")), text_of(d.get("time_stamp"))))
    actual = {k: v for k, (_, v) in best.items()}
    expected = {r["id"]: (r["name"], r["gender"], r["time_stamp"]) for r in rows(tables_dir, "person_extract")}
    out = {}
    for k in set(actual) | set(expected):
        if k not in actual:
            out[k] = "missing"
        elif k not in expected:
            out[k] = "extra"
        elif actual[k] != expected[k]:
            out[k] = "different"
    return out


def nested(tables_dir):
    def fields_of(v, names):
        if not isinstance(v, dict):
            return None
        return tuple(text_of(v.get(n)) for n in names)

    out = []
    for r, text, j, m, d in parsed_all(tables_dir):
        if not m or m.get("schema-name") != "public" or m.get("table-name") != "person" or d is None:
            continue
        if not any(k in d for k in ("address", "phones", "prefs")):
            continue
        phones = d.get("phones")
        phones = [fields_of(p, ("kind", "number", "ext")) for p in phones] if isinstance(phones, list) else None
        prefs = d.get("prefs")
        if isinstance(prefs, dict):
            prefs = {
                k: ((v.get("on") if isinstance(v.get("on"), bool) else None), text_of(v.get("since"))) if isinstance(v, dict) else None
                for k, v in prefs.items()
            }
        else:
            prefs = None
        out.append((r["sequence"], r["shard"], int32(d.get("id")), fields_of(d.get("address"), ("city", "zip", "unit")), phones, prefs))
    return sorted(out, key=repr)


def replication_modes(tables_dir):
    cut = datetime(2025, 3, 1, tzinfo=timezone.utc)
    extract = {r["id"]: (r["name"], r["gender"], r["time_stamp"]) for r in rows(tables_dir, "person_extract")}
    changes = person_changes(tables_dir)

    def settle(entries):
        best = {}
        for order, i, op, vals in entries:
            if i not in best or order > best[i][0]:
                best[i] = (order, op, vals)
        return {i: v for i, (o, op, v) in best.items() if op != "delete"}

    ch = [((c["changed_at"], 1, c["sequence"], c["shard"]), c["id"], c["op"], (c["name"], c["gender"], c["time_stamp"])) for c in changes]
    ex = [((cut, 0, -1, -1), i, "load", v) for i, v in extract.items()]
    return {
        "full": extract,
        "full_cdc": settle(ex + ch),
        "cdc": settle([c for c in ch if c[2] != "load"]),
    }


def kept_rows_table(tables_dir):
    """The live job: rows with all four person fields, greatest by the upsert order per id."""
    best = {}
    for r, text, j, m, d in parsed_all(tables_dir):
        d, m = d or {}, m or {}
        vals = (int32(d.get("id")), text_of(d.get("name")), text_of(d.get("gender")), text_of(d.get("time_stamp")))
        if any(v is None for v in vals):
            continue
        op, mts = text_of(m.get("operation")), text_of(m.get("timestamp"))
        key = tuple((v is not None, v or "") for v in (vals[3], mts, op, vals[1], vals[2]))
        if vals[0] not in best or key > best[vals[0]][0]:
            best[vals[0]] = (key, (vals[0], vals[1], vals[2], vals[3], op))
    return sorted(v for _, v in best.values())
