"""A literal, commit-by-commit replay of the staff batch log, for comparison."""

from __future__ import annotations

import pyarrow.parquet as pq

VALUES = ("name", "age", "salary", "pincode")


def batches(tables_dir, tables=("staff_batches",)):
    out = {}
    for r in [r for t in tables for r in pq.read_table(f"{tables_dir}/{t}.parquet").to_pylist()]:
        out.setdefault(r["batch_id"], []).append(r)
    result = []
    for bid, rows in out.items():
        commit = min(r["commit_time"] for r in rows)
        action = min(r["action"] for r in rows)
        cols = min(r["batch_columns"] for r in rows).split(",")
        rows = [dict(r, **{c: (r[c] if c in cols else None) for c in VALUES}) for r in rows]
        result.append((commit, bid, action, cols, rows))
    return sorted(result)


def age_key(r):
    return (r["age"] is not None, r["age"] if r["age"] is not None else 0, r["row_no"])


def precombine(rows):
    best = {}
    for r in rows:
        if r["id"] not in best or age_key(r) > age_key(best[r["id"]]):
            best[r["id"]] = r
    return best


def vals(r):
    return tuple(r[c] for c in VALUES)


def keyed_history(tables_dir, tables=("staff_batches",), without=None):
    """(id, commit, deleted, values) for load/upsert/delete commits, plus the commit list."""
    table, hist, commits = {}, [], []
    for commit, _bid, action, _cols, rows in batches(tables_dir, tables):
        if commit == without or action not in ("load", "upsert", "delete") or any(r["id"] is None for r in rows):
            continue
        commits.append(commit)
        if action == "delete":
            for i in sorted({r["id"] for r in rows}):
                if i in table:
                    del table[i]
                    hist.append((i, commit, True, (None,) * 4))
            continue
        one = precombine(rows)
        if action == "load":
            for i in list(table):
                if i not in one:
                    del table[i]
                    hist.append((i, commit, True, (None,) * 4))
        for i, r in one.items():
            table[i] = (vals(r), commit)
            hist.append((i, commit, False, vals(r)))
    return hist, commits


def state(hist, upto=None):
    s = {}
    for i, c, d, v in sorted(hist, key=lambda h: h[1]):
        if upto is not None and c > upto:
            continue
        if d:
            s.pop(i, None)
        else:
            s[i] = (v, c)
    return s


def full_replay(tables_dir):
    """The table (a list of rows, keys may repeat) after every batch of every action."""
    table = []
    for commit, _bid, action, _cols, rows in batches(tables_dir):
        if any(r["id"] is None for r in rows):
            continue
        if action == "bulk_insert":
            table += [(r["id"], vals(r), commit) for r in rows]
            continue
        if action == "delete":
            ids = {r["id"] for r in rows}
            table = [t for t in table if t[0] not in ids]
            continue
        one = precombine(rows)
        if action == "load":
            table = [(i, vals(r), commit) for i, r in one.items()]
        elif action == "upsert":
            table = [t for t in table if t[0] not in one] + [(i, vals(r), commit) for i, r in one.items()]
        elif action == "insert":
            have = {t[0] for t in table}
            table += [(i, vals(r), commit) for i, r in one.items() if i not in have]
    return sorted(table, key=repr)


def event_order(tables_dir):
    table = {}
    for commit, _bid, action, _cols, rows in batches(tables_dir):
        if action not in ("load", "upsert", "delete") or any(r["id"] is None for r in rows):
            continue
        if action == "delete":
            for r in rows:
                table.pop(r["id"], None)
            continue
        if action == "load":
            table = {}
        for i, r in precombine(rows).items():
            a = r["age"] if r["age"] is not None else float("-inf")
            old = table.get(i)
            if old is None or a >= (old[0][1] if old[0][1] is not None else float("-inf")):
                table[i] = (vals(r), commit)
    return table


def insert_only(tables_dir):
    table = {}
    for commit, _bid, action, _cols, rows in batches(tables_dir):
        if action not in ("load", "insert") or any(r["id"] is None for r in rows):
            continue
        if action == "load":
            table = {}
        for i, r in precombine(rows).items():
            if i not in table:
                table[i] = (vals(r), commit)
    return table
