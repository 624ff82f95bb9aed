"""Literal CSV line handling for comparison with the delivery jobs."""

import re

import pyarrow.parquet as pq


def split(line):
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            buf = []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            if j < n and (j + 1 == n or line[j + 1] == ","):
                out.append("".join(buf))
                i = j + 2
                if j + 1 == n:
                    return out
                continue
        k = line.find(",", i)
        raw = line[i:] if k < 0 else line[i:k]
        out.append(None if raw in ("", "\\N") else raw)
        if k < 0:
            return out
        i = k + 1


def files(tables_dir):
    by = {}
    for r in pq.read_table(f"{tables_dir}/csv_lines.parquet").to_pylist():
        by.setdefault(r["file_name"], []).append(r)
    return {f: sorted(rs, key=lambda r: r["line_no"]) for f, rs in by.items()}


def kind(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) for v in vals):
        return "double"
    if all(v.lower() in ("true", "false") for v in vals):
        return "boolean"
    import datetime

    def is_date(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            datetime.date.fromisoformat(v)
            return True
        except ValueError:
            return False

    if all(is_date(v) for v in vals):
        return "date"
    return "string"


def parsed(tables_dir, lower):
    """(delivery, file, header names, [(line_no, fields)]) per file, complete lines only."""
    out = []
    for f, rs in sorted(files(tables_dir).items()):
        header = [h.strip() for h in split(rs[0]["line"].lstrip("﻿"))]
        if lower:
            header = [h.lower() for h in header]
        data = []
        for r in rs[1:]:
            if r["line"].strip() == "":
                continue
            fl = split(r["line"])
            data.append((r["line_no"], fl, len(fl) == len(header)))
        out.append((rs[0]["delivery"], f, header, data))
    return out


def types(tables_dir, lower):
    vals = {}
    cols = {}
    for d, f, header, data in parsed(tables_dir, lower):
        for h in header:
            vals.setdefault((d, h), [])
        cols.setdefault(d, header)
        for _, fl, ok in data:
            if ok:
                for h, v in zip(header, fl):
                    vals[(d, h)].append(v)
    return {k: kind(v) for k, v in vals.items()}, cols


def profile(tables_dir):
    out = []
    for d, f, header, data in parsed(tables_dir, True):
        for line_no, fl, ok in data:
            if not ok:
                continue
            row = dict(zip(header, fl))
            age = row.get("age")
            age = int(age) if age is not None and re.fullmatch(r"[+-]?[0-9]+", age) and -(2**31) <= int(age) < 2**31 else None
            out.append((d, f, line_no, row.get("name"), age, row.get("city")))
    return sorted(out, key=repr)
