import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.test_streams import chunks, write_files
from tidemark.plans import sales
from tidemark.streaming.jobs import wait_all
from tidemark.streaming.windows import Aggregate, SlidingWindows

NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")


def amount(value):
    if isinstance(value, str) and not NUMBER.fullmatch(value) or isinstance(value, bool) or value is None:
        return None
    number = Decimal(str(value))
    return number if number == round(number, 2) and abs(number) < 10**15 else None


def brute_activity(tables, size, slide):
    windows = defaultdict(list)
    for r, _, j, m, d in brute.distinct_rows(tables):
        if not m or (m.get("schema-name"), m.get("table-name"), m.get("record-type")) != ("sales", "orders", "data"):
            continue
        at = brute.instant(m.get("timestamp"))
        if at is None or brute.norm_op(m.get("operation")) not in ("insert", "update"):
            continue
        start = datetime.fromtimestamp(at.timestamp() // slide.total_seconds() * slide.total_seconds(), timezone.utc)
        while start + size > at:
            windows[start].append(((d or {}).get("customer_id"), amount((d or {}).get("amount"))))
            start -= slide
    out = {}
    for start, rows in windows.items():
        amounts = [a for _, a in rows if a is not None]
        customers = {c for c, _ in rows if type(c) is int}
        out[start] = (start + size, len(rows), len(customers), sum(amounts) if amounts else None, max(amounts, default=None))
    return out


def collected(df):
    return {r[0].astimezone(timezone.utc): (r[1].astimezone(timezone.utc), *r[2:]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_activity_matches_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = collected(sales.sliding_order_activity(spark, tables))
    assert got == brute_activity(tables, timedelta(hours=1), timedelta(minutes=10))


def test_late_and_repeated_records_over_many_batches(spark, sf001, tmp_path):
    """Windows whose length is no multiple of their distance, fed in shuffled batches and over a restart."""
    source = pq.read_table(f"{sf001}/change_records.parquet")
    parts = chunks(source, 4, seed=9)
    size, slide, landing, root = timedelta(minutes=90), timedelta(minutes=60), tmp_path / "landing", str(tmp_path / "job")
    write_files(landing, parts[:2])
    sales.sliding_order_activity(spark, str(landing), size, slide, root, glob="*.parquet", max_files=1)
    write_files(landing, [*parts[2:], parts[0]])  # the first part is delivered again
    got = collected(sales.sliding_order_activity(spark, str(landing), size, slide, root, glob="*.parquet", max_files=1))
    assert got == brute_activity(sf001, size, slide)


def test_groups_and_least_values(spark, tmp_path):
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(n, 0, start + timedelta(minutes=n), "ab"[n % 2], n if n % 3 else None) for n in range(30)]
    spark.createDataFrame(rows, "sequence long, shard int, at timestamp, kind string, value int").write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("sequence long, shard int, at timestamp, kind string, value int").parquet(str(tmp_path / "in"))
    windows = SlidingWindows(
        str(tmp_path / "w"), timedelta(minutes=20), timedelta(minutes=10), [Aggregate("least", "min", "value"), Aggregate("filled", "count", "value")], ["kind"]
    )
    wait_all(windows.follow(stream, "at", str(tmp_path / "ck")))
    got = {(r.window_start.astimezone(timezone.utc), r.kind): (r.least, r.filled) for r in windows.read(spark).collect()}
    want = {}
    for k in range(-1, 3):
        for kind in "ab":
            inside = [v for n, _, _, o, v in rows if o == kind and k * 10 <= n < k * 10 + 20 and v is not None]
            want[start + timedelta(minutes=10 * k), kind] = (min(inside), len(inside))
    assert got == want
