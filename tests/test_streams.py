"""Streaming jobs: batch boundaries, restarts from a checkpoint and empty batches.

The landing folders are cut from the change_records table: its rows are dealt
into several files in a shuffled order, so that micro-batches see late and
repeated records.
"""

import json
import random
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute
from tidemark.functions.envelope import decode_payload
from tidemark.plans import streams


def write_files(folder, tables):
    folder.mkdir(parents=True, exist_ok=True)
    n = len(list(folder.glob("*.parquet")))
    for i, t in enumerate(tables):
        pq.write_table(t, folder / f"part-{n + i:05d}.parquet")


def chunks(table, k, seed=7):
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    return [table.take(sorted(idx[i::k])) for i in range(k)]


@pytest.fixture(scope="module")
def source(sf001):
    return pq.read_table(f"{sf001}/change_records.parquet")


def replay_rows(spark, source_dir):
    archive = spark.read.parquet(f"{source_dir}/change_records.parquet").select(decode_payload(F.col("data")).alias("record"))
    return sorted(tuple(r) for r in streams.replay_archive(archive).collect())


def test_upsert_stream_independent_of_batches_and_restart(spark, source, sf001, tmp_path):
    parts = chunks(source, 6)
    landing = tmp_path / "landing"
    write_files(landing, parts[:3])
    root = str(tmp_path / "job")
    streams.stream_to_keyed_table(spark, str(landing), root=root, glob="*.parquet", max_files=1)
    write_files(landing, parts[3:])
    final = streams.stream_to_keyed_table(spark, str(landing), root=root, glob="*.parquet", max_files=2)
    got = sorted(tuple(r) for r in final.collect())
    assert got == replay_rows(spark, sf001)
    one_shot = streams.stream_to_keyed_table(spark, str(landing), root=str(tmp_path / "once"), glob="*.parquet")
    assert sorted(tuple(r) for r in one_shot.collect()) == got
    table = streams.kept_rows_table(spark, root)
    assert len(table.batches()) == 5


def test_cdc_stream_restart_matches_batch_apply(spark, source, sf001, tmp_path):
    parts = chunks(source, 4, seed=3)
    landing = tmp_path / "landing"
    root = str(tmp_path / "job")
    write_files(landing, parts[:2])
    streams.cdc_stream_apply(spark, str(landing), root=root, glob="*.parquet", max_files=1)
    write_files(landing, parts[2:])
    final = streams.cdc_stream_apply(spark, str(landing), root=root, glob="*.parquet", max_files=1)
    got = {r.id: (r.name, r.gender, r.time_stamp, r.changed_at.replace(tzinfo=timezone.utc)) for r in final.collect()}
    assert got == brute.cdc_apply(sf001)
    quarantined = spark.read.parquet(f"{root}/quarantine")
    assert quarantined.where("reason <> 'other_table'").count() == len(brute.quarantine(sf001))
    assert quarantined.where("reason = 'other_table'").count() > 0


def test_empty_batches_commit_nothing(spark, source, tmp_path):
    def person_fields(b):
        try:
            d = json.loads(b.decode("utf-8", "replace")).get("data") or {}
        except (ValueError, AttributeError):
            return False
        return isinstance(d, dict) and all(d.get(f) is not None for f in ("id", "name", "gender", "time_stamp"))

    keep = [not person_fields(b) for b in source.column("data").to_pylist()]
    none_kept = source.filter(pa.array(keep))
    landing = tmp_path / "landing"
    write_files(landing, [none_kept, source.slice(0, 50)])
    root = str(tmp_path / "job")
    streams.stream_to_keyed_table(spark, str(landing), root=root, glob="*.parquet", max_files=1)
    assert len(streams.kept_rows_table(spark, root).batches()) == 1


def test_archive_restart_writes_no_row_twice(spark, source, tmp_path):
    parts = chunks(source, 3)
    landing = tmp_path / "landing"
    root = str(tmp_path / "job")
    write_files(landing, parts[:1])
    streams.raw_stream_archive(spark, str(landing), root=root, glob="*.parquet")
    streams.raw_stream_archive(spark, str(landing), root=root, glob="*.parquet")
    write_files(landing, parts[1:])
    back = streams.raw_stream_archive(spark, str(landing), root=root, glob="*.parquet", max_files=1)
    want = sorted(b.decode("utf-8", "replace") for b in source.column("data").to_pylist())
    assert sorted(r.record for r in back.collect()) == want


def test_redeliveries_dropped_across_batches(spark, source, tmp_path):
    parts = chunks(source, 3, seed=11)
    landing = tmp_path / "landing"
    write_files(landing, parts + [parts[0].slice(0, 40)])
    out = streams.drop_redelivered_records(spark, str(landing), root=str(tmp_path / "job"), glob="*.parquet", max_files=1)
    rows = out.collect()
    pairs = {(s, q) for s, q in zip(source.column("shard").to_pylist(), source.column("sequence").to_pylist())}
    assert len(rows) == len(pairs)
    assert {(r.shard, r.sequence) for r in rows} == pairs


def test_start_position_kept_across_restarts(spark, source, tmp_path):
    parts = chunks(source, 2)
    landing = tmp_path / "landing"
    root = str(tmp_path / "job")
    start = datetime(2025, 3, 8, tzinfo=timezone.utc)
    write_files(landing, parts[:1])
    streams.stream_from_latest(spark, str(landing), start=start, root=root, glob="*.parquet")
    write_files(landing, parts[1:])
    moved = datetime(2025, 3, 12, tzinfo=timezone.utc)
    out = streams.stream_from_latest(spark, str(landing), start=moved, root=root, glob="*.parquet")
    got = sorted((r.sequence, r.shard) for r in out.collect())
    want = sorted(
        (q, s) for q, s, a in zip(source.column("sequence").to_pylist(), source.column("shard").to_pylist(),
                                  source.column("arrival_ts").to_pylist()) if a > start
    )
    assert got == want


def test_compaction_keeps_stream_results(spark, source, sf001, tmp_path):
    from tidemark.sources.records import read_records_stream
    from tidemark.streaming import jobs as J

    landing = tmp_path / "landing"
    write_files(landing, chunks(source, 4, seed=5))
    root = str(tmp_path / "job")
    table = streams.change_log_table(spark, root)
    records = read_records_stream(spark, str(landing), "*.parquet", max_files_per_trigger=1)
    J.wait_all(J.apply_change_log_stream(records, table, f"{root}/quarantine", f"{root}/ckpt", compact_every=2))
    assert table.snapshots()
    got = {r.id: (r.name, r.gender, r.time_stamp, r.changed_at.replace(tzinfo=timezone.utc)) for r in table.read().collect()}
    assert got == brute.cdc_apply(sf001)


def kept_count(source):
    n = 0
    for b in source.column("data").to_pylist():
        _, j = brute.parse(b)
        d = brute.obj((j or {}).get("data")) or {}
        vals = (brute.int32(d.get("id")), brute.text_of(d.get("name")), brute.text_of(d.get("gender")), brute.text_of(d.get("time_stamp")))
        n += all(v is not None for v in vals)
    return n


def test_console_tap_shows_every_kept_row(spark, source, sf001):
    rows = streams.stream_console_tap(spark, sf001, seconds=10.0).collect()
    assert len(rows) == kept_count(source)
    longest = max(len(r.name) for r in rows)
    assert longest == max(len(n) for n in (brute.text_of((brute.obj((brute.parse(b)[1] or {}).get("data")) or {}).get("name")) for b in source.column("data").to_pylist()) if n)


def test_console_tap_keeps_its_rows_in_shared_files(spark, source, sf001):
    from tidemark.session import scratch_root

    shown = streams.stream_console_tap(spark, sf001, seconds=1.0)
    files = shown.inputFiles()
    assert files and all(f"{scratch_root(spark)}/" in f for f in files)
    assert shown.count() == kept_count(source)


def test_batch_counts_cover_every_row(spark, source, tmp_path):
    landing = tmp_path / "landing"
    write_files(landing, chunks(source, 3))
    from tidemark.sources.records import read_records_stream
    from tidemark.streaming import jobs as J

    out = str(tmp_path / "counts")
    J.wait_all(J.count_batches(read_records_stream(spark, str(landing), "*.parquet", max_files_per_trigger=1), out, str(tmp_path / "ck")))
    counts = spark.read.parquet(out).select("batch_id", "rows").collect()
    assert len(counts) == 3 and sum(r.rows for r in counts) == source.num_rows


def test_window_counts_include_late_records(spark, source, sf001, tmp_path):
    from collections import Counter
    from datetime import timedelta

    want = Counter()
    for r, text, j, m, d in brute.distinct_rows(sf001):
        if not m or m.get("schema-name") != "public" or m.get("table-name") != "person" or m.get("record-type") != "data":
            continue
        ts, op = brute.instant(m.get("timestamp")), brute.norm_op(m.get("operation"))
        if ts is None or op not in brute.OPS:
            continue
        start = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
        want[(start, op)] += 1
    got = {(r.window_start.replace(tzinfo=timezone.utc), r.operation): r.changes for r in streams.stream_window_agg(spark, sf001).collect()}
    assert got == dict(want)
    assert all((r.window_end - r.window_start) == timedelta(minutes=10) for r in streams.stream_window_agg(spark, sf001).collect())


def test_evolving_stream_adds_new_fields(spark, sf001):
    out = streams.evolve_stream(spark, sf001)
    cols = set(out.columns)
    assert {"id", "name", "gender", "time_stamp"} <= cols
    extra = cols - {"id", "name", "gender", "time_stamp", "operation", "changed_at"}
    assert {"email", "address", "phones", "prefs"} <= extra
    ids = [r.id for r in out.collect()]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_job_matches_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = sorted(tuple(r) for r in streams.stream_to_keyed_table(spark, tables).collect())
    assert got == brute.kept_rows_table(tables)
    assert sorted(tuple(r) for r in streams.archive_replay_to_table(spark, tables).collect()) == got


def test_bounded_dedupe_state_drops_the_same_repeats(spark, source, tmp_path):
    from tidemark.sources.records import read_records_stream
    from tidemark.streaming import jobs as J

    parts = chunks(source, 3, seed=2)
    landing = tmp_path / "landing"
    write_files(landing, parts + [parts[1].slice(0, 30)])
    out = str(tmp_path / "out")
    stream = read_records_stream(spark, str(landing), "*.parquet", max_files_per_trigger=1)
    J.wait_all(J.drop_redelivered(stream, out, str(tmp_path / "ck"), retention="3650 days"))
    rows = spark.read.parquet(out).collect()
    pairs = set(zip(source.column("shard").to_pylist(), source.column("sequence").to_pylist()))
    assert sorted((r.shard, r.sequence) for r in rows) == sorted(pairs)


def test_bounded_dedupe_keeps_old_records_that_are_read_late(spark, source, tmp_path):
    from tidemark.sources.records import read_records_stream
    from tidemark.streaming import jobs as J

    by_arrival = source.sort_by([("arrival_ts", "descending")])
    parts = [by_arrival.slice(i * by_arrival.num_rows // 3, by_arrival.num_rows // 3 + 1) for i in range(3)]
    landing = tmp_path / "landing"
    for part in [*parts, parts[0].slice(0, 30)]:
        write_files(landing, [part])
        stream = read_records_stream(spark, str(landing), "*.parquet")
        J.wait_all(J.drop_redelivered(stream, str(tmp_path / "out"), str(tmp_path / "ck"), retention="1 hour"))
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    pairs = set(zip(source.column("shard").to_pylist(), source.column("sequence").to_pylist()))
    assert sorted((r.shard, r.sequence) for r in rows) == sorted(pairs)


def test_latest_start_skips_the_backlog(spark, source, tmp_path):
    from tidemark.sources.records import read_records_stream
    from tidemark.streaming import jobs as J

    landing = tmp_path / "landing"
    write_files(landing, [source.slice(0, 100)])
    root = tmp_path / "job"
    stream = read_records_stream(spark, str(landing), "*.parquet", start="latest", start_marker=str(root / "start"))
    J.wait_all(J.to_files(stream.select("sequence"), str(root / "out"), str(root / "ck")))
    assert spark.read.schema("sequence bigint").parquet(str(root / "out")).count() == 0
