from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import brute
from tidemark.operators.changelog import change_order, person_changes
from tidemark.operators.merge import apply_changes
from tidemark.plans import erasure
from tidemark.sources.erasable import ErasableTable


def is_erased(record):
    _, j = brute.parse(record["data"])
    m = brute.obj((j or {}).get("metadata")) or {}
    table = m.get("schema-name"), m.get("table-name")
    return not all(isinstance(t, str) for t in table) or table in (("public", "person"), ("audit", "person_archive"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_keeps_all_other_records(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    asked = {r["partition_key"] for r in brute.rows(tables, "erasure_requests")}
    want = Counter(
        (r["sequence"], r["shard"], r["data"].decode("utf-8", "replace"))
        for r in brute.rows(tables, "change_records")
        if r["partition_key"] not in asked or not is_erased(r)
    )
    assert Counter(map(tuple, erasure.erase_persons(spark, tables).collect())) == want


@pytest.fixture(scope="module")
def erased(spark, sf001, tmp_path_factory):
    records, requests = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("change_records", "erasure_requests"))
    store = erasure.store_persons(records, str(tmp_path_factory.mktemp("persons")))
    before = Counter(map(tuple, store.live.read().collect()))
    return store, before, erasure.erase(store, requests).collect()


def test_live_persons_are_those_of_the_remaining_archive(erased):
    store, before, _ = erased
    live = Counter(map(tuple, store.live.read().collect()))
    records = store.archive.read().select("sequence", "shard", "partition_key", F.lit(None).cast("timestamp").alias("arrival_ts"), F.encode("record", "UTF-8").alias("data"))
    replayed = apply_changes(person_changes(records), "id", change_order()).select(*erasure.PERSON_COLUMNS)
    assert live == Counter(map(tuple, replayed.collect())) and live != before


def test_no_stored_version_of_an_erased_key_is_left(erased, sf001):
    store, _, _ = erased
    asked = {r["partition_key"] for r in brute.rows(sf001, "erasure_requests")}
    assert not asked & {r.partition_key for r in store.versions.read().select("partition_key").distinct().collect()}


def test_erased_records_are_counted_per_request(erased, sf001):
    counts = Counter(r["partition_key"] for r in brute.rows(sf001, "change_records") if is_erased(r))
    want = {r["request_id"]: counts[r["partition_key"]] if r["partition_key"] is not None else 0 for r in brute.rows(sf001, "erasure_requests")}
    assert {r.request_id: r.erased_records for r in erased[2]} == want


def test_only_folders_of_requested_keys_are_rewritten(spark, tmp_path):
    """Made-up rows: one folder loses all its rows, the others keep their files."""
    table = ErasableTable(spark, str(tmp_path / "t"), "k", buckets=16)
    table.write(spark.createDataFrame([(str(i), i) for i in range(8)] + [("3", 9), (None, 5)], "k string, v int"))

    def files():
        return {p.parent.name: p.name for p in Path(tmp_path / "t").rglob("part-*.parquet")}

    before = files()
    keys = spark.createDataFrame([("3",), ("3",), ("unknown",), (None,)], "k string")
    touched = table.rewrite(keys, lambda rows: rows.where("k IS NULL OR k <> '3'"))
    after = files()
    assert {b for b in before if after[b] == before[b]} == {b for b in before if int(b.split("=")[1]) not in touched}
    assert sorted(r.v for r in table.read().collect()) == [0, 1, 2, 4, 5, 5, 6, 7]
    assert table.rewrite(keys.where("k IS NULL"), lambda rows: rows.limit(0)) == []
