"""Jobs compared with SQL stating their expected result, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pytest

from tidemark.plans import change_log, extracts, shared_tables, staff, stream_monitor

CASES = [
    ("precombine_latest", staff.precombine_latest, staff.PRECOMBINE_LATEST_SQL),
    ("batch_validation_report", staff.batch_validation_report, staff.BATCH_VALIDATION_SQL),
    ("keyed_initial_load", staff.keyed_initial_load, staff.INITIAL_LOAD_SQL),
    ("bulk_insert_append", staff.bulk_insert_append, staff.BULK_INSERT_APPEND_SQL),
    ("orders_latest_per_customer", shared_tables.orders_latest_per_customer, shared_tables.LATEST_ORDER_PER_CUSTOMER_SQL),
    ("lineitem_composite_dedup", shared_tables.lineitem_composite_dedup, shared_tables.LATEST_LINEITEM_PER_KEY_SQL),
    ("preview_limit", extracts.preview_limit, extracts.PERSON_PREVIEW_SQL),
    ("partitioned_table_write", extracts.partitioned_table_write, extracts.PERSON_EXTRACT_SQL),
    ("shard_throughput", stream_monitor.shard_throughput, stream_monitor.SHARD_THROUGHPUT_SQL),
    ("hot_key_report", stream_monitor.hot_key_report, stream_monitor.HOT_KEYS_SQL),
    ("drop_repeated_payloads", change_log.drop_repeated_payloads, change_log.FIRST_ARRIVAL_PER_PAYLOAD_SQL),
    ("keyed_insert_only", staff.keyed_insert_only, staff.INSERT_ONLY_SQL),
    ("keyed_upsert_event_order", staff.keyed_upsert_event_order, staff.EVENT_ORDER_SQL),
    ("extract_lists_to_csv", extracts.extract_lists_to_csv, extracts.QUESTION_LISTS_SQL),
    ("conversations_list_csv", extracts.conversations_list_csv, extracts.CONVERSATION_TRANSCRIPTS_SQL),
]
TABLES = ("staff_batches", "orders", "lineitem", "person_extract", "change_records", "question_sets", "conversations")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, tables, duck, name, job, sql):
    got = job(spark, tables).collect()
    want = duck.execute(sql).fetchall()
    assert Counter(tuple(norm(v) for v in r) for r in got) == Counter(tuple(norm(v) for v in r) for r in want)
