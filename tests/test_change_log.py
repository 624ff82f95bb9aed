from datetime import timezone

import pytest

from tests import brute
from tidemark.plans import change_log


def utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts is not None and ts.tzinfo is None else ts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_cdc_apply_matches_brute_force(spark, tables):
    got = {r.id: (r.name, r.gender, r.time_stamp, utc(r.changed_at)) for r in change_log.cdc_apply(spark, tables).collect()}
    assert got == brute.cdc_apply(tables)


def test_quarantine_matches_brute_force(spark, tables):
    got = sorted((r.shard, r.sequence, r.reason) for r in change_log.change_quarantine(spark, tables).collect())
    assert got == brute.quarantine(tables)


def test_scd2_history_matches_brute_force(spark, tables):
    got = sorted(
        ((r.id, r.name, r.gender, r.time_stamp, utc(r.valid_from), utc(r.valid_to), r.is_current)
         for r in change_log.person_scd2_history(spark, tables).collect()),
        key=repr,
    )
    assert got == brute.scd2(tables)


def test_stale_changes_match_brute_force(spark, tables):
    got = sorted((r.shard, r.sequence) for r in change_log.ignored_stale_changes(spark, tables).collect())
    assert got == brute.stale(tables)


def test_bucket_width_does_not_change_ordered_scans(spark, data_root):
    tables = f"{data_root}/sf0.01"
    for job in (change_log.person_scd2_history, change_log.ignored_stale_changes):
        fine = sorted((tuple(r) for r in job(spark, tables, bucket_seconds=1).collect()), key=repr)
        coarse = sorted((tuple(r) for r in job(spark, tables, bucket_seconds=86_400 * 30).collect()), key=repr)
        assert fine == coarse
