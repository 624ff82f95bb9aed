"""CSV deliveries, round-trip CSV extracts, partitioned writes and clustering."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import brute_csv as B
from tidemark.functions.csvtext import fields
from tidemark.plans import deliveries, extracts, staff


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_field_split_on_odd_lines(spark):
    # Invented lines covering quoting, doubled quotes, empty fields and \N.
    lines = ['a,,b', ',b', 'a,', '"x,y",2,"he said ""hi"""', '  padded , \\N,""', '"",x', 'only']
    got = [r[0] for r in spark.createDataFrame([(l,) for l in lines], "line string").select(fields("line")).collect()]
    assert got == [B.split(l) for l in lines]


def test_profile_csv_load(spark, tables):
    got = sorted((tuple(r) for r in deliveries.profile_csv_load(spark, tables).collect()), key=repr)
    assert got == B.profile(tables)


def test_schema_discovery(spark, tables):
    kinds, cols = B.types(tables, lower=False)
    want = {(d, i + 1, c, kinds[(d, c)]) for d, cs in cols.items() for i, c in enumerate(cs)}
    got = {tuple(r) for r in deliveries.csv_schema_discovery(spark, tables).collect()}
    assert got == want
    assert spark.catalog.tableExists("delivery_" + sorted(cols)[0].replace("-", "_"))


def test_schema_drift(spark, tables):
    kinds, _ = B.types(tables, lower=True)
    per = {}
    for (d, c), k in kinds.items():
        per.setdefault(d, {})[c] = k
    want, prev = set(), None
    for d in sorted(per):
        old = per.get(prev, {})
        for c in set(old) | set(per[d]):
            o, n = old.get(c), per[d].get(c)
            if o is None:
                want.add((d, prev, c, "added", None, n))
            elif n is None:
                want.add((d, prev, c, "removed", o, None))
            elif o != n:
                want.add((d, prev, c, "retyped", o, n))
        prev = d
    assert {tuple(r) for r in deliveries.csv_schema_drift(spark, tables).collect()} == want


def test_question_lists_round_trip(spark, tables):
    src = pq.read_table(f"{tables}/question_sets.parquet").to_pylist()
    want = Counter(
        (r["id"], r["title"], None if r["questions"] is None else ",".join(q for q in r["questions"] if q is not None), r["updated_at"])
        for r in src
    )
    got = Counter(tuple(r) for r in extracts.extract_lists_to_csv(spark, tables).collect())
    got = Counter({k[:3] + (k[3].replace(tzinfo=None),): v for k, v in got.items()})
    want = Counter({k[:3] + (k[3].astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None),): v for k, v in want.items()})
    assert got == want


def test_conversation_transcripts_round_trip(spark, tables):
    rows = pq.read_table(f"{tables}/conversations.parquet").to_pylist()
    per = {}
    for r in rows:
        per.setdefault(r["conv_id"], []).append(r)

    def key(r):
        return tuple((v is not None, v if v is not None else "") for v in (r["turn"], r["role"], r["text"]))

    want = {c: (len(rs), ",".join(r["text"] for r in sorted(rs, key=key) if r["text"] is not None)) for c, rs in per.items()}
    got = {r.conv_id: (r.turns, r.transcript) for r in extracts.conversations_list_csv(spark, tables).collect()}
    assert got == want


def test_partitioned_write_round_trip(spark, tables):
    src = pq.read_table(f"{tables}/person_extract.parquet").to_pylist()
    def utc(v):
        return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo is not None else v

    got = sorted((tuple(r) for r in extracts.partitioned_table_write(spark, tables).collect()), key=repr)
    assert got == sorted((tuple(utc(v) for v in r.values()) for r in src), key=repr)


def test_partitioned_write_keeps_null_empty_and_case(spark, tmp_path):
    rows = [(1, "M"), (2, "m"), (3, ""), (4, None), (5, "is-M")]
    extracts.partitioned_write(spark.createDataFrame(rows, "id int, gender string"), str(tmp_path), "gender")
    back = spark.read.schema("id int, gender string, gender_folder string").parquet(str(tmp_path))
    assert sorted((r.id, r.gender) for r in back.collect()) == rows and len(list(tmp_path.glob("gender_folder=*"))) == 5
    assert [r.id for r in extracts.rows_with(back, "gender", "M").collect()] == [1]


def test_cluster_files_layout(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = staff.cluster_files(spark, tables, rows_per_file=50)
    files = {}
    for r in rows.select("id", __import__("pyspark.sql.functions", fromlist=["x"]).input_file_name().alias("f")).collect():
        files.setdefault(r.f, []).append(r.id)
    assert all(len(v) <= 50 for v in files.values())
    ranges = sorted((min(v), max(v)) for v in files.values())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    for f in files:
        ids = pq.read_table(f.replace("file://", ""), columns=["id"]).column("id").to_pylist()
        assert ids == sorted(ids)


def test_schema_drift_between_two_frames(spark):
    from pyspark.sql import types as T

    from tidemark.operators.evolution import field_types, schema_drift

    old = spark.createDataFrame([], "name string, age int, city string")
    new = spark.createDataFrame([], "name string, age double, email string")
    got = {tuple(r) for r in schema_drift(field_types(old), field_types(new)).collect()}
    assert got == {("age", "retyped", "int", "double"), ("city", "removed", "string", None), ("email", "added", None, "string")}
    assert T.StringType() == old.schema["name"].dataType
