import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tidemark.llm.components import components
from tidemark.llm.exact_dedup import EXACT_GROUPS_SQL, drop_duplicates, duplicate_groups, exact_duplicates_job
from tidemark.llm.near_dedup import drop_near_duplicates, near_duplicates

ROWS = [
    (5, "a  b\tc", "en", "s"),
    (3, "a b c", "en", None),
    (9, "a b c ", None, "s"),
    (1, None, None, None),
    (2, "", "en", "s"),
    (4, " ", "en", "s"),
    (7, "a b c", "en", "s"),
    (7, "a b c", "de", "t"),
    (None, "only without id", "en", "s"),
    (8, "x" * 300_000, "en", "s"),
]


def brute_groups(rows):
    clean = [re.sub(r"[ \t-\r]+", " ", t or "") for _, t, *_ in rows]
    out = []
    for (i, *_), t in zip(rows, clean):
        ids = [j for (j, *_), u in zip(rows, clean) if u == t]
        keep = min((j for j in ids if j is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    return sorted(out, key=str)


def weak_digest(text):
    """A digest that many texts share, made up to test collisions."""
    return F.substring(F.sha2(text, 256), 1, 0)


def test_exact_groups_match_sql(spark, sf0001):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf0001}/documents.parquet')")
    want = connection.execute(EXACT_GROUPS_SQL).fetchall()
    assert sorted(map(tuple, exact_duplicates_job(spark, sf0001).collect())) == sorted(want)


@pytest.mark.parametrize("digest", [None, weak_digest])
def test_exact_groups_match_brute_force(documents, digest):
    docs = documents(ROWS)
    got = duplicate_groups(docs, **({"digest": digest} if digest else {})).collect()
    want = brute_groups(ROWS)
    if digest:
        assert sorted((tuple(r)[:4] for r in got), key=str) == sorted((w[:4] for w in want), key=str)
    else:
        assert sorted(map(tuple, got), key=str) == want


def test_each_text_stays_once(documents):
    docs = documents(ROWS)
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 9, 1, 4, None, 8], key=str)


def test_empty_tables(documents):
    empty = documents(ROWS).limit(0)
    assert duplicate_groups(empty).collect() == [] and drop_duplicates(empty).collect() == []
    assert near_duplicates(empty).collect() == [] and drop_near_duplicates(empty).collect() == []


def brute_components(rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_near_copies_match_brute_force(documents):
    base = prose(3, 120).split()
    rows = [(100 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(0, 60, 3)]  # near copies of one text
    rows += [(200 + k, " ".join(base[6 * k :] + prose(50 + k, 6 * k).split())) for k in range(12)]  # drifting apart
    rows += [(300 + k, prose(k, 40)) for k in range(20)]
    rows += [(1, None), (2, ""), (3, "one two"), (4, "ONE  two"), (5, "one two three"), (6, rows[0][1].upper()), (7, "\n ")]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents([(i, t, "en", "s") for i, t in rows])).collect()}
    assert got == brute_components(rows)


def test_near_copies_without_id_or_repeated(documents):
    text = prose(1, 30)
    docs = documents([(None, prose(2, 30), "en", "s"), (4, text, "en", "s"), (4, text, "en", "t"), (None, text, "en", "s"), (6, text + " more", None, None)])
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, None, True), (4, 4, True), (4, 4, True), (None, 4, True), (6, 4, False)], key=str)
    assert drop_near_duplicates(docs).columns == docs.columns


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert got == want
