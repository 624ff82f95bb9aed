import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import top_products as search
from tidemark.llm.top_products import SlicedBlock, signed_digits, top_products
from tidemark.llm.vector_codes import Cells, vector_codes
from tidemark.sources.tables import load

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    def make(rows):
        clashing = ("vector", "row", "code", "error", "block", "part", "n")
        return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in clashing})

    return make


def odd_rows():
    """Made-up vectors: copies, nulls, non-finite components, a repeated id, short and empty vectors."""
    random = np.random.default_rng(5)
    rows = [(i, random.normal(0, 0.2, 8).tolist(), i % 3 or None) for i in range(0, 400, 5)]
    rows += [(i, rows[3][1], 7) for i in range(1000, 1100, 10)]
    rows += [(50, rows[7][1], 1), (50, [9.5, -3.0], 1), (55, [], None)]
    return rows + [(60, None, 1), (65, [1.0, None], 1), (70, [float("nan")], 2), (75, [float("-inf"), 0.0], 2)]


def whole(rows, scale):
    """The rows that count, as matrices."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    values = np.zeros((len(kept), max(len(r[1]) for r in kept)))
    for i, r in enumerate(kept):
        values[i, : len(r[1])] = np.float32(r[1])
    return np.array([r[0] for r in kept]), np.floor(values * scale).astype(int), [r[2] for r in kept]


def brute_products(rows, k=5):
    ids, x, _ = whole(rows, 256)
    out = []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out += [(ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    return sorted(out)


def brute_codes(rows):
    ids, x, labels = whole(rows, 1024)
    first = sorted(range(len(ids)), key=lambda i: (ids[i], x[i].tolist()))[:256]
    points = x.reshape(len(x), 4, -1)
    books = points[first].transpose(1, 0, 2).copy()
    for last in (False,) * 4 + (True,):
        apart = np.stack([((points[:, p, None] - books[p]) ** 2).sum(-1) for p in range(4)], 1)
        codes = apart.argmin(2)
        for p, e in np.ndindex(*books.shape[:2]):
            mine = codes[:, p] == e
            if mine.any() and not last:
                books[p, e] = points[mine, p].sum(0) // mine.sum()
    errors, digest = apart.min(2).sum(1), hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = Counter()
    for label, error in zip(labels, errors):
        by_label[label] += error
    texts = ["".join(f"{c:02x}" for c in code) for code in codes]
    return sorted((i, t, e, by_label[label], digest) for i, t, e, label in zip(ids, texts, errors, labels))


def collected(df):
    return sorted(map(tuple, df.collect()))


def test_given_vectors_match_brute_force(spark, sf0001):
    table = load(spark, sf0001, "embeddings")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    assert collected(top_products(table)) == brute_products(rows)
    assert collected(vector_codes(table)) == brute_codes(rows)


def test_odd_vectors(vectors, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_ROWS", 30)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 4)
    rows = odd_rows()
    assert collected(top_products(vectors(rows))) == brute_products(rows)
    assert collected(vector_codes(vectors(rows))) == brute_codes(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(0, [], 1), (50, [], 1)]])
def test_tables_without_components(vectors, rows):
    table = vectors(rows)
    assert len(top_products(table).collect()) == len(vector_codes(table).collect()) == (0 if len(rows) < 2 else 2)


def test_rows_without_an_id(vectors):
    rows = [(None, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (3, [0.5, 0.5], 1)]
    assert [r.vec_id for r in top_products(vectors(rows)).collect()] == [3]
    assert len(vector_codes(vectors(rows)).collect()) == 3


def test_signed_digits_add_up():
    for value in (*range(-300, 300), 10**12, -(10**12) - 7):
        assert sum((-1) ** s * 2**e for e, s in signed_digits(value)) == value


@pytest.mark.parametrize("size", [1, 63, 64, 65, 1000])
def test_block_keeps_the_greatest_and_their_ties(size):
    random = np.random.default_rng(size)
    vectors = random.integers(-6, 7, (size, 3))
    block = SlicedBlock(vectors)
    for query in (*random.integers(-9, 10, (20, 3)), np.zeros(3, int)):
        scores = vectors @ query
        scores[0] = scores.min() - 1  # passed over
        least = np.sort(scores)[::-1][min(5, size) - 1]
        want = np.flatnonzero((scores >= least) & (np.arange(size) > 0))
        assert block.greatest(query, 5, 0).tolist() == want.tolist()


def test_cells_keep_every_possible_nearest_entry():
    random = np.random.default_rng(2)
    entries = random.integers(-200, 200, (50, 4))
    entries[7] = entries[3]  # equally near: the lower one counts
    points = np.concatenate([random.integers(-300, 300, (2000, 4)), entries])
    apart = ((points[:, None] - entries) ** 2).sum(-1)
    cells = Cells(entries)
    for _ in range(2):  # the second time from the kept cells
        entry, distance = cells.nearest(points)
        assert (entry == apart.argmin(1)).all() and (distance == apart.min(1)).all()
