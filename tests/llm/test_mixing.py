from collections import defaultdict
from itertools import product

import pytest

from tests.llm.conftest import prose
from tidemark.llm.mixing import mix, mixed_documents, subset_sum


def test_subset_sum_matches_brute_force():
    for sizes, counts, budget in [([7, 5, 3], [2, 1, 2], 16), ([9, 4], [1, 3], 10), ([6], [5], 20), ([8, 8], [1, 1], 7), ([], [], 5), ([2, 3], [4, 4], 0)]:
        taken = subset_sum(sizes, counts, budget)
        best = max(t for n in product(*(range(c + 1) for c in counts)) if (t := sum(a * b for a, b in zip(sizes, n))) <= budget)
        assert sum(a * b for a, b in zip(sizes, taken)) == best and all(t <= c for t, c in zip(taken, counts))


def shares(sizes, weights=(3, 1, 2)):
    """Targets by sharing the excess again until no source is above its most."""
    order = sorted(k for k in sizes if k is not None) + [None] * (None in sizes)
    weight, full, budget = {k: weights[i % 3] for i, k in enumerate(order)}, set(), 1.5 * sum(sizes.values())
    while True:
        rest = budget - sum(2 * sizes[k] for k in full)
        each = {k: rest * weight[k] / sum(weight[j] for j in sizes if j not in full) for k in sizes if k not in full}
        over = {k for k, t in each.items() if t > 2 * sizes[k]}
        if not over:
            return {k: each.get(k, 2 * sizes[k]) for k in sizes}
        full |= over


@pytest.mark.parametrize("sources", [["a", "b", "c", "d", None], ["only"]])
def test_each_source_comes_near_its_target(documents, sources):
    rows = [(i, prose(i, 1 + i * 7 % 41), "en", sources[i * i % len(sources)]) for i in range(400)]
    rows += [(1000, None, "en", "a"), (1001, "", None, None), (1002, "same words", "en", "b"), (1002, "same words", "en", "b"), (None, "no id here", "en", "b")]
    docs = documents(rows)
    got = mix(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.times <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.times * r.size
        target[r.source] = r.target
    assert len(got) == len(rows) and all(r.source_size == sizes[r.source] for r in got)
    for source, want in shares(dict(sizes)).items():
        assert abs(target[source] - want) < 1e-6 and abs(taken[source] - want) <= 2
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(3)).collect()))
    assert mixed_documents(docs).columns == docs.columns


def test_nothing_to_mix(documents):
    assert mix(documents([])).collect() == []
    assert [(r.times, r.target) for r in mix(documents([(1, " ", "en", "a"), (2, None, None, None)])).collect()] == [(0, 0.0)] * 2


def test_documents_without_or_with_repeated_ids_fill_their_targets(documents):
    rows = [(i % 50 if i % 2 else None, prose(i, 1 + i * 7 % 23), "en", "ab"[i % 3 % 2]) for i in range(300)]
    target, taken = {r.source: r.target for r in mix(documents(rows)).collect()}, defaultdict(int)
    for r in mixed_documents(documents(rows)).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
