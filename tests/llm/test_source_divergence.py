import re
from collections import Counter, defaultdict

import pytest

from tests.llm.conftest import prose
from tidemark.llm import source_divergence as divergence
from tidemark.llm.source_divergence import source_divergence, text_terms
from tidemark.sources.tables import load

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def brute(rows):
    """The same comparison, term by term over the whole vocabulary."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [t.translate(CAPITALS) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= 3]
        sources = {s: c for (at, s), c in counts.items() if at == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, p in own.items():
            pairs = [(o, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for o, q in own.items() if o != s]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, i, v, r) for r, (i, v) in enumerate(items, 1) if part == "pair" or r <= 200]
    return sorted(out)


def collected(df):
    return sorted(map(tuple, df.collect()))


def test_sources_match_brute_force(spark, sf0001):
    docs = load(spark, sf0001, "documents")
    rows = docs.select("doc_id", "text", "lang", "source").collect()
    assert collected(source_divergence(docs)) == brute(map(tuple, rows))


# Made-up documents: nulls, empty texts, a source without terms, repeated rows, equal values, other scripts.
ODD = [
    (1, "Tea tea TEA, milk; Ärger ärger", "en", "b"),
    (1, "Tea tea TEA, milk; Ärger ärger", "en", "b"),
    (2, "tea milk 水水 honey", "en", None),
    (3, "honey milk tea", "en", "a"),
    (4, None, "en", "quiet"),
    (5, "", None, "a"),
    (6, "one two three", "xx", "a"),
    (7, "four", "xx", "b"),
    (None, "honey honey honey", "en", "a"),
    (8, "milk " * 300_000, "en", "long"),
]


def test_odd_rows(documents):
    got = collected(source_divergence(documents(ODD)))
    assert got == brute(ODD)
    assert ("xx", "a", "pair", "b", 0, 1) in got  # no term is in three documents


def test_empty_table(documents):
    assert source_divergence(documents([(1, "a", "en", "s")]).limit(0)).collect() == []


def test_counts_passed_on_early(documents, monkeypatch):
    rows = [(i, prose(i, 40), "en", "abc"[i % 3]) for i in range(60)]
    monkeypatch.setattr(divergence, "KEPT_TERMS", 1)
    assert collected(source_divergence(documents(rows))) == brute(rows)


@pytest.mark.parametrize("portion", [1, 7, 1 << 20])
def test_terms_of_a_text_cut_in_portions(monkeypatch, portion):
    monkeypatch.setattr(divergence, "PORTION", portion)
    assert text_terms("Één two-TWO\n42 two é".encode()) == {"Één".encode(): 1, b"two": 3, "é".encode(): 1}
