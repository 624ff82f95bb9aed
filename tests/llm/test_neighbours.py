import pytest

from tidemark.llm.neighbours import with_next


@pytest.mark.parametrize("n", [1, 2, 7, 200])
def test_each_document_meets_the_next_one(documents, n):
    """Made-up rows with repeated ids, rows without an id and clashing columns."""
    ids = [i * 3 % n for i in range(n)] + ([5, 5, None, None] if n > 2 else [])
    rows = [(i, f"t{k}" if k % 5 else None, "en", "s") for k, i in enumerate(ids)]
    order = sorted(rows, key=lambda r: (-(r[0] if r[0] is not None else -1), r[1] is not None, r[1]))
    want = [(a[0], a[1], b[1]) for a, b in zip(order, order[1:] + order[:1])]
    docs = documents(rows).repartition(3)
    got = with_next(docs, ["text"])
    assert got.columns == [*docs.columns, "next_text"]
    assert sorted(((r.doc_id, r.text, r.next_text) for r in got.collect()), key=str) == sorted(want, key=str)


def test_no_documents(documents):
    assert with_next(documents([(1, "a", "en", "s")]).limit(0), ["text"]).collect() == []
