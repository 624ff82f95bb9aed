import os

import pytest

from tests.llm.conftest import prose
from tidemark.llm import pieces as P

pipeline = pytest.importorskip("corpus_pipeline")


def test_all_stages(spark, documents, tmp_path):
    """Made-up documents: prose in one language, copies, near copies, and texts without letters."""
    texts = [prose(i, 60) for i in range(40)]
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [(100 + i, t.replace(" ", "  "), None, "a") for i, t in enumerate(texts[:10])]  # copies but for their spaces
    rows += [(200 + i, f"{t} end", "en", None) for i, t in enumerate(texts[:10])]  # near copies
    rows += [(300, None, "en", "a"), (301, "12 34", "en", "a"), (None, prose(77, 50), "en", "b")]
    columns = ("doc_id", "text", "lang", "source", "n_chars")
    documents(rows).select(*columns).write.parquet(str(tmp_path / "documents.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    sizes = []
    for name, stage in pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == list(columns), name
        sizes.append(docs.count())
    assert sizes == [61, 51, 41]

    encoded = pipeline.run(spark, str(tmp_path)).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = P.load_pieces(file.read())
    kept = {r.text for r in docs.collect()}
    assert encoded and all(r.lossless for r in encoded)
    assert {P.decode_pieces(r.pieces, pieces) for r in encoded} <= kept
