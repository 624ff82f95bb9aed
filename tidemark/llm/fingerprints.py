"""Fingerprints of documents as sums of vectors hashed from their paragraphs.

A text's fingerprint is the sum of a wide vector for each paragraph, with every entry modulo a power
of two. It doesn't depend on the order of the paragraphs, and adding or removing one only adds or
subtracts its vector, so a changed document needs no new pass over its text.

The first entries of a paragraph's vector are a digest of it as a whole: they settle equality. The
others count its word triples in hashed places, with a sign, so that the distance of two sums tells
how many triples two texts share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tidemark.llm.hashing import document_shingles, document_words, mix, portions

#: Entries modulo 2**32 that tell texts apart.
EXACT = 32
#: Entries modulo 2**32 that tell how alike texts are. They are written in 16 bits each if all of them fit.
COUNTS = 128
#: Words in a row that are counted together.
TRIPLE = 3


def paragraph_sums(texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The sums of the vectors of all lines of each text, as (uint32 entries, int32 entries)."""
    sums = []
    for part in portions(list(texts)):
        lines = [t.split(b"\n") for t in texts[part]]
        flat = [line for text in lines for line in text]
        triples, bounds = document_shingles(*document_words(flat), TRIPLE)
        triples = mix(triples)
        place, sign = (triples % np.uint64(COUNTS)).astype(np.int64), 1 - 2 * (triples >> np.uint64(63)).astype(np.int64)
        ends = bounds[np.cumsum([0, *map(len, lines)])]
        for text, a, b in zip(lines, ends, ends[1:]):
            digests = b"".join(hashlib.shake_128(line).digest(4 * EXACT) for line in text if line)
            exact = np.frombuffer(digests, "<u4").reshape(-1, EXACT).sum(axis=0, dtype=np.uint32)
            counts = np.bincount(place[a:b], sign[a:b], COUNTS).astype(np.int64).astype(np.int32)
            sums.append((exact, counts))
    return sums


def combined(x: str, y: str, remove: bool = False) -> str:
    """The fingerprint of x's paragraphs together with y's, or without them."""
    change = np.subtract if remove else np.add
    return _write(*(change(a, b) for a, b in zip(_read(x), _read(y))))


def _write(exact: np.ndarray, counts: np.ndarray) -> str:
    short = counts.astype("<i2")
    return base64.b64encode(exact.astype("<u4").tobytes() + (short if (short == counts).all() else counts.astype("<i4")).tobytes()).decode()


def _read(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = base64.b64decode(fingerprint)
    width = (len(data) - 4 * EXACT) // COUNTS
    return np.frombuffer(data, "<u4", EXACT), np.frombuffer(data, f"<i{width}", offset=4 * EXACT).astype(np.int32)


def text_fingerprint(text: str | None) -> str:
    return _write(*paragraph_sums([(text or "").encode()])[0])


def alike(x: str, y: str) -> float:
    """About the share of word triples that two texts have in common, from 0 to 1; 1 for equal fingerprints."""
    if x == y:
        return 1.0
    a, b = (_read(f)[1].astype(np.float64) for f in (x, y))
    size = (a**2).sum() + (b**2).sum()
    return float(np.clip(2 * (a * b).sum() / size, 0, 1)) if size else 0.0


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text. Null counts as empty; empty lines add nothing, so blank texts are equal."""
    return pd.Series([_write(*s) for s in paragraph_sums([(t or "").encode() for t in texts])], dtype="object")


@F.pandas_udf(DoubleType())
def likeness(x: pd.Series, y: pd.Series) -> pd.Series:
    """How alike the texts of two fingerprints are; null if one is null."""
    return pd.Series([None if a is None or b is None else alike(a, b) for a, b in zip(x, y)], dtype="float64")


def document_fingerprints(docs: DataFrame, text: str | Column = "text") -> DataFrame:
    """The fingerprint of every document: doc_id, fingerprint. Repeated rows are repeated."""
    return docs.select("doc_id", fingerprint(text).alias("fingerprint"))
