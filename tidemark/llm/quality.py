"""Quality scores by a regularised quadratic discriminant over document statistics.

Each class of labelled documents is described by the mean and covariance of a few transformed
statistics of its texts. A document's score compares its log densities under the two classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import document_words, portions
from tidemark.llm.storage import stored
from tidemark.sources.tables import load

#: How far each class's covariance is drawn to the variances of all documents.
SHRINKAGE = 0.05
#: Least score of a document that is predicted to be good.
THRESHOLD = 0.7

_KINDS = np.full(256, 0, np.uint8)  # letters, and the bytes of all characters beyond ASCII
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\v\f\r", b"\n", b".,;:'\"()-?"), 1):
    _KINDS[list(_chars)] = _kind
_KINDS[[b for b in range(128) if not _KINDS[b] and not chr(b).isalpha()]] = 6  # other signs

STATISTICS = ("length", "capitals", "digits", "spaces", "lines", "punctuation", "signs", "word_length", "distinct", "commonest", "repeated")


def _statistics(text: bytes, words: np.ndarray) -> list[float]:
    """STATISTICS of one text. Shares are taken by their square root, sizes by their logarithm."""
    if not len(words):
        return [float(np.log1p(len(text)))] + [0.0] * (len(STATISTICS) - 1)
    shares = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=7)[1:] / len(text)
    _, counts = np.unique(words, return_counts=True)
    among_words = (len(counts) / len(words), counts.max() / len(words), (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0)
    return [float(np.log(len(text))), *np.sqrt(shares), float(np.log(len(text) / len(words))), *np.sqrt(among_words)]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        rows = []
        for part in portions(texts):
            words, bounds = document_words(texts[part])
            rows += [_statistics(t, words[a:b]) for t, a, b in zip(texts[part], bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])


@dataclass(frozen=True)
class Discriminant:
    """For both classes: the share of documents, the mean, and the inverse of the covariance's Cholesky factor."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray], ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely each row is of class 1, from 0 to 1; 0.5 if a class was missing."""
        if len(self.classes) < 2:
            return np.full(len(x), 0.5)
        log = []
        for share, mean, factor in self.classes:
            away = (x - mean) @ factor.T
            log.append(np.log(share) + np.log(np.diag(factor)).sum() - 0.5 * (away**2).sum(axis=1))
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))


def fit(rows: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """The discriminant of (x, label). Only sums over each class leave the executors."""
    k = len(STATISTICS)
    cells = [(i, j) for i in range(k) for j in range(i, k)]
    sums = rows.groupBy("label").agg(
        F.count("*"), *(F.sum(F.col("x")[i]) for i in range(k)), *(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in cells)
    )
    found = {}
    for label, n, *values in sums.where("label IN (0, 1)").collect():
        mean, products = np.array(values[:k]) / n, np.zeros((k, k))
        for (i, j), v in zip(cells, values[k:]):
            products[i, j] = products[j, i] = v / n
        found[label] = (n, mean, products)
    if len(found) < 2:
        return Discriminant(())
    total = sum(n for n, _, _ in found.values())
    mean = sum(n * m for n, m, _ in found.values()) / total
    spread = np.diag(sum(n * np.diag(p) for n, _, p in found.values()) / total - mean**2 + 1e-6)
    classes = []
    for label in (0, 1):
        n, mean, products = found[label]
        covariance = (1 - shrinkage) * (products - np.outer(mean, mean)) + shrinkage * spread
        classes.append((n / total, mean, np.linalg.inv(np.linalg.cholesky(covariance))))
    return Discriminant(tuple(classes))


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are not learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The quality of every text: doc_id, held_out, score (0 to 1), predicted (0 or 1).

    ``labels`` holds (doc_id, quality), 1 for good. A score depends on the text alone; null counts
    as empty, and an empty text is scored by its length. Labels other than 0 and 1, or without a
    document, teach nothing; without both classes all scores are 0.5. Repeated rows are repeated.
    """
    measured = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, "doc_id long, x array<double>"), "statistics")
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    model = fit(measured.join(known, "doc_id"))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x)) if len(x) else [], dtype="float64")

    scored = measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return quality_scores(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
