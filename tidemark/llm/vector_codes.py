"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebook of each part is refined over all vectors by rounds of assigning and averaging. To find
the nearest entry, a part is first placed in a cell of a coarse grid. For a cell, an entry whose least
distance to the cell's box exceeds another entry's greatest distance can't be nearest to anything
inside. The entries that remain are worked out once per cell and kept, and only those are compared
exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.vectors import integer_vectors
from tidemark.sources.tables import load

#: Cells whose entries a task keeps at a time, for each part.
KEPT_CELLS = 1 << 16
#: Numbers held at once while cells or parts are compared with entries.
BLOCK = 1 << 18


class Cells:
    """The nearest entry of one codebook for points, by the grid cell that holds each point."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(-1)
        near = np.sqrt(np.median(apart[apart > 0])) if apart.any() else 1.0
        # A box whose diagonal is a small share of the entries' distance leaves few entries in question.
        self.width = max(1, int(near / (4 * np.sqrt(entries.shape[1]))))
        self.kept: dict[bytes, np.ndarray] = {}

    def _open(self, cells: np.ndarray) -> None:
        """Work out which entries can be nearest inside each of the given cells."""
        # Everything is doubled, so that the middle of a box is a whole number.
        middles, reach = cells * (2 * self.width) + self.width - 1, self.width - 1
        step = max(1, BLOCK // self.entries.size)
        for i in range(0, len(cells), step):
            off = np.abs(middles[i : i + step, None] - 2 * self.entries)
            least = (np.maximum(off - reach, 0) ** 2).sum(-1)
            most = ((off + reach) ** 2).sum(-1)
            for cell, open_ in zip(cells[i : i + step], least <= most.min(1, keepdims=True)):
                self.kept[cell.tobytes()] = np.flatnonzero(open_)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the lower of equally near ones, and the squared distance to it."""
        cells = points // self.width
        keys = [c.tobytes() for c in cells]
        if len(self.kept) > KEPT_CELLS:
            self.kept.clear()
        new = {k: i for i, k in enumerate(keys) if k not in self.kept}
        if new:
            self._open(cells[list(new.values())])
        lists = [self.kept[k] for k in keys]
        sizes = np.array([len(x) for x in lists])
        starts = np.cumsum(sizes) - sizes
        entry = np.concatenate(lists)
        gaps = np.repeat(points, sizes, axis=0) - self.entries[entry]
        distance = (gaps * gaps).sum(-1)
        best = np.minimum.reduceat(distance, starts)
        # Entries stand in ascending order, so the first one at the least distance is the lowest.
        at = np.flatnonzero(distance == np.repeat(best, sizes))
        first = at[np.searchsorted(at, starts)]
        return entry[first], best


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray):
    """Blocks of each batch: the batch's rows, their vectors by part, the entries chosen and the distances."""
    parts, _, width = books.shape
    cells = [Cells(book) for book in books]
    for batch in batches:
        for i in range(0, batch.num_rows, 1024):
            rows = batch.slice(i, 1024)
            points = _matrix(rows.column("vector"), parts * width).reshape(-1, parts, width)
            found = [c.nearest(np.ascontiguousarray(points[:, p])) for p, c in enumerate(cells)]
            yield rows, points, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the floored mean of the parts that it is nearest to."""
    parts, entries, width = books.shape

    def sums(batches):
        total, count = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for _, points, codes, _ in _assigned(batches, books):
            for p in range(parts):
                np.add.at(total[p], codes[:, p], points[:, p])
                count[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict(
            {"part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])},
            pa.schema([("part", pa.int64()), ("entry", pa.int64()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]),
        )

    partial = vectors.select("vector").mapInArrow(sums, "part long, entry long, n long, total array<long>")
    totals = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(width)]
    new = books.copy()
    # At most one row per codebook entry comes back.
    for part, entry, n, *total in partial.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
        new[part, entry] = np.array(total) // n
    return new


def vector_codes(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """Each vector's code: vec_id, code, error, label_error, codebooks_sha256.

    ``code`` holds two hex digits for each part, so ``entries`` is 256 at most. ``error`` is the squared
    distance between the vector and what its code stands for, in units of 1 / scale, and
    ``label_error`` its sum over the rows with the same label; rows without a label form one group.
    The codebooks start from the vectors with the smallest ids; rows without an id come last, and
    rows with the same id are taken in the order of their components. Repeated rows count each time.
    Vectors that are null or hold null or non-finite components are left out, and shorter vectors end
    in zeros. An empty table gives an empty result. Components have to stay below 100,000 in size,
    so that distances fit 64 bits.
    """
    rows, length = integer_vectors(table.select("vec_id", "label", "embedding"), scale, parts)
    vectors = stored(rows, "whole-vectors")
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    if not first or not length:
        books = np.zeros((parts, len(first), 0), np.int64)
    else:
        books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
        for _ in range(rounds):
            books = refined(vectors, np.ascontiguousarray(books))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()

    def encode(batches):
        for rows, _, codes, distances in _assigned(batches, books):
            code = [c.tobytes().hex() for c in codes.astype(np.uint8)]
            columns = [rows.column("vec_id"), rows.column("label"), pa.array(code), pa.array(distances.sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    if length:
        coded = vectors.mapInArrow(encode, schema)
    else:  # vectors without components all match the first entry
        coded = vectors.select("vec_id", "label", F.lit("00" * parts).alias("code"), F.lit(0).cast("long").alias("error"))
    coded = stored(coded, "vector-codes").alias("c")
    # Stored first, so that Spark knows its size and sends it to all tasks only where it is small.
    labels = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").alias("l")
    return coded.join(labels, F.col("c.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding."""
    return vector_codes(load(spark, tables_dir, "embeddings"))
