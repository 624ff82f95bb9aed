"""Exact nearest vectors by inner product, found with a bit-sliced index.

A block of vectors is stored by bit: one bitmap over its rows for each binary digit of each component.
A query's products are then sums of shifted bitmaps, added for all rows at once with bitwise
operations. The greatest sums are found by reading the result's bitmaps from the highest digit down.
The rows that remain, ties at the boundary included, are ranked by their exact products.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import stored
from tidemark.llm.vectors import integer_vectors
from tidemark.sources.tables import load

#: Vectors in a block of the index, and queries that one task answers from it.
BLOCK_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 9


def signed_digits(value: int) -> list[tuple[int, int]]:
    """A number as few signed powers of two: (exponent, 0 to add or 1 to subtract)."""
    digits, exponent = [], 0
    while value:
        if value & 1:
            negative = value & 3 == 3
            digits.append((exponent, int(negative)))
            value += 1 if negative else -1
        value >>= 1
        exponent += 1
    return digits


def add_bitmaps(columns: dict[int, list[np.ndarray]]) -> list[tuple[int, np.ndarray]]:
    """Add numbers given as bitmaps over rows, and return the sums as one bitmap per digit.

    ``columns`` lists, for each exponent, stacks of bitmaps that each add that power of two.
    """
    total, exponent = [], min(columns, default=0)
    while columns:
        stack = np.concatenate(columns.pop(exponent, [np.zeros((0, 0), np.uint64)]))
        while len(stack) > 1:
            # Three bitmaps become one at this exponent and one carried to the next.
            third = len(stack) // 3
            a, b, c = (stack[i * third : (i + 1) * third] for i in range(3)) if third else (stack[:1], stack[1:], None)
            either = a ^ b
            carry, rest = a & b, stack[3 * third :] if third else stack[2:]
            if c is not None:
                carry |= either & c
                either ^= c
            columns[exponent + 1].append(carry)
            stack = np.concatenate([either, rest])
        if len(stack):
            total.append((exponent, stack[0]))
        exponent += 1
    return total


def _rows_set(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8)))


class SlicedBlock:
    """A block of whole-number vectors, stored by bit."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lowest = vectors.min()
        self.bits = max(1, int(vectors.max() - self.lowest).bit_length())
        raised = np.zeros((vectors.shape[1], -(-len(vectors) // 64) * 64), np.uint64)
        raised[:, : len(vectors)] = (vectors - self.lowest).T
        planes = [np.packbits((raised >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1) for b in range(self.bits)]
        plain = np.stack(planes, 1).view(np.uint64)
        #: By sign, component and bit. A subtracted number is added as its complement, which only
        #: shifts all rows' sums by the same amount.
        self.slices = np.stack([plain, ~plain])
        self.every = np.packbits(np.arange(raised.shape[1]) < len(vectors)).view(np.uint64)

    def greatest(self, query: np.ndarray, k: int, without: int | None = None) -> np.ndarray:
        """Rows of which the ``k`` with the greatest products are part, ties of the last included.

        The row ``without`` is passed over.
        """
        columns = defaultdict(list)
        for component, value in enumerate(query.tolist()):
            for exponent, sign in signed_digits(value):
                for bit in range(self.bits):
                    columns[exponent + bit].append((sign, component, bit))
        stacks = defaultdict(list, {e: [self.slices[tuple(np.array(at).T)]] for e, at in columns.items()})
        open_ = self.every.copy()
        if without is not None:
            open_.view(np.uint8)[without // 8] &= 255 ^ (128 >> without % 8)
        taken = np.zeros_like(open_)
        n_taken = 0
        for _, digit in reversed(add_bitmaps(stacks)):
            high = open_ & digit
            n = int(np.bitwise_count(high).sum())
            if n_taken + n >= k:
                open_ = high
                if n_taken + n == k:
                    break
            else:
                taken, n_taken, open_ = taken | high, n_taken + n, open_ & ~digit
        return _rows_set(taken | open_)


def _answers(k: int, length: int):
    """For a block of rows and a block of queries, each query's ``k`` best rows of the block."""

    def matrix(table: pa.Table) -> np.ndarray:
        return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, length)

    def answer(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            ids, block = rows["vec_id"].to_numpy(), SlicedBlock(matrix(rows))
            places = {row: i for i, row in enumerate(rows["row"].to_pylist())}
            for row, query_id, query in zip(queries["row"].to_pylist(), queries["vec_id"].to_pylist(), matrix(queries)):
                near = block.greatest(query, k, places.get(row))
                scores = block.vectors[near] @ query
                best = np.lexsort((ids[near], -scores))[:k]
                found += [(row, query_id, i, s) for i, s in zip(ids[near[best]].tolist(), scores[best].tolist())]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("row", "query_id", "vec_id", "score"), columns)})

    return answer


def top_products(table: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` other vectors with the greatest inner product for each query: query_id, rank, vec_id, score.

    Queries are the vectors whose id is divisible by ``every``; all other rows are searched. Components
    count as floor(scale * x). Equal scores rank by the smaller vec_id. Vectors that are null or hold null
    or non-finite components, and rows without an id, take no part; shorter vectors end in zeros.
    Of rows that repeat an id, each is a query of its own and a candidate for the others. An empty
    table gives an empty result. Scores have to fit 64 bits.

    Rows and queries are dealt into blocks of fixed size, and each task answers one block of queries
    from one block of rows, so its memory doesn't grow with the table.
    """
    rows, length = integer_vectors(table.select("vec_id", "embedding").where("vec_id IS NOT NULL"), scale, 1)
    # A zero component keeps vectors without any from being a special case.
    rows = rows.withColumn("vector", F.concat("vector", F.array(F.lit(0).cast("bigint"))))
    rows = stored(rows.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"), "vector"), "search-rows")
    queries = rows.where(F.col("vec_id") % every == 0)
    blocks, parts = -(-rows.count() // BLOCK_ROWS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1

    def cells(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(n)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy(
            F.col("block").cast("int"), F.col("part").cast("int")
        )

    found = (
        cells(rows, "block", blocks, "part", parts)
        .cogroup(cells(queries, "part", parts, "block", blocks))
        .applyInArrow(_answers(k, length + 1), "row long, query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth."""
    return top_products(load(spark, tables_dir, "embeddings"))
