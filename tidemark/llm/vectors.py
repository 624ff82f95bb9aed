"""Embeddings as whole-number vectors of one length, for arithmetic that is exact everywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(table: DataFrame, scale: int, multiple: int = 1) -> tuple[DataFrame, int]:
    """``table`` with ``embedding`` replaced by ``vector``, floor(scale * x) of each component x, and its length.

    Vectors that are null, or that hold a null or non-finite component, are left out. All vectors get
    the length of the longest, rounded up to a multiple of ``multiple``: shorter ones end in zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = table.where(F.col("embedding").isNotNull() & finite)
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = -(-longest // multiple) * multiple
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    zeros = F.array_repeat(F.lit(0).cast("bigint"), F.lit(length) - F.size("embedding"))
    return rows.withColumn("vector", F.concat(scaled, zeros)).drop("embedding"), length
