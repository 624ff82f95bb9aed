"""Hashes of whole rows, for comparing tables by digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of a row, ``h1`` and ``h2``, with nulls told apart from any value."""
    parts = [p for c in columns for p in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"h{seed}") for seed in (1, 2)]
