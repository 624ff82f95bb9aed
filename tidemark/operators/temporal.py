"""Joins between the histories of two tables: each row meets the other side as it stood at the row's own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_floor
from tidemark.operators.ordered import max_before_in_key_order


def with_state_as_of(
    rows: DataFrame,
    key: str,
    at: str,
    changes: DataFrame,
    changes_key: str,
    order: Sequence[str],
    values: Sequence[str],
    bucket_seconds: int = 3600,
    out: str = "state",
) -> DataFrame:
    """Add ``out`` to each row: the last change of its ``key`` at or before its time ``at``.

    ``changes`` is a change log keyed by ``changes_key``; ``order`` names its ordering columns, the
    change time first. ``out`` is a struct of these and ``values``, null where the key had no change by
    then or the row has no key or time. What a delete leaves is for the caller to read from ``values``.

    Both sides are laid in one line of time per key and scanned once. Time is cut into buckets of
    ``bucket_seconds`` that are scanned apart, and each learns from a short summary what came before
    it, so a key that holds much of either table is spread over many tasks.
    """
    state = F.struct(*order, *(v for v in values if v not in order))
    when = order[0]
    both = rows.select(
        F.col(key).alias("__key"), F.col(at).alias("__at"), F.lit(1).alias("__side"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("__row")
    ).unionByName(
        changes.where(F.col(changes_key).isNotNull()).select(
            F.col(changes_key).alias("__key"), F.col(when).alias("__at"), F.lit(0).alias("__side"), state.alias("__state")
        ),
        allowMissingColumns=True,
    )
    # A change at the very time of a row stands before it.
    scanned = max_before_in_key_order(both, ["__key"], ["__at", "__side"], utc_floor(F.col("__at"), bucket_seconds), F.col("__state"), "__last")
    return scanned.where("__side = 1").select("__row.*", F.when(F.col("__at").isNotNull(), F.col("__last")).alias(out))
