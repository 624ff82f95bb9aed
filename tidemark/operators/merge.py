"""Keyed writes: precombine, upsert, delete, insert and change-log apply.

All operators are plain joins and aggregations. Picking one row per key uses
``max``/``min`` over a struct whose leading fields are the ordering columns:
the aggregate runs partially on the map side, so even a key holding a large
share of the rows is reduced to one row per task before the shuffle. Struct
ordering puts null fields lowest, which is the "nulls lowest" rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] | str,
    order_by: Sequence[Column],
    mode: str = "max",
) -> DataFrame:
    """One row per key: the greatest (``mode='max'``) or least ordering tuple.

    ``order_by`` is compared left to right; nulls are lowest. The other columns
    come unchanged from the chosen row. Make the order total (end with a unique
    column) when the result must not depend on partitioning.
    """
    keys = _names(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_by)], *[F.col(f"`{c}`") for c in rest])
    agg = F.max(packed) if mode == "max" else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("__w")).select(*keys, *[F.col("__w")[c].alias(c) for c in rest])


def upsert(base: DataFrame, batch: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Replace rows whose key is in ``batch``, add the others, keep the rest.

    ``batch`` must already hold one row per key (see ``latest_per_key``). Its
    rows replace stored rows whole; columns it lacks become null and columns
    it adds widen the table.
    """
    keys = _names(keys)
    kept = base.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def delete_keys(base: DataFrame, key_rows: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Remove the rows whose key appears in ``key_rows``; absent keys are ignored."""
    keys = _names(keys)
    return base.join(key_rows.select(*keys), keys, "left_anti")


def insert_new(base: DataFrame, batch: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Add the batch rows whose key is not stored; never update."""
    keys = _names(keys)
    fresh = batch.join(base.select(*keys), keys, "left_anti")
    return base.unionByName(fresh, allowMissingColumns=True)


def apply_changes(
    changes: DataFrame,
    keys: Sequence[str] | str,
    order_by: Sequence[Column],
    action_col: str = "action",
) -> DataFrame:
    """Settle a change log: per key the greatest change decides.

    ``action_col`` holds 'upsert' or 'delete'; a deciding delete removes the
    key. Arrival order and repeated records do not matter.
    """
    latest = latest_per_key(changes, keys, order_by)
    return latest.filter(F.col(action_col) != "delete")
