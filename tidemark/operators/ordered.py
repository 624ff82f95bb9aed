"""Per-key ordered scans that stay balanced when one key is hot.

A window partitioned only by the record key sends every row of a key to one
task. These helpers add a coarse, order-preserving bucket (for example the
hour of the change time) to the window partition, solve the problem inside
each (key, bucket), and join in a small per-(key, bucket) summary that carries
information across bucket boundaries. A hot key is thereby spread over as many
tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_in_key_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    out: str = "next",
) -> DataFrame:
    """Add ``out``: struct(order_cols..., carry...) of the key's next row, or null.

    ``bucket`` must be non-decreasing in the order of ``order_cols``.
    """
    fields = [*order_cols, *[c for c in carry if c not in order_cols]]
    row = F.struct(*[F.col(c) for c in fields])
    b = df.withColumn("__b", bucket)
    w_in = Window.partitionBy(*keys, "__b").orderBy(*order_cols)
    b = b.withColumn("__nx", F.lead(row).over(w_in))
    heads = b.groupBy(*keys, "__b").agg(F.min(row).alias("__head"))
    w_key = Window.partitionBy(*keys).orderBy("__b")
    heads = heads.withColumn("__next_head", F.lead("__head").over(w_key)).drop("__head")
    joined = b.join(heads, [*keys, "__b"], "left")
    return joined.withColumn(out, F.coalesce("__nx", "__next_head")).drop("__b", "__nx", "__next_head")


def max_before_in_key_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    value: Column,
    out: str = "max_before",
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the key's rows strictly before each row."""
    b = df.withColumn("__b", bucket).withColumn("__v", value)
    w_in = Window.partitionBy(*keys, "__b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("__in", F.max("__v").over(w_in))
    per_bucket = b.groupBy(*keys, "__b").agg(F.max("__v").alias("__bmax"))
    w_key = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__prior", F.max("__bmax").over(w_key)).drop("__bmax")
    joined = b.join(per_bucket, [*keys, "__b"], "left")
    best = F.when(F.col("__in").isNull(), F.col("__prior")).when(F.col("__prior").isNull(), F.col("__in")).otherwise(
        F.greatest("__in", "__prior")
    )
    return joined.withColumn(out, best).drop("__b", "__v", "__in", "__prior")
