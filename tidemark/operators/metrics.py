"""Stream monitoring: per-table change counts, shard throughput, skew and lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.envelope import CHANGE_OPERATIONS, normalized_operation
from tidemark.functions.timefmt import seconds_between, utc_floor

# Provisioned write limit of one stream shard, bytes per second (1 MB).
SHARD_WRITE_LIMIT_BYTES = 1_048_576


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop redeliveries: rows with equal shard and sequence are one record."""
    return records.dropDuplicates(["shard", "sequence"])


def operation_counts(changes: DataFrame, group: Sequence[str], op: Column) -> DataFrame:
    """Counts of each change operation per group, plus 'others' and 'total'."""
    norm = normalized_operation(op)
    plural = {"load": "loads", "insert": "inserts", "update": "updates", "delete": "deletes"}
    return changes.groupBy(*group).agg(
        *[F.count_if(norm == o).alias(plural[o]) for o in CHANGE_OPERATIONS],
        F.count_if(~F.coalesce(norm.isin(*CHANGE_OPERATIONS), F.lit(False))).alias("others"),
        F.count(F.lit(1)).alias("total"),
    )


def throughput(records: DataFrame, seconds: int = 1, limit_bytes: int = SHARD_WRITE_LIMIT_BYTES) -> DataFrame:
    """Records and payload bytes per shard and UTC-aligned arrival window, flagged over the limit.

    ``records`` hold the length of their payload in ``bytes``; the payloads aren't needed.
    """
    return (
        records.groupBy("shard", utc_floor(F.col("arrival_ts"), seconds).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum(F.coalesce("bytes", F.lit(0))).cast("bigint").alias("bytes"))
        .withColumn("over_limit", F.col("bytes") > F.lit(limit_bytes * seconds))
    )


def hot_keys(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` partition keys by record count, with their share and main shard.

    Counting is aggregated per (key, shard) first, so a hot key costs one row
    per shard; the top-k is a partial sort on every partition, not a global one.
    """
    per_shard = records.groupBy("partition_key", "shard").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_shard.groupBy("partition_key").agg(
        F.sum("n").alias("records"),
        F.max(F.struct(F.col("n"), (-F.col("shard")).alias("neg_shard"))).alias("main"),
    )
    total = per_shard.agg(F.sum("n")).scalar()
    top_rows = per_key.orderBy(F.col("records").desc(), F.col("partition_key").asc()).limit(top)
    w = Window.orderBy(F.col("records").desc(), F.col("partition_key").asc())
    return top_rows.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "partition_key",
        F.col("records").cast("bigint").alias("records"),
        (F.col("records") / total).alias("share"),
        (-F.col("main")["neg_shard"]).cast("int").alias("shard"),
    )


def lag_seconds(changed_at: Column) -> Column:
    """Replication lag: arrival time minus change time, in seconds."""
    return seconds_between(F.col("arrival_ts"), changed_at)
