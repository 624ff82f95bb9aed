"""Jobs that tell what had arrived by a given time, and what was still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_day
from tidemark.operators.changelog import change_order, person_changes
from tidemark.operators.merge import apply_changes, latest_per_key
from tidemark.plans.change_log import TABLE_KEY, by_source_table, source_table_changes
from tidemark.session import new_work_dir
from tidemark.sources.tables import load

CUT = "2025-03-08 00:00:00"


def transaction_consistent_tables(spark: SparkSession, tables_dir: str, cut: str = CUT) -> DataFrame:
    """The source tables by the changes that arrived up to ``cut`` (UTC), without transactions that had only arrived in part.

    These are listed in a table of their own beside the result. Payloads that were sent again count once,
    as they first arrived.
    """
    root, at = new_work_dir(spark, "whole-transactions"), F.to_timestamp(F.lit(cut + "Z"), "yyyy-MM-dd HH:mm:ssX")
    records = load(spark, tables_dir, "change_records").select("sequence", "shard", "arrival_ts", "data", F.sha2("data", 256).alias("digest"))
    # Copies have the same digest, so the earliest is found without comparing payloads.
    once = latest_per_key(source_table_changes(records), "digest", [F.col(c) for c in ("arrival_ts", "sequence", "shard")], mode="min")
    once.drop("digest").write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")

    arrived = changes.where(F.col("arrival_ts") <= at)
    later = changes.where((F.col("arrival_ts") > at) & F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    arrived.select("transaction_id").distinct().join(later, "transaction_id").write.parquet(f"{root}/left_out")
    live = apply_changes(arrived.join(later, "transaction_id", "left_anti"), TABLE_KEY, change_order())
    return by_source_table(live.select("schema_name", "table_name", "record_key", "transaction_id", "data"), f"{root}/tables")


def daily_headcount_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons live at the end of each day, as known that night and as late changes later showed.

    A change counts in the night's report from the day on which it had both happened and arrived, and
    in the restated number from the day on which it happened. Both are running maxima over days, so each
    person is one row for each day with changes, however many these are.
    """
    changes = person_changes(load(spark, tables_dir, "change_records"))
    happened, known = utc_day(F.col("changed_at")), utc_day(F.greatest("changed_at", "arrival_ts"))
    change = F.struct("changed_at", "sequence", "shard", (F.col("action") != "delete").alias("live"))
    entries = F.array(
        F.struct(known.alias("day"), change.alias("report"), F.lit(None).alias("actual")),
        F.struct(happened.alias("day"), F.lit(None).alias("report"), change.alias("actual")),
    )
    rows = changes.select("id", utc_day(F.col("arrival_ts")).alias("arrived"), F.inline(entries))
    path = new_work_dir(spark, "headcount")
    days = rows.groupBy("id", "day").agg(F.max("report").alias("report"), F.max("actual").alias("actual"), F.collect_set("arrived").alias("arrivals"))
    days.write.parquet(path)
    days = spark.read.parquet(path)

    so_far = Window.partitionBy("id").orderBy("day")
    reported, actual = (F.coalesce(F.max(c).over(so_far)["live"], F.lit(False)) for c in ("report", "actual"))
    states = days.select("id", "day", reported.alias("r"), actual.alias("a")).select(
        "id",
        "day",
        *(c.cast("int").alias(n) for n, c in {
            "reported_persons": F.col("r"),
            "actual_persons": F.col("a"),
            "wrongly_counted": F.col("r") & ~F.col("a"),
            "wrongly_missed": F.col("a") & ~F.col("r"),
        }.items()),
    )
    counts = states.columns[2:]
    # What each day changes, added up over the days: one row for each of them.
    moved = states.select("day", *((F.col(c) - F.coalesce(F.lag(c).over(so_far), F.lit(0))).alias(c) for c in counts)).groupBy("day").agg(*(F.sum(c).alias(c) for c in counts))
    arrivals = days.select(F.explode("arrivals").alias("day")).distinct().withColumn("arrived", F.lit(True))
    total = Window.orderBy("day")
    every = moved.join(arrivals, "day", "full_outer")
    return every.select("day", "arrived", *(F.sum(F.coalesce(c, F.lit(0))).over(total).alias(c) for c in counts)).where("arrived").drop("arrived")
