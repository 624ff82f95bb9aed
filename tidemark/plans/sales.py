"""Jobs over the orders that the change stream replicates from the sales system."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import normalized_operation, operation_action
from tidemark.functions.numbers import money
from tidemark.functions.timefmt import iso_instant
from tidemark.operators.changelog import change_order, from_table, has_change_operation, is_data_record, meta, parsed_records
from tidemark.operators.merge import apply_changes
from tidemark.operators.temporal import with_state_as_of
from tidemark.plans.streams import stream_table
from tidemark.session import new_work_dir
from tidemark.sources.tables import load
from tidemark.streaming.jobs import wait_all
from tidemark.streaming.windows import Aggregate, SlidingWindows

ORDER_AND_PERSON_SCHEMA = T.StructType(
    [
        T.StructField("order_no", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)


def order_and_person_changes(records: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """The changes of sales.orders and of public.person, parsed in one pass and stored below ``out``."""
    parsed = parsed_records(records, data_type=ORDER_AND_PERSON_SCHEMA)
    table = F.when(from_table("sales", "orders") & F.col("data")["order_no"].isNotNull(), F.lit("orders")).when(
        from_table("public", "person") & F.col("data")["id"].isNotNull(), F.lit("person")
    )
    changes = parsed.where(is_data_record() & has_change_operation()).select(
        table.alias("table"),
        "sequence",
        "shard",
        operation_action(meta("operation")).alias("action"),
        iso_instant(meta("timestamp")).alias("changed_at"),
        "data.*",
    )
    changes.where("table IS NOT NULL AND changed_at IS NOT NULL").write.partitionBy("table").parquet(out)
    stored = records.sparkSession.read.schema(changes.schema).parquet(out)
    return stored.where("table = 'orders'"), stored.where("table = 'person'")


def orders_with_customer_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live order with its customer's name and gender as they stood when the order last changed.

    A customer who was deleted by then, or only appeared later, counts as not found.
    """
    orders, persons = order_and_person_changes(load(spark, tables_dir, "change_records"), new_work_dir(spark, "order-customers"))
    live = apply_changes(orders, "order_no", change_order()).select("order_no", "customer_id", "status", "changed_at")
    joined = with_state_as_of(
        live, "customer_id", "changed_at", persons, "id", ["changed_at", "sequence", "shard"], ["action", "name", "gender"], out="customer"
    )
    found = F.coalesce(F.col("customer")["action"] != "delete", F.lit(False))
    return joined.select(
        "order_no",
        "customer_id",
        "status",
        "changed_at",
        found.alias("customer_found"),
        *(F.when(found, F.col("customer")[c]).alias(c) for c in ("name", "gender")),
    )


def order_activity_stream(records: DataFrame) -> DataFrame:
    """Streamed inserts and updates of orders, with their change time, customer and amount."""
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("amount", T.VariantType())])
    parsed = parsed_records(records, data_type=schema)
    at = iso_instant(meta("timestamp"))
    wanted = from_table("sales", "orders") & is_data_record() & normalized_operation(meta("operation")).isin("insert", "update") & at.isNotNull()
    return parsed.where(wanted).select(
        "sequence", "shard", at.alias("changed_at"), F.col("data")["customer_id"].alias("customer_id"), money(F.col("data")["amount"]).alias("amount")
    )


def sliding_order_activity(
    spark: SparkSession, tables_dir: str, size: timedelta = timedelta(hours=1), slide: timedelta = timedelta(minutes=10), root: str | None = None, **source
) -> DataFrame:
    """Orders changed, customers active and amounts over the past hour, renewed every ten minutes from the stream."""
    root = root or new_work_dir(spark, "order-activity")
    aggregates = [
        Aggregate("changes", "count"),
        Aggregate("customers", "distinct", "customer_id"),
        Aggregate("amount_total", "sum", "amount"),
        Aggregate("amount_max", "max", "amount"),
    ]
    windows = SlidingWindows(f"{root}/windows", size, slide, aggregates)
    wait_all(windows.follow(order_activity_stream(stream_table(spark, tables_dir, **source)), "changed_at", f"{root}/_checkpoints/windows"))
    amounts = (F.col(c).cast("decimal(38,2)").alias(c) for c in ("amount_total", "amount_max"))
    return windows.read(spark).select("window_start", "window_end", "changes", "customers", *amounts)
