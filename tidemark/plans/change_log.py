"""Jobs over the raw change stream (``change_records``): parse, validate, route, apply."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import (
    flatten_envelopes,
    normalized_operation,
    operation_action,
    read_json,
    selection_predicate,
)
from tidemark.functions.numbers import decimal_value
from tidemark.functions.timefmt import iso_instant
from tidemark.operators.changelog import (
    RECORD_COLUMNS,
    change_order,
    classify_changes,
    has_change_operation,
    is_data_record,
    meta,
    parsed_records,
    person_changes,
)
from tidemark.operators.merge import apply_changes, latest_per_key
from tidemark.operators.ordered import max_before_in_key_order, next_in_key_order
from tidemark.operators.quality import reconcile_by_digest
from tidemark.functions.timefmt import utc_floor
from tidemark.session import new_work_dir
from tidemark.sources.tables import load

log = logging.getLogger(__name__)


def selection_rules(spark: SparkSession, tables_dir: str) -> list[tuple[str, str, str]]:
    """The replication selection rules, as (schema_pattern, table_pattern, action).

    Rules are configuration that doesn't grow with the data: a short list that becomes one filter.
    """
    rules = load(spark, tables_dir, "selection_rules")
    return [(r.schema_pattern, r.table_pattern, r.action) for r in rules.orderBy("rule_id").collect()]


def envelope_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded, parsed against the envelope schema and flattened."""
    parsed = parsed_records(load(spark, tables_dir, "change_records"))
    return flatten_envelopes(parsed, keep=("sequence", "shard"))


def required_fields_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept or rejected by the four required data fields, naming the missing ones."""
    parsed = parsed_records(load(spark, tables_dir, "change_records"))
    fields = ("id", "name", "gender", "time_stamp")
    missing = F.concat_ws(",", *[F.when(F.col("data")[f].isNull(), F.lit(f)) for f in fields])
    return parsed.select("sequence", "shard", missing.alias("missing")).select(
        "sequence", "shard", (F.col("missing") == "").alias("kept"), "missing"
    )


def change_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """public.person records that cannot be applied, with the first reason.

    They are written to a folder of their own beside the applied changes and read back from it.
    """
    classified = classify_and_store(load(spark, tables_dir, "change_records"), new_work_dir(spark, "quarantine"))
    return classified.filter((F.col("outcome") == "ignored") & (F.col("reason") != "other_table")).select(
        "sequence", "shard", "arrival_ts", "reason", "payload"
    )


def table_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the source tables chosen by the include/exclude selection rules."""
    rules = selection_rules(spark, tables_dir)
    parsed = parsed_records(load(spark, tables_dir, "change_records"))
    flat = parsed.select("sequence", "shard", meta("schema-name").alias("schema_name"), meta("table-name").alias("table_name"))
    return flat.filter(selection_predicate(rules, F.col("schema_name"), F.col("table_name")))


def operation_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's operation mapped to a table action: upsert, delete or reject."""
    parsed = parsed_records(load(spark, tables_dir, "change_records"))
    return parsed.filter(F.col("metadata").isNotNull()).select(
        "sequence", "shard", meta("operation").alias("operation"), operation_action(meta("operation")).alias("action")
    )


# Record keys of the replicated source tables: (schema, table) -> data field.
SOURCE_KEYS = {("public", "person"): "id", ("public", "employees"): "emp_id", ("sales", "orders"): "order_no"}


def source_table_changes(records: DataFrame, selected: Column | None = None) -> DataFrame:
    """Applicable changes of every source table with a known key, with the data object as JSON text.

    ``selected`` can leave tables out by the columns of parsed records.
    """
    parsed = parsed_records(records, data_type=T.StringType(), keep=[c for c in records.columns if c != "data"])
    key_schema = T.StructType([T.StructField(f, T.LongType()) for f in sorted(set(SOURCE_KEYS.values()))])
    # A generator keeps the three keys to one parse per row.
    parsed = parsed.select("*", F.inline(F.array(F.struct(F.from_json(F.col("data"), key_schema).alias("keys")))))
    keys = F.col("keys")
    key_expr = F.lit(None).cast("bigint")
    for (s, t), field in SOURCE_KEYS.items():
        key_expr = F.when((meta("schema-name") == s) & (meta("table-name") == t), keys[field]).otherwise(key_expr)
    wanted = is_data_record() & has_change_operation() & iso_instant(meta("timestamp")).isNotNull()
    return (
        parsed.filter(wanted if selected is None else selected & wanted)
        .select(
            *[c for c in records.columns if c != "data"],
            meta("schema-name").alias("schema_name"),
            meta("table-name").alias("table_name"),
            key_expr.alias("record_key"),
            "data",
            operation_action(meta("operation")).alias("action"),
            iso_instant(meta("timestamp")).alias("changed_at"),
            meta("transaction-id").alias("transaction_id"),
        )
        .filter(F.col("record_key").isNotNull())
    )


TABLE_KEY = ["schema_name", "table_name", "record_key"]


def per_table_cdc_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows of every selected source table, each applied by its own key.

    The live rows are written with one folder per source table and read back.
    """
    selected = selection_predicate(selection_rules(spark, tables_dir), meta("schema-name"), meta("table-name"))
    changes = source_table_changes(load(spark, tables_dir, "change_records").select("sequence", "shard", "data"), selected)
    live = apply_changes(changes.withColumn("record_key", F.col("record_key").cast("string")), TABLE_KEY, change_order())
    return by_source_table(live.select(*TABLE_KEY, "data"), new_work_dir(spark, "fanout"))


def by_source_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows with one folder for each source table, and read them back."""
    rows.write.partitionBy("schema_name", "table_name").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


# Columns a person change needs to be applied: key, values, order and action.
APPLY_COLUMNS = ("id", "name", "gender", "time_stamp", "changed_at", "sequence", "shard", "action")


def classify_and_store(records: DataFrame, out: str, schema_name: str = "public", table_name: str = "person") -> DataFrame:
    """Classify records once, store them and read them back as ``outcome=applied`` and ``outcome=ignored``.

    Applicable changes keep their change columns; ignored records keep their
    payload and the reason. One write, one parse: both outcomes come from the
    same pass and land as two folders of one dataset.
    """
    from tidemark.operators.changelog import change_columns

    classified = classify_changes(parsed_records(records), schema_name, table_name)
    applied = F.col("reason").isNull()
    rows = classified.select(
        *RECORD_COLUMNS,
        *change_columns(("id", "name", "gender", "time_stamp")),
        "reason",
        F.when(~applied, F.col("payload")).alias("payload"),
        F.when(applied, F.lit("applied")).otherwise(F.lit("ignored")).alias("outcome"),
    )
    rows.write.partitionBy("outcome").parquet(out)
    return records.sparkSession.read.schema(rows.schema).parquet(out)


def cdc_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live person's current row after the whole change log.

    Records that cannot be applied are kept apart, with their reason, in the
    ``outcome=ignored`` folder of the job's classified output.
    """
    out = new_work_dir(spark, "person-log")
    classified = classify_and_store(load(spark, tables_dir, "change_records"), out)
    changes = classified.filter("outcome = 'applied'").select(*APPLY_COLUMNS)
    live = apply_changes(changes, "id", change_order())
    return live.select("id", "name", "gender", "time_stamp", "changed_at")


PERSON_AS_OF = "2025-03-08 00:00:00"


def person_as_of(spark: SparkSession, tables_dir: str, at: str = PERSON_AS_OF) -> DataFrame:
    """The person table as it stood at ``at`` (UTC), from the change log alone."""
    at_ts = F.to_timestamp(F.lit(at + "Z"), "yyyy-MM-dd HH:mm:ssX")
    changes = person_changes(load(spark, tables_dir, "change_records")).select(*APPLY_COLUMNS)
    changes = changes.filter(F.col("changed_at") <= at_ts)
    live = apply_changes(changes, "id", change_order())
    return live.select("id", "name", "gender", "time_stamp", "changed_at")


def _distinct_person_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person changes with redeliveries (same shard and sequence) removed.

    Copies are byte-identical, so they are removed after parsing; the raw
    payload bytes travel on as their SHA-256 digest (``payload_digest``),
    which identifies byte-identical payloads without shuffling them. The
    result is written to the job's work folder and read back.
    """
    records = load(spark, tables_dir, "change_records").withColumn("payload_digest", F.sha2(F.col("data"), 256))
    changes = person_changes(records, keep=(*RECORD_COLUMNS, "payload_digest"))
    slim = changes.select(
        "sequence", "shard", "arrival_ts", "id", "name", "gender", "time_stamp", "operation", "action", "changed_at",
        "payload_digest",
    )
    out = new_work_dir(spark, "person-changes")
    slim.dropDuplicates(["shard", "sequence"]).write.parquet(out)
    # Stored once: the per-key scans below read it in several branches, and
    # reading the stored rows cuts the lineage back to the raw stream.
    return spark.read.parquet(out)


# Width of the time buckets that split one key's ordered scan across tasks.
# A key holding a third of 100 TB over two weeks spreads to ~20,000 buckets.
BUCKET_SECONDS = 60


def person_scd2_history(spark: SparkSession, tables_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Dated version history of the person table (type-2 slowly changing dimension).

    Byte-identical payloads of one id count once (the lowest sequence is kept).
    Each non-delete change opens a version that the id's next change closes.
    """
    changes = _distinct_person_changes(spark, tables_dir)
    once = latest_per_key(changes, ["id", "payload_digest"], [F.col("sequence"), F.col("shard")], mode="min")
    ordered = next_in_key_order(
        once, ["id"], ["changed_at", "sequence", "shard"], utc_floor(F.col("changed_at"), bucket_seconds), carry=[], out="next"
    )
    return ordered.filter(F.col("action") != "delete").select(
        "id",
        "name",
        "gender",
        "time_stamp",
        F.col("changed_at").alias("valid_from"),
        F.col("next")["changed_at"].alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def change_chain_breaks(spark: SparkSession, tables_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Person changes that cannot follow the one before them, a sign of lost records.

    An update or delete needs a person ('absent' otherwise), a load or insert needs none ('present').
    """
    changes = _distinct_person_changes(spark, tables_dir)
    order = ["changed_at", "sequence", "shard"]
    once = latest_per_key(changes, ["id", "payload_digest"], [F.col("sequence"), F.col("shard")], mode="min")
    scanned = max_before_in_key_order(
        once, ["id"], order, utc_floor(F.col("changed_at"), bucket_seconds), F.struct(*order, "operation"), out="previous"
    ).withColumn("previous_operation", F.col("previous")["operation"])
    exists = F.coalesce(F.col("previous_operation") != "delete", F.lit(False))
    needs_person = F.col("operation").isin("update", "delete")
    problem = F.when(needs_person & ~exists, F.lit("absent")).when(~needs_person & exists, F.lit("present"))
    return scanned.select("shard", "sequence", "id", "operation", "previous_operation", "changed_at", problem.alias("problem")).where(
        "problem IS NOT NULL"
    )


def ignored_stale_changes(spark: SparkSession, tables_dir: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Changes that arrived after a newer change of the same id had arrived."""
    changes = _distinct_person_changes(spark, tables_dir)
    order = F.struct("changed_at", "sequence")
    scanned = max_before_in_key_order(
        changes, ["id"], ["arrival_ts", "sequence"], utc_floor(F.col("arrival_ts"), bucket_seconds), order, out="newest_before"
    )
    return scanned.filter(F.col("newest_before") > order).select(
        "sequence", "shard", "id", "operation", "changed_at", "arrival_ts"
    )


CUTOVER = "2025-03-01 00:00:00"


def full_load_then_cdc(spark: SparkSession, tables_dir: str, cutover: str = CUTOVER) -> DataFrame:
    """The person table in three replication modes: 'full', 'full_cdc' and 'cdc'."""
    cut = F.to_timestamp(F.lit(cutover + "Z"), "yyyy-MM-dd HH:mm:ssX")
    extract = load(spark, tables_dir, "person_extract").select("id", "name", "gender", "time_stamp")
    changes = person_changes(load(spark, tables_dir, "change_records")).select(
        F.col("id").cast("bigint").alias("id"), "name", "gender", "time_stamp", "operation", "action",
        "changed_at", F.lit(1).alias("rank"), "sequence", "shard",
    )
    as_changes = extract.select(
        "id", "name", "gender", "time_stamp", F.lit("load").alias("operation"), F.lit("upsert").alias("action"),
        cut.alias("changed_at"), F.lit(0).alias("rank"), F.lit(None).cast("bigint").alias("sequence"),
        F.lit(None).cast("int").alias("shard"),
    )
    order = [F.col("changed_at"), F.col("rank"), F.col("sequence"), F.col("shard")]
    cols = ["id", "name", "gender", "time_stamp"]
    # Each change counts in 'full_cdc', and in 'cdc' unless it is a load: the
    # log is parsed once and both modes are settled by one aggregation.
    modes = F.when(F.col("operation") == "load", F.array(F.lit("full_cdc"))).otherwise(F.array(F.lit("full_cdc"), F.lit("cdc")))
    tagged = changes.withColumn("mode", F.explode(modes)).unionByName(as_changes.withColumn("mode", F.lit("full_cdc")))
    settled = apply_changes(tagged, ["mode", "id"], order).select("mode", *cols)
    full = extract.select(F.lit("full").alias("mode"), *cols)
    return full.unionByName(settled)


def verify_extract(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """The extract's keys that the stream's full-load records miss, add or alter; and how many of each there are."""
    parsed = parsed_records(load(spark, tables_dir, "change_records"))
    loads = parsed.filter(
        (meta("schema-name") == "public")
        & (meta("table-name") == "person")
        & (normalized_operation(meta("operation")) == "load")
        & F.col("data")["id"].isNotNull()
    ).select(
        F.col("data")["id"].cast("bigint").alias("id"),
        *[F.col("data")[f].alias(f) for f in ("name", "gender", "time_stamp")],
        iso_instant(meta("timestamp")).alias("changed_at"),
        "sequence",
        "shard",
    )
    root = new_work_dir(spark, "verification")
    actual = latest_per_key(loads, "id", change_order()).select("id", "name", "gender", "time_stamp")
    actual.write.parquet(f"{root}/loaded")
    expected = load(spark, tables_dir, "person_extract").select("id", "name", "gender", "time_stamp")
    loaded = spark.read.schema(actual.schema).parquet(f"{root}/loaded")
    found = reconcile_by_digest(expected, loaded, ["id"], ["name", "gender", "time_stamp"])
    counts = Observation("differences")
    observed = found.observe(counts, *(F.count_if(F.col("status") == s).alias(s) for s in ("missing", "extra", "different")))
    observed.write.parquet(f"{root}/differences")
    return spark.read.schema(found.schema).parquet(f"{root}/differences"), counts.get


def write_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the source extract with the rows the stream's full-load records built; log the counts."""
    differences, counts = verify_extract(spark, tables_dir)
    log.info("extract keys missing: %(missing)d, extra: %(extra)d, different: %(different)d", counts)
    return differences.select("id", "status")


def replicated_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate sales.orders from the stream and total its live orders by status."""
    schema = T.StructType(
        [
            T.StructField("order_no", T.LongType()),
            T.StructField("amount", T.VariantType()),
            T.StructField("status", T.StringType()),
        ]
    )
    parsed = parsed_records(load(spark, tables_dir, "change_records"), data_type=schema)
    changes = parsed.filter(
        (meta("schema-name") == "sales")
        & (meta("table-name") == "orders")
        & is_data_record()
        & has_change_operation()
        & iso_instant(meta("timestamp")).isNotNull()
        & F.col("data")["order_no"].isNotNull()
    ).select(
        F.col("data")["order_no"].alias("order_no"),
        decimal_value(F.col("data")["amount"], "decimal(38,2)").alias("amount"),
        F.col("data")["status"].alias("status"),
        operation_action(meta("operation")).alias("action"),
        iso_instant(meta("timestamp")).alias("changed_at"),
        "sequence",
        "shard",
    )
    live = apply_changes(changes, "order_no", change_order())
    return live.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("amount_total")
    )


# Nested person fields that grew over time, in their newest shape.
NESTED_PERSON_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField(
            "address",
            T.StructType([T.StructField(f, T.StringType()) for f in ("city", "zip", "unit")]),
        ),
        T.StructField(
            "phones",
            T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in ("kind", "number", "ext")])),
        ),
        T.StructField(
            "prefs",
            T.MapType(
                T.StringType(),
                T.StructType([T.StructField("on", T.BooleanType()), T.StructField("since", T.StringType())]),
            ),
        ),
    ]
)


def evolve_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows with nested fields, conformed to the newest nested schema."""
    parsed = parsed_records(load(spark, tables_dir, "change_records"), data_type=T.StringType())
    person = parsed.filter((meta("schema-name") == "public") & (meta("table-name") == "person"))
    nested_keys = F.array(*[F.lit(k) for k in ("address", "phones", "prefs")])
    holding = person.filter(F.coalesce(F.arrays_overlap(F.json_object_keys("data"), nested_keys), F.lit(False)))
    from tidemark.operators.evolution import conform

    conformed = conform(holding.select("sequence", "shard", read_json(F.col("data"), NESTED_PERSON_SCHEMA).alias("d")).select(
        "sequence", "shard", "d.*"
    ), NESTED_PERSON_SCHEMA)
    return conformed.select("sequence", "shard", "id", "address", "phones", "prefs")


def drop_repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries collapsed: one row per partition key and identical payload bytes."""
    records = load(spark, tables_dir, "change_records")
    first = records.groupBy("partition_key", "data").agg(F.min(F.struct("arrival_ts", "shard", "sequence")).alias("f"))
    return first.select(F.col("f.sequence"), F.col("f.shard"), "partition_key", F.col("f.arrival_ts"), "data")


# SQL stating the expected result (DuckDB dialect).
FIRST_ARRIVAL_PER_PAYLOAD_SQL = """
SELECT sequence, shard, partition_key, arrival_ts, data FROM (
  SELECT *, row_number() OVER (PARTITION BY partition_key, data ORDER BY arrival_ts, shard, sequence) AS rn
  FROM change_records)
WHERE rn = 1
"""


def reconciliation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how many extract keys the full-load records miss, add or alter."""
    _, counts = verify_extract(spark, tables_dir)
    return spark.createDataFrame([counts], "missing bigint, extra bigint, different bigint")


def revived_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids whose deciding change is a delete but that later received older updates.

    An apply in arrival order would bring such an id back to life; the
    change-order apply keeps it deleted. Per id: the deciding delete, how many
    non-delete changes with an earlier change time arrived after it, and the
    last such arrival. The deciding change is found by partial aggregation and
    joined back on the id, so a hot id is split by adaptive skew handling.
    """
    changes = _distinct_person_changes(spark, tables_dir).select(
        "id", "action", "changed_at", "sequence", "shard", "arrival_ts"
    )
    deciding = latest_per_key(changes, "id", change_order()).filter(F.col("action") == "delete").select(
        "id",
        F.col("changed_at").alias("deleted_at"),
        F.col("arrival_ts").alias("delete_arrival"),
    )
    late = changes.join(deciding, "id").filter(
        (F.col("action") != "delete") & (F.col("arrival_ts") > F.col("delete_arrival"))
    )
    return late.groupBy("id", "deleted_at").agg(
        F.count(F.lit(1)).alias("late_updates"), F.max("arrival_ts").alias("last_late_arrival")
    )


EMPLOYEE_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("dept", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)


def replicated_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live public.employees table replicated from the stream, with typed columns.

    Changes need a data record, a change operation, an ISO-8601 change time
    and an integer emp_id; per emp_id the latest change (change time, then
    sequence) decides and a delete removes the row.
    """
    parsed = parsed_records(load(spark, tables_dir, "change_records"), data_type=EMPLOYEE_SCHEMA)
    changes = parsed.filter(
        (meta("schema-name") == "public")
        & (meta("table-name") == "employees")
        & is_data_record()
        & has_change_operation()
        & iso_instant(meta("timestamp")).isNotNull()
        & F.col("data")["emp_id"].isNotNull()
    ).select(
        *[F.col("data")[f.name].alias(f.name) for f in EMPLOYEE_SCHEMA.fields],
        operation_action(meta("operation")).alias("action"),
        iso_instant(meta("timestamp")).alias("changed_at"),
        "sequence",
        "shard",
    )
    live = apply_changes(changes, "emp_id", change_order())
    return live.select(*EMPLOYEE_SCHEMA.fieldNames(), "changed_at")
