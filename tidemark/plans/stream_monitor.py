"""Monitoring jobs over the raw change stream: counts, throughput, skew and lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timefmt import iso_instant, utc_day
from tidemark.operators.changelog import is_data_record, meta, parsed_records
from tidemark.operators.metrics import distinct_records, hot_keys, lag_seconds, operation_counts, throughput
from tidemark.session import new_work_dir
from tidemark.sources.tables import load

LATE_AFTER_SECONDS = 300
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Sketches of 2**14 registers estimate within 1 % or so, in 16 KB at most.
SKETCH_PRECISION = 14


def _records(spark: SparkSession, tables_dir: str, *columns: str | Column) -> DataFrame:
    """Columns of the raw records with redeliveries removed, for jobs that do not parse; payloads stay where they are."""
    return distinct_records(load(spark, tables_dir, "change_records").select("shard", "sequence", *columns))


def _parsed(spark: SparkSession, tables_dir: str, data_type: T.DataType | None = None) -> DataFrame:
    """Parsed records. Redeliveries are byte-identical copies, so they are removed
    after each job projects its few columns, and payloads are never shuffled."""
    records = load(spark, tables_dir, "change_records")
    return parsed_records(records) if data_type is None else parsed_records(records, data_type=data_type)


def _text_source() -> Column:
    return meta("schema-name").isNotNull() & meta("table-name").isNotNull()


def table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads, inserts, updates, deletes and others per source table."""
    parsed = _parsed(spark, tables_dir)
    data = parsed.filter(_text_source() & F.coalesce(meta("record-type") == "data", F.lit(False))).select(
        "shard", "sequence",
        meta("schema-name").alias("schema_name"), meta("table-name").alias("table_name"), meta("operation").alias("op"),
    )
    return operation_counts(distinct_records(data), ["schema_name", "table_name"], F.col("op"))


def shard_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per shard and second of arrival, flagged above the write limit."""
    return throughput(_records(spark, tables_dir, "arrival_ts", F.octet_length("data").alias("bytes"))).select("shard", "window_start", "records", "bytes", "over_limit")


def hot_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten partition keys carrying the most records."""
    return hot_keys(_records(spark, tables_dir, "partition_key"), 10)


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _parsed(spark, tables_dir)
    timed = parsed.select("shard", "sequence", "arrival_ts", iso_instant(meta("timestamp")).alias("changed_at")).filter(
        F.col("changed_at").isNotNull()
    )
    return distinct_records(timed)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard and UTC arrival day: records, late records and the worst lag."""
    lag = lag_seconds(F.col("changed_at"))
    return (
        _timed(spark, tables_dir)
        .groupBy("shard", utc_day(F.col("arrival_ts")).alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(lag > LATE_AFTER_SECONDS).alias("late_records"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def replication_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lag quantiles per shard (rank error within 1/10000 of the count)."""
    q = F.percentile_approx(lag_seconds(F.col("changed_at")), list(QUANTILES), QUANTILE_ACCURACY)
    out = _timed(spark, tables_dir).groupBy("shard").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return out.select("shard", "records", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def distinct_keys_changed_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct partition keys changed per source table and UTC day."""
    parsed = parsed_records(load(spark, tables_dir, "change_records"))
    changes = parsed.filter(
        _text_source()
        & F.coalesce(meta("record-type") == "data", F.lit(False))
        & iso_instant(meta("timestamp")).isNotNull()
    )
    return changes.groupBy(
        meta("schema-name").alias("schema_name"),
        meta("table-name").alias("table_name"),
        utc_day(iso_instant(meta("timestamp"))).alias("change_day"),
    ).agg(F.approx_count_distinct("partition_key", DISTINCT_RSD).alias("approx_keys"))


def key_sketches(records: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """One small summary of the keys that each source table changed on each UTC day: schema_name, table_name, day, keys.

    ``keys`` is a HyperLogLog sketch. Sketches merge without counting a key twice, so estimates over
    any span of days, or over several tables, need no record again.
    """
    at = iso_instant(meta("timestamp"))
    changes = parsed_records(records).where(_text_source() & is_data_record() & at.isNotNull())
    return changes.groupBy(
        meta("schema-name").alias("schema_name"), meta("table-name").alias("table_name"), utc_day(at).alias("day")
    ).agg(F.hll_sketch_agg("partition_key", precision).alias("keys"))


def trailing_active_keys(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Estimated distinct keys per source table over the last ``days`` days and since the start, for each day with records."""
    path = new_work_dir(spark, "key-sketches")
    key_sketches(load(spark, tables_dir, "change_records")).write.parquet(path)
    sketches = spark.read.parquet(path)
    # At most one row for each table and day from here on.
    table = ["schema_name", "table_name"]
    reaches = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))
    recent = sketches.select(*table, "keys", reaches.alias("day")).groupBy(*table, "day").agg(F.hll_union_agg("keys").alias("recent"))
    to_date = F.hll_union_agg("keys").over(Window.partitionBy(*table).orderBy("day"))
    return (
        sketches.select(*table, "day", to_date.alias("all"))
        .join(recent, [*table, "day"])
        .select(*table, "day", F.hll_sketch_estimate("recent").alias(f"keys_{days}_days"), F.hll_sketch_estimate("all").alias("keys_to_date"))
    )


def transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source transaction: changes, tables touched, first and last change time."""
    parsed = _parsed(spark, tables_dir)
    data = parsed.filter(F.coalesce(meta("record-type") == "data", F.lit(False)) & meta("transaction-id").isNotNull())
    table = F.concat(F.coalesce(meta("schema-name"), F.lit("")), F.lit("."), F.coalesce(meta("table-name"), F.lit("")))
    rows = distinct_records(
        data.select(
            "shard", "sequence", meta("transaction-id").alias("transaction_id"), table.alias("source"),
            iso_instant(meta("timestamp")).alias("ts"),
        )
    )
    return rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.array_sort(F.collect_set("source")).alias("tables"),
        F.min("ts").alias("first_change"),
        F.max("ts").alias("last_change"),
    )


def stream_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level data fields each source table sends, with first and last sighting."""
    parsed = _parsed(spark, tables_dir, data_type=T.StringType())
    ts = iso_instant(meta("timestamp"))
    records = parsed.filter(_text_source() & ts.isNotNull()).select(
        "shard",
        "sequence",
        meta("schema-name").alias("schema_name"),
        meta("table-name").alias("table_name"),
        ts.alias("ts"),
        F.array_distinct(F.json_object_keys("data")).alias("fields"),
    )
    fields = distinct_records(records).select("schema_name", "table_name", "ts", F.explode("fields").alias("field"))
    known = F.col("field").isin("id", "name", "gender", "time_stamp")
    return fields.groupBy("schema_name", "table_name", "field").agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    ).withColumn("known", known)


# SQL stating the expected result (DuckDB dialect).
SHARD_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT ON (shard, sequence) shard, sequence, arrival_ts, data FROM change_records)
SELECT shard, date_trunc('second', arrival_ts) AS window_start, count(*) AS records,
       CAST(sum(octet_length(data)) AS BIGINT) AS bytes, sum(octet_length(data)) > 1048576 AS over_limit
FROM r GROUP BY ALL
"""

HOT_KEYS_SQL = """
WITH r AS (SELECT DISTINCT ON (shard, sequence) shard, sequence, partition_key FROM change_records),
per_shard AS (SELECT partition_key, shard, count(*) AS n FROM r GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY partition_key ORDER BY n DESC) AS rk FROM per_shard),
per_key AS (SELECT partition_key, sum(n) AS records, min(shard) FILTER (WHERE rk = 1) AS shard
            FROM ranked GROUP BY partition_key)
SELECT CAST(row_number() OVER (ORDER BY records DESC, partition_key) AS INTEGER) AS rank, partition_key,
       CAST(records AS BIGINT) AS records, records / (SELECT count(*) FROM r) AS share, shard
FROM per_key ORDER BY records DESC, partition_key LIMIT 10
"""
