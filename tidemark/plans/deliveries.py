"""Jobs over CSV deliveries held as lines (``csv_lines``): discovery, drift, loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import csvtext as X
from tidemark.session import new_work_dir
from tidemark.sources.tables import load


def _headers(lines: DataFrame, lower: bool) -> DataFrame:
    """One row per file: delivery, file_name and its trimmed header names."""
    h = lines.filter(F.col("line_no") == 1).select(
        "delivery", "file_name", X.fields(X.strip_bom(F.col("line"))).alias("header")
    )
    name = (lambda x: F.lower(F.trim(x))) if lower else (lambda x: F.trim(x))
    return h.select("delivery", "file_name", F.transform("header", lambda x: name(x)).alias("names"))


def _data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines joined to their file's header, with ``fields`` and ``complete``."""
    data = lines.filter((F.col("line_no") > 1) & ~X.is_blank(F.col("line"))).select(
        "file_name", "line_no", "line", X.fields(F.col("line")).alias("fields")
    )
    joined = data.join(headers, "file_name")
    return joined.withColumn("complete", F.size("fields") == F.size("names"))


def _typed_columns(lines: DataFrame, lower: bool) -> DataFrame:
    """Per delivery and column name: the inferred type over all its non-null values."""
    headers = _headers(lines, lower)
    values = (
        _data_lines(lines, headers)
        .filter("complete")
        .select("delivery", F.arrays_zip("names", "fields").alias("pairs"))
        .select("delivery", F.inline("pairs"))
        .withColumnsRenamed({"names": "column_name", "fields": "v"})
    )
    v = F.col("v")
    stats = values.groupBy("delivery", "column_name").agg(
        F.count("v").alias("n"),
        F.count_if(X.is_bigint(v)).alias("n_bigint"),
        F.count_if(X.is_decimal(v)).alias("n_double"),
        F.count_if(X.is_boolean(v)).alias("n_boolean"),
        F.count_if(X.is_date(v)).alias("n_date"),
    )
    inferred = (
        F.when(F.col("n") == 0, F.lit("string"))
        .when(F.col("n_bigint") == F.col("n"), F.lit("bigint"))
        .when(F.col("n_double") == F.col("n"), F.lit("double"))
        .when(F.col("n_boolean") == F.col("n"), F.lit("boolean"))
        .when(F.col("n_date") == F.col("n"), F.lit("date"))
        .otherwise(F.lit("string"))
    )
    columns = headers.select("delivery", F.explode("names").alias("column_name")).distinct()
    return columns.join(stats, ["delivery", "column_name"], "left").select(
        "delivery", "column_name", F.coalesce(inferred, F.lit("string")).alias("inferred_type")
    )


def csv_schema_discovery(spark: SparkSession, tables_dir: str, register: bool = True) -> DataFrame:
    """Inferred schema of each delivery; each delivery is registered as a queryable view."""
    lines = load(spark, tables_dir, "csv_lines")
    headers = _headers(lines, lower=False)
    w = Window.partitionBy("delivery").orderBy("file_name")
    first = headers.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
    positions = first.select("delivery", F.posexplode("names").alias("pos", "column_name")).select(
        "delivery", (F.col("pos") + 1).cast("int").alias("column_position"), "column_name"
    )
    types = _typed_columns(lines, lower=False)
    out = positions.join(types, ["delivery", "column_name"], "left").select(
        "delivery", "column_position", "column_name", F.coalesce("inferred_type", F.lit("string")).alias("inferred_type")
    )
    if register:
        register_deliveries(spark, lines, out)
    return out


def register_deliveries(spark: SparkSession, lines: DataFrame, schema: DataFrame, prefix: str = "delivery_") -> list[str]:
    """Register one typed temporary view per delivery; returns the view names.

    The inferred schemas are a few rows per delivery; they are brought to the
    driver only to build each view's column list.
    """
    headers = _headers(lines, lower=False)
    typed = _data_lines(lines, headers).filter("complete")
    names = []
    by_delivery: dict[str, list[tuple[int, str, str]]] = {}
    for r in schema.collect():
        by_delivery.setdefault(r.delivery, []).append((r.column_position, r.column_name, r.inferred_type))
    def field(name: str) -> F.Column:
        pos = F.array_position("names", name).cast("int")
        return F.when(pos > 0, F.try_element_at("fields", F.greatest(pos, F.lit(1))))

    for delivery, cols in sorted(by_delivery.items()):
        rows = typed.filter(F.col("delivery") == delivery)
        select = [field(name).try_cast(kind).alias(name) for _, name, kind in sorted(cols)]
        view = prefix + delivery.replace("-", "_")
        rows.select(*select).createOrReplaceTempView(view)
        names.append(view)
    return names


def csv_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns added, removed or retyped between consecutive deliveries."""
    lines = load(spark, tables_dir, "csv_lines")
    cols = _typed_columns(lines, lower=True)
    deliveries = lines.select("delivery").distinct()
    w = Window.orderBy("delivery")
    order = deliveries.select("delivery", F.lag("delivery").over(w).alias("previous_delivery"))
    new = cols.join(order, "delivery").select(
        "delivery", "previous_delivery", "column_name", F.col("inferred_type").alias("new_type")
    )
    old = cols.join(order.withColumnRenamed("delivery", "next").withColumnRenamed("previous_delivery", "delivery"), "delivery").select(
        F.col("next").alias("delivery"), F.col("delivery").alias("previous_delivery"), "column_name", F.col("inferred_type").alias("old_type")
    )
    j = new.join(old, ["delivery", "previous_delivery", "column_name"], "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return j.select("delivery", "previous_delivery", "column_name", change.alias("change"), "old_type", "new_type").filter(
        F.col("change").isNotNull()
    )


PROFILE_COLUMNS = ("name", "age", "city")


def profile_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loaded profile rows and quarantined lines (wrong field count) of CSV deliveries."""
    headers = _headers(lines, lower=True)
    data = _data_lines(lines, headers)

    def field(name: str) -> F.Column:
        pos = F.array_position("names", name).cast("int")
        return F.when(pos > 0, F.try_element_at("fields", F.greatest(pos, F.lit(1))))

    loaded = data.filter("complete").select(
        "delivery", "file_name", "line_no", field("name").alias("name"), X.whole_int32(field("age")).alias("age"),
        field("city").alias("city"),
    )
    quarantined = data.filter(~F.col("complete")).select(
        "delivery", "file_name", "line_no", "line", F.size("fields").alias("fields"), F.size("names").alias("expected")
    )
    return loaded, quarantined


def profile_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deliveries loaded into one fixed profile schema; malformed lines quarantined."""
    loaded, quarantined = profile_rows(load(spark, tables_dir, "csv_lines"))
    out = new_work_dir(spark, "profiles")
    quarantined.write.parquet(f"{out}/quarantine")
    loaded.write.parquet(f"{out}/profiles")
    return spark.read.parquet(f"{out}/profiles").select("delivery", "file_name", "line_no", *PROFILE_COLUMNS)
