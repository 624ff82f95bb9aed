"""From raw change records to applicable changes, with reasons for the rest.

A change record is one row of the stream: ``sequence``, ``shard``,
``partition_key``, ``arrival_ts`` and the binary ``data`` payload. These
operators decode and parse the payload once and decide, for one source table,
which records are changes that can be applied and why the others cannot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import (
    CHANGE_OPERATIONS,
    PERSON_DATA_SCHEMA,
    change_time,
    decode_payload,
    normalized_operation,
    operation_action,
    parse_envelopes,
)

RECORD_COLUMNS = ("sequence", "shard", "partition_key", "arrival_ts")


def parsed_records(
    records: DataFrame,
    data_type: T.DataType = PERSON_DATA_SCHEMA,
    keep: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Decode and parse every record; adds ``payload``, ``parsed``, ``data``, ``metadata``."""
    from tidemark.sources.tables import spread

    decoded = spread(records.select(*keep, "data")).select(*keep, decode_payload(F.col("data")).alias("payload"))
    return parse_envelopes(decoded, "payload", data_type)


def meta(field: str) -> Column:
    return F.col("metadata")[field]


def is_data_record() -> Column:
    return F.coalesce(meta("record-type") == "data", F.lit(False))


def has_change_operation() -> Column:
    return F.coalesce(normalized_operation(meta("operation")).isin(*CHANGE_OPERATIONS), F.lit(False))


def from_table(schema_name: str, table_name: str) -> Column:
    return F.coalesce((meta("schema-name") == schema_name) & (meta("table-name") == table_name), F.lit(False))


def ignore_reason(schema_name: str = "public", table_name: str = "person", key: str = "id") -> Column:
    """Why a parsed record cannot be applied to ``schema_name.table_name``.

    The first reason that holds wins: 'unparsable', 'no_metadata',
    'other_table', 'control', 'bad_operation', 'no_key', 'bad_timestamp'.
    Null means the record is an applicable change.
    """
    return (
        F.when(~F.col("parsed"), F.lit("unparsable"))
        .when(F.col("metadata").isNull(), F.lit("no_metadata"))
        .when(~from_table(schema_name, table_name), F.lit("other_table"))
        .when(~is_data_record(), F.lit("control"))
        .when(~has_change_operation(), F.lit("bad_operation"))
        .when(F.col("data")[key].isNull(), F.lit("no_key"))
        .when(change_time(meta("timestamp")).isNull(), F.lit("bad_timestamp"))
    )


def classify_changes(parsed: DataFrame, schema_name: str = "public", table_name: str = "person", key: str = "id") -> DataFrame:
    """Add ``reason`` (null for applicable changes) to parsed records."""
    return parsed.withColumn("reason", ignore_reason(schema_name, table_name, key))


def change_columns(fields: Sequence[str]) -> list[Column]:
    """Flat change columns: data fields, normalised operation, action and change time."""
    return [
        *[F.col("data")[f].alias(f) for f in fields],
        normalized_operation(meta("operation")).alias("operation"),
        operation_action(meta("operation")).alias("action"),
        change_time(meta("timestamp")).alias("changed_at"),
    ]


def person_changes(
    records: DataFrame,
    fields: Sequence[str] = ("id", "name", "gender", "time_stamp"),
    keep: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    """Applicable ``public.person`` changes of a record stream.

    Columns: sequence, shard, partition_key, arrival_ts, payload, the data
    fields, operation (trimmed, lower-case), action ('upsert'/'delete') and
    changed_at (the metadata change time).
    """
    classified = classify_changes(parsed_records(records, keep=keep))
    return classified.filter(F.col("reason").isNull()).select(*keep, "payload", *change_columns(fields))


def change_order() -> list[Column]:
    """Change order: metadata change time, then stream sequence, then shard."""
    return [F.col("changed_at"), F.col("sequence"), F.col("shard")]


def settle_envelopes(
    records: DataFrame,
    fields: Sequence[str] = ("id", "name", "gender", "time_stamp"),
    key: str = "id",
    order_fields: Sequence[str] = ("time_stamp",),
) -> DataFrame:
    """Parse person envelopes and keep each key's deciding change.

    Changes need a non-null key, non-null ordering fields and a change
    operation; per key the greatest (ordering fields..., sequence) decides and
    a delete removes the key. Returns the data fields and the operation.
    """
    parsed = parsed_records(records)
    d = F.col("data")
    usable = parsed.filter(d[key].isNotNull() & has_change_operation())
    for f in order_fields:
        usable = usable.filter(d[f].isNotNull())
    rows = usable.select(
        *[d[f].alias(f) for f in fields],
        normalized_operation(meta("operation")).alias("operation"),
        operation_action(meta("operation")).alias("action"),
        "sequence",
    )
    from tidemark.operators.merge import apply_changes

    live = apply_changes(rows, key, [*[F.col(f) for f in order_fields], F.col("sequence")])
    return live.select(*fields, "operation")
