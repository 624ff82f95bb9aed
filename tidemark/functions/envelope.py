"""Change envelopes: decode stream payloads, parse, flatten and encode them.

A change record's payload is UTF-8 JSON text of the form
``{"data": {...row image...}, "metadata": {...}}``. Parsing follows JSON types
strictly: field names match exactly, a value of the wrong JSON type reads as
null, and a payload that is not a JSON object parses to nothing at all.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timefmt import iso_instant

# Row image of the source person table, as the stream carries it.
PERSON_DATA_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("time_stamp", T.StringType()),
    ]
)
PERSON_FIELDS = ("id", "name", "gender", "time_stamp")

# Replication metadata block; transaction ids may exceed 32 bits.
METADATA_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("record-type", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("partition-key-type", T.StringType()),
        T.StructField("schema-name", T.StringType()),
        T.StructField("table-name", T.StringType()),
        T.StructField("transaction-id", T.LongType()),
    ]
)

# Operations a change may carry, after trimming and lower-casing.
CHANGE_OPERATIONS = ("load", "insert", "update", "delete")
UPSERT_OPERATIONS = ("load", "insert", "update")


def decode_payload(data: Column) -> Column:
    """Binary payload to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def envelope_schema(data_type: T.DataType = PERSON_DATA_SCHEMA) -> T.StructType:
    return T.StructType([T.StructField("data", data_type), T.StructField("metadata", METADATA_SCHEMA)])


def _with_variants(data_type: T.DataType) -> T.DataType:
    """The type with each text in it read as any JSON value, so that its own type can be told."""
    if isinstance(data_type, T.StringType):
        return T.VariantType()
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variants(f.dataType)) for f in data_type])
    if isinstance(data_type, T.ArrayType):
        return T.ArrayType(_with_variants(data_type.elementType))
    if isinstance(data_type, T.MapType):
        return T.MapType(data_type.keyType, _with_variants(data_type.valueType))
    return data_type


def _texts_only(value: Column, data_type: T.DataType) -> Column:
    """A value read with ``_with_variants``, each text in it null unless it is a JSON string."""
    if isinstance(data_type, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(data_type, T.StructType):
        return F.when(value.isNotNull(), F.struct(*(_texts_only(value[f.name], f.dataType).alias(f.name) for f in data_type)))
    if isinstance(data_type, T.ArrayType):
        return F.transform(value, lambda v: _texts_only(v, data_type.elementType))
    if isinstance(data_type, T.MapType):
        return F.transform_values(value, lambda _, v: _texts_only(v, data_type.valueType))
    return value


def read_json(text: Column, data_type: T.DataType) -> Column:
    """A JSON text as ``data_type``; whatever in it has another JSON type reads as null."""
    return _texts_only(F.from_json(text, _with_variants(data_type)), data_type)


def parse_envelopes(df: DataFrame, text_col: str = "payload", data_type: T.DataType = PERSON_DATA_SCHEMA) -> DataFrame:
    """Add ``parsed`` (payload is a JSON object), ``data`` and ``metadata``.

    A payload is read as the only element of an array, so text or a second object after it makes it
    malformed. What follows the array has to be found too, so a payload can't close the array itself.
    Non-objects give null ``data`` and ``metadata``. A value of another JSON type than
    its field's is null. With a string as ``data_type``, ``data`` is the text of the data object.

    The JSON is parsed once: ``inline(array(struct(...)))`` yields a generator node, so later
    filters on the parsed fields cannot be pushed below it and evaluate ``from_json`` again.
    """
    text = F.col(text_col)
    # A map's values stay the JSON texts that they are.
    read_as = data_type if isinstance(data_type, T.MapType) else _with_variants(data_type)
    schema = T.StructType([T.StructField("data", read_as), T.StructField("metadata", _with_variants(METADATA_SCHEMA))])
    end = F.xxhash64(text).cast("string")  # no payload holds its own hash
    wrapped = F.concat(F.lit('{"":['), text, F.lit('],"'), end, F.lit('":[]}'))
    found = F.from_json(wrapped, T.MapType(T.StringType(), T.ArrayType(schema)), {"allowSingleQuotes": "false"})
    columns = [F.col(f"`{c}`") for c in df.columns]
    only = F.get(F.map_values("__found"), F.lit(0))
    ended = (F.size("__found") == 2) & (F.get(F.map_keys("__found"), F.lit(1)) == end)
    out = df.select("*", F.inline(F.array(F.struct(found.alias("__found"))))).select(
        *columns, F.when(ended & (F.size(only) == 1), F.get(only, F.lit(0))).alias("__only")
    )
    data = F.col("__only")["data"]
    if isinstance(data_type, T.StringType):
        data = F.when(F.schema_of_variant(data).startswith("OBJECT"), F.get_json_object(text, "$.data"))
    elif isinstance(data_type, T.StructType):
        data = _texts_only(data, data_type)
    # A second generator keeps the typed fields to one evaluation per row.
    typed = F.struct(
        F.col("__only").isNotNull().alias("parsed"), data.alias("data"), _texts_only(F.col("__only")["metadata"], METADATA_SCHEMA).alias("metadata")
    )
    return out.select(*columns, F.inline(F.array(typed)))


def metadata_columns() -> list[Column]:
    """The metadata block as flat, readable column names."""
    m = F.col("metadata")
    return [
        m["timestamp"].alias("op_timestamp"),
        m["record-type"].alias("record_type"),
        m["operation"].alias("operation"),
        m["schema-name"].alias("schema_name"),
        m["table-name"].alias("table_name"),
        m["transaction-id"].alias("transaction_id"),
    ]


def flatten_envelopes(df: DataFrame, keep: Sequence[str] = (), data_fields: Iterable[str] = PERSON_FIELDS) -> DataFrame:
    """Lift the data fields and the metadata fields to top-level columns."""
    return df.select(
        *keep,
        "parsed",
        *[F.col("data")[f].alias(f) for f in data_fields],
        *metadata_columns(),
    )


def normalized_operation(op: Column) -> Column:
    """Operation with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(op, r"^\s+|\s+$", ""))


def operation_action(op: Column) -> Column:
    """Table action for an operation: 'upsert', 'delete' or 'reject'."""
    norm = normalized_operation(op)
    return (
        F.when(norm.isin(*UPSERT_OPERATIONS), F.lit("upsert"))
        .when(norm == "delete", F.lit("delete"))
        .otherwise(F.lit("reject"))
    )


def change_time(op_timestamp: Column) -> Column:
    """The metadata change time as TIMESTAMP, null unless an ISO-8601 instant."""
    return iso_instant(op_timestamp)


def like_pattern(pattern: str) -> str:
    """Turn a selection pattern ('%' = any run, all else literal) into SQL LIKE syntax."""
    return pattern.replace("\\", "\\\\").replace("_", "\\_")


def selection_predicate(rules: Sequence[tuple[str, str, str]], schema_col: Column, table_col: Column) -> Column:
    """True when some include rule matches and no exclude rule does.

    ``rules`` holds ``(schema_pattern, table_pattern, action)``; actions other
    than include and exclude are ignored. A null schema or table never matches.
    """

    def matches(action: str) -> Column:
        terms = [
            schema_col.like(like_pattern(s)) & table_col.like(like_pattern(t)) for s, t, a in rules if a == action
        ]
        out = F.lit(False)
        for term in terms:
            out = out | term
        return out

    return F.coalesce(matches("include") & ~matches("exclude"), F.lit(False))


def encode_envelopes(
    changes: DataFrame,
    data_fields: Sequence[str],
    schema_name: str,
    table_name: str,
    keep: Sequence[str] = (),
    operation: str = "operation",
    change_ts: str = "change_ts",
    transaction_id: str = "transaction_id",
    record_type: str = "data",
    key_type: str = "primary-key",
) -> DataFrame:
    """Encode change rows as binary JSON envelopes (column ``data``).

    Null values are written as JSON nulls so that parsing the payload gives
    back exactly the encoded values.
    """
    data = F.struct(*[F.col(f) for f in data_fields])
    meta = F.struct(
        F.col(change_ts).alias("timestamp"),
        F.lit(record_type).alias("record-type"),
        F.col(operation).alias("operation"),
        F.lit(key_type).alias("partition-key-type"),
        F.lit(schema_name).alias("schema-name"),
        F.lit(table_name).alias("table-name"),
        F.col(transaction_id).alias("transaction-id"),
    )
    payload = F.to_json(F.struct(data.alias("data"), meta.alias("metadata")), {"ignoreNullFields": "false"})
    return changes.select(*keep, F.encode(payload, "UTF-8").alias("data"))
