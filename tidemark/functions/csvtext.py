"""CSV text held in a column: split lines into fields and infer field types.

Deliveries arrive as lines (one row per line). Fields are split on commas
outside double quotes with one JVM-side regular expression: a leading comma
is added to the line so that every field match starts by consuming a comma,
which avoids empty-match ambiguities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its comma: runs without quotes or commas, and quoted runs, which may hold
# commas. A quote that is never closed reaches to the end of the line.
FIELD_PATTERN = ',((?:[^",]++|"[^"]*+(?:"|$))*+)'
NULL_MARKER = "\\N"
BYTE_ORDER_MARK = "﻿"


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def raw_fields(line: Column) -> Column:
    """Fields of a CSV line as written, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def fields(line: Column) -> Column:
    """The field values of a CSV line (array of strings, nulls for empty/\\N)."""
    return F.transform(raw_fields(line), lambda x: _value(x))


def _value(x: Column) -> Column:
    quoted = x.rlike('(?s)^".*"$') & (F.length(x) >= 2)
    inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')
    return F.when(quoted, inner).when((x == "") | (x == F.lit(NULL_MARKER)), F.lit(None)).otherwise(x)


def is_blank(line: Column) -> Column:
    return line.rlike(r"^\s*$")


# Type tests for inference, strictest first.
def is_bigint(v: Column) -> Column:
    return v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull()


def is_decimal(v: Column) -> Column:
    return v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def is_boolean(v: Column) -> Column:
    return F.lower(v).isin("true", "false")


def is_date(v: Column) -> Column:
    return v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()


def whole_int32(v: Column) -> Column:
    """The value as INT when it is a whole number within 32 bits, else null."""
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("int"))
