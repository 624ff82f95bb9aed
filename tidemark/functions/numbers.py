"""Numbers that arrive as JSON values of either kind: as numbers, or as texts that hold one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number as people write it.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"
#: A number as JSON writes it.
JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"


def decimal_value(value: Column, kind: str, text_pattern: str = PLAIN_NUMBER) -> Column:
    """A JSON value (VARIANT) as the decimal type ``kind``; null unless it is a number or a text of one."""
    found, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    is_number = found.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") | ((found == "STRING") & text.rlike(text_pattern))
    return F.when(is_number, text.try_cast(kind))


def money(value: Column) -> Column:
    """A JSON value as an amount: null unless it has at most 15 digits before the point and 2 after it."""
    exact = decimal_value(value, "decimal(38,20)", JSON_NUMBER)
    return F.when((exact == F.round(exact, 2)) & (F.abs(exact) < 10**15), exact.cast("decimal(17,2)"))
