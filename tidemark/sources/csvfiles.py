"""CSV files that read back exactly as written.

Spark's CSV defaults trim spaces on write and read an empty string back as
null. These options keep null (an unquoted empty field) apart from empty text
(a quoted ``""``), keep leading and trailing spaces, double embedded quotes
and keep line breaks inside quoted values. Timestamps keep microseconds and
their offset. NUL characters mean something to the parser, so texts hold them
as the character U+0001 followed by 0, and U+0001 itself as itself followed by 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, T.StringType)})


def _replaced(text: Column, *pairs: tuple[str, str]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header, in a form that round-trips."""
    df = _texts(df, lambda text: _replaced(text, ("\x01", "\x011"), ("\0", "\x010")))
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_csv`` back with their schema."""
    stored = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return _texts(stored, lambda text: _replaced(text, ("\x010", "\0"), ("\x011", "\x01")))
