"""Change records: the raw stream, as batch or streaming DataFrames.

A record is ``sequence, shard, partition_key, arrival_ts, data`` with the
payload in ``data``. Streams here are read from Parquet files with Spark's file
source; a broker connector only changes the format and options.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import path_exists, write_text_marker

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sequence", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)


def _start_position(spark: SparkSession, marker: str | None, start: dt.datetime | str | None) -> dt.datetime | None:
    """The stream's start instant, fixed on first use when ``marker`` is given.

    ``start`` is an instant, ``"latest"`` (records arriving after the first
    run begins) or None (the earliest retained record). The first run records
    the start next to its checkpoint; restarts read it back, so the position
    never moves even if the caller's value changes.
    """
    if start == "latest":
        start = dt.datetime.now(dt.timezone.utc)
    if marker is None:
        return start
    if path_exists(spark, marker):
        text = spark.read.text(marker).first()[0].strip()
        return None if text == "earliest" else dt.datetime.fromisoformat(text)
    write_text_marker(spark, marker, "earliest" if start is None else start.isoformat())
    return start


def read_records_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    start: dt.datetime | str | None = None,
    start_marker: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream change records from the Parquet files of ``folder``.

    ``file_glob`` restricts the files read (for example one table's file in a
    folder of tables). Without ``start`` the stream begins at its earliest
    record; with it, only records that arrived after ``start`` (UTC) are taken;
    ``start="latest"`` takes only records arriving after the first run began.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    begin = _start_position(spark, start_marker, start)
    if begin is not None:
        if begin.tzinfo is None:
            begin = begin.replace(tzinfo=dt.timezone.utc)
        stream = stream.filter(F.col("arrival_ts") > F.lit(begin))
    return stream
