"""tidemark: change-data-capture and versioned keyed tables on Spark.

The library turns raw change streams into keyed, versioned tables using only
DataFrames, Spark SQL and Structured Streaming over plain Parquet:

* ``tidemark.functions``  column expressions: payload decoding, envelope parsing
  and encoding, CSV field splitting, time helpers.
* ``tidemark.operators``  DataFrame -> DataFrame operators: latest-per-key,
  upsert/delete/insert, change-log apply, commit history and its queries,
  schema evolution, validation and stream metrics.
* ``tidemark.sources``    readers and writers: change records (batch and
  stream), round-trip CSV, JDBC extracts, the versioned table layout.
* ``tidemark.streaming``  Structured Streaming jobs built on the operators.
* ``tidemark.plans``      ready-made jobs over a folder of input tables; each
  takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
