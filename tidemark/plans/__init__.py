"""Ready-made jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from that folder and returns a DataFrame; jobs that must persist something
(tables, archives, checkpoints) write below the shared scratch root.
"""
