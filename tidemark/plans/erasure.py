"""Erasing persons on request from all that the change stream left behind."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.envelope import decode_payload, parse_envelopes
from tidemark.operators.changelog import change_order, meta, person_changes
from tidemark.operators.merge import apply_changes
from tidemark.session import new_work_dir
from tidemark.sources.erasable import ErasableTable
from tidemark.sources.tables import load

#: Source tables that hold persons; records of other tables use the same key values for other things.
PERSON_TABLES = (("public", "person"), ("audit", "person_archive"))
PERSON_COLUMNS = ("id", "name", "gender", "time_stamp", "changed_at")


@dataclass
class PersonStore:
    """The raw archive, every stored version of the persons, and the live persons."""

    archive: ErasableTable
    versions: ErasableTable
    live: ErasableTable


def store_persons(records: DataFrame, root: str) -> PersonStore:
    """Archive change records and build the person tables from them, all below ``root``."""
    spark = records.sparkSession
    store = PersonStore(*(ErasableTable(spark, f"{root}/{name}", key) for name, key in (("archive", "partition_key"), ("versions", "id"), ("live", "id"))))
    store.archive.write(records.select("sequence", "shard", "partition_key", decode_payload(F.col("data")).alias("record")))
    store.versions.write(person_changes(records).select(*PERSON_COLUMNS, "action", "sequence", "shard", "partition_key"))
    store.live.write(apply_changes(store.versions.read(), "id", change_order()).select(*PERSON_COLUMNS))
    return store


def judged(records: DataFrame) -> DataFrame:
    """A requested key's archived records with ``erased``: false only for those that name a table without persons."""
    parsed = parse_envelopes(records, "record")
    named = meta("schema-name").isNotNull() & meta("table-name").isNotNull()
    holds_persons = reduce(or_, ((meta("schema-name") == s) & (meta("table-name") == t) for s, t in PERSON_TABLES))
    return parsed.select(*records.columns, F.coalesce(~named | holds_persons, F.lit(True)).alias("erased"))


def erase(store: PersonStore, requests: DataFrame) -> DataFrame:
    """Erase the persons of ``requests`` (request_id, partition_key); return how many records each request erased.

    A record belongs to a request if its partition key is the very same text. The versions written by
    such records go too, and the live persons are settled anew from those that remain, so replaying
    the remaining archive gives the same live table. Only folders that hold a requested key are rewritten.
    """
    spark = requests.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        """Kept in a work folder, as what it was read from is about to change."""
        path = new_work_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    asked = written(requests.select("partition_key").where("partition_key IS NOT NULL").distinct(), "erased-keys")
    erased = judged(store.archive.read().join(asked, "partition_key", "left_semi")).where("erased").groupBy("partition_key").count()
    counts = requests.join(erased, "partition_key", "left").select("request_id", "partition_key", F.coalesce("count", F.lit(0)).alias("erased_records"))
    report = written(counts, "erasure-report")
    persons = written(store.versions.read().join(asked, "partition_key", "left_semi").select("id").distinct(), "erased-persons")

    def without(rows: DataFrame) -> DataFrame:
        return rows.join(asked, "partition_key", "left_anti")

    store.archive.rewrite(
        asked, lambda rows: without(rows).unionByName(judged(rows.join(asked, "partition_key", "left_semi")).where("NOT erased").drop("erased"))
    )
    store.versions.rewrite(persons, without)
    settled = apply_changes(store.versions.read().join(persons, "id", "left_semi"), "id", change_order()).select(*PERSON_COLUMNS)
    store.live.rewrite(persons, lambda rows: rows.join(persons, "id", "left_anti").unionByName(settled))
    return report


def erase_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw archive after the requested persons were erased from it and from the tables built from it."""
    store = store_persons(load(spark, tables_dir, "change_records"), new_work_dir(spark, "persons"))
    erase(store, load(spark, tables_dir, "erasure_requests"))
    return store.archive.read().select("sequence", "shard", "record")
