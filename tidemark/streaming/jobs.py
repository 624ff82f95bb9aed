"""Streaming jobs: archive, keyed upserts, change-log apply, taps and counters.

Every job takes a streaming DataFrame of change records and a checkpoint
folder kept apart from its output. Sinks are exactly-once (the file sink) or
idempotent per micro-batch (``foreachBatch`` writing one folder per batch id),
so a stop and restart from the checkpoint neither loses nor repeats rows.
``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` for a finite run).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.envelope import decode_payload, parse_envelopes
from tidemark.operators.changelog import RECORD_COLUMNS, change_columns, classify_changes, parsed_records
from tidemark.session import path_exists
from tidemark.sources.change_table import ChangeTable

Trigger = dict


def _start(writer, trigger: Trigger | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def archive_raw(records: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Append every payload, unparsed, as JSON lines ``{"record": "..."}``."""
    out = records.select(decode_payload(F.col("data")).alias("record"))
    writer = out.writeStream.format("json").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start(path)


def kept_person_rows(parsed: DataFrame) -> DataFrame:
    """The live job's row filter: all four person data fields present.

    Operation is taken as given and not checked; deletes stay as rows.
    """
    d = F.col("data")
    return parsed.select(
        d["id"].alias("id"),
        d["name"].alias("name"),
        d["gender"].alias("gender"),
        d["time_stamp"].alias("time_stamp"),
        F.col("metadata")["operation"].alias("operation"),
        F.col("metadata")["timestamp"].alias("op_timestamp"),
        F.lit("upsert").alias("action"),
    ).filter(d["id"].isNotNull() & d["name"].isNotNull() & d["gender"].isNotNull() & d["time_stamp"].isNotNull())


# Upsert order of the live job: time_stamp text, then change-time text, operation, name, gender.
KEPT_ROW_ORDER = ("time_stamp", "op_timestamp", "operation", "name", "gender")


def foreach_nonempty(func: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function: the batch is persisted once and empty batches write nothing.

    A batch comes in as few parts as its files have, however large they are. It is dealt into parts of
    bounded size first, so no task has to read a large file's rows at once.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.hint("rebalance").persist()
        try:
            if batch.isEmpty():
                return
            func(batch, batch_id)
        finally:
            batch.unpersist()

    return run


COMPACT_EVERY = 50


def _maybe_compact(table: ChangeTable, batch_id: int, every: int | None) -> None:
    if every and (batch_id + 1) % every == 0:
        table.compact()


def upsert_stream(
    rows: DataFrame,
    table: ChangeTable,
    checkpoint: str,
    trigger: Trigger | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert each non-empty micro-batch of ``rows`` into ``table``.

    Every ``compact_every`` batches the history is folded into a snapshot, so
    reads never merge more than that many pending batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch_id, batch)
        _maybe_compact(table, batch_id, compact_every)

    writer = rows.writeStream.foreachBatch(foreach_nonempty(write)).option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start()


def apply_change_log_stream(
    records: DataFrame,
    table: ChangeTable,
    quarantine_path: str,
    checkpoint: str,
    fields: Sequence[str] = ("id", "name", "gender", "time_stamp"),
    trigger: Trigger | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Apply the person change log as it streams; ignored records go to a quarantine.

    Each non-empty micro-batch writes its accepted changes to the table's
    history and its ignored records, with the reason, to
    ``<quarantine_path>/batch_id=<n>``.
    """
    classified, applicable = classify_changes(parsed_records(records)), F.col("reason").isNull()
    # Only what is written later: the payload of an ignored record, the fields of a change.
    names = [*fields, "operation", "action", "changed_at"]
    changed = [F.when(applicable, c).alias(n) for n, c in zip(names, change_columns(fields), strict=True)]
    rows = classified.select(*RECORD_COLUMNS, "reason", F.when(~applicable, F.col("payload")).alias("payload"), *changed)

    def write(batch: DataFrame, batch_id: int) -> None:
        ignored = batch.filter(F.col("reason").isNotNull())
        ignored.select(*RECORD_COLUMNS, "reason", "payload").write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id:020d}"
        )
        changes = batch.filter(applicable).select(*RECORD_COLUMNS, *names)
        table.write_batch(batch_id, changes)
        _maybe_compact(table, batch_id, compact_every)

    writer = rows.writeStream.foreachBatch(foreach_nonempty(write)).option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start()


def tap(
    rows: DataFrame, seconds: float, path: str | None = None, checkpoint: str | None = None, drain: bool = True
) -> StreamingQuery:
    """Show ``rows`` on a second debug sink for ``seconds`` of wall time, then stop it.

    With ``path`` the executors write every value whole to Parquet files there,
    however many rows pass. Without it the rows are printed untruncated on the
    console, which takes each micro-batch through the driver and suits small
    streams. With ``drain`` the tap finishes the records already available
    before it stops, so a slow first micro-batch does not cut the shown rows
    short.
    """
    trigger = {"processingTime": "0 seconds"}
    if path is None:
        writer = rows.writeStream.outputMode("append").format("console").option("truncate", "false").option("numRows", 1 << 30)
        query = _start(writer, trigger).start()
    else:
        query = to_files(rows, path, checkpoint, trigger)
    query.awaitTermination(seconds)
    if drain and query.isActive:
        query.processAllAvailable()
    query.stop()
    return query


def drop_redelivered(
    records: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None, retention: str = "24 hours"
) -> StreamingQuery:
    """Append each record once per (shard, sequence), however late a repeat arrives.

    No state is kept: each micro-batch is compared with the stored records that
    arrived at most ``retention`` before or after its own, and writes its new
    ones to ``<path>/batch=<n>``. Redelivered copies carry their original
    arrival time, so they are found; a record seen for the first time is kept
    however old it is.
    """
    keys = ["shard", "sequence"]
    spark, reach = records.sparkSession, F.expr(f"INTERVAL {retention}")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(keys)
        if path_exists(spark, path):
            span = batch.agg((F.min("arrival_ts") - reach).alias("since"), (F.max("arrival_ts") + reach).alias("until")).first()
            arrived = F.col("arrival_ts")
            near = arrived.isNull() | arrived.between(F.lit(span.since), F.lit(span.until))
            # A replayed batch is not compared with what it wrote itself.
            stored = spark.read.schema(T.StructType([*records.schema.fields, T.StructField("batch", T.LongType())])).parquet(path)
            known = stored.where((F.col("batch") < batch_id) & near).select(F.col("shard").alias("s"), F.col("sequence").alias("q"))
            new = new.join(known, F.col("shard").eqNullSafe(F.col("s")) & F.col("sequence").eqNullSafe(F.col("q")), "left_anti")
        new.write.mode("overwrite").parquet(f"{path}/batch={batch_id:020d}")

    writer = records.writeStream.foreachBatch(foreach_nonempty(write)).option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start()


def to_files(rows: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start(path)


def count_batches(records: DataFrame, path: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Record the row count of every micro-batch in ``path`` (one folder per batch)."""
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        n = batch.count()
        spark.createDataFrame([(batch_id, n)], "batch_id bigint, rows bigint").write.mode("overwrite").parquet(
            f"{path}/batch={batch_id:020d}"
        )

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start()


def wait_all(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def parse_text_records(archive: DataFrame, text_col: str = "record") -> DataFrame:
    """Parse archived record texts exactly as the live job parses payloads."""
    return parse_envelopes(archive, text_col)


def evolving_stream(
    changes: DataFrame, path: str, checkpoint: str, known: Sequence[str], trigger: Trigger | None = None
) -> StreamingQuery:
    """Store person changes, adding a text column for every data field not seen before.

    ``changes`` carries the data object as a map of field name to JSON text.
    Each micro-batch lists its field names (a handful of distinct values),
    widens the batch with the new ones and appends it; reads merge the
    per-batch schemas, so earlier rows read null in the new columns. A field
    named like a column that all changes have, whatever its case, gets the
    prefix ``data_``.
    """
    fixed = {c.lower() for c in changes.columns if c != "fields"}

    def write(batch: DataFrame, batch_id: int) -> None:
        names = [r[0] for r in batch.select(F.explode(F.map_keys("fields"))).distinct().collect()]
        extra = sorted(n for n in names if n not in known)
        cols = [F.col("fields")[n].alias(f"data_{n}" if n.lower() in fixed else n) for n in extra]
        batch.select(*[c for c in batch.columns if c != "fields"], *cols).write.mode("overwrite").parquet(
            f"{path}/batch={batch_id:020d}"
        )

    writer = changes.writeStream.foreachBatch(foreach_nonempty(write)).option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start()

