"""Near duplicates: documents whose sets of five-word shingles have a Jaccard similarity of 0.75.

Signatures are circulant MinHashes: one permutation scatters a document's shingles over a ring of
slots, and a second one, shifted by one slot for each coordinate, ranks them. Documents that share
a band of their signature are candidates; candidates are linked only if their full shingle sets are
similar enough, and linked documents form components.

Large groups of near copies share many buckets, so a bucket's members are first compared with a
few of them and joined into components. Only members outside their bucket's main component are then
compared with all others, which finds every remaining link without listing the pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.hashing import document_shingles, document_words, mix, portions
from tidemark.llm.storage import stored
from tidemark.sources.tables import load

SHINGLE = 5
#: Least similarity of linked documents, in hundredths.
PERCENT = 75
#: Two documents at that similarity miss all bands once in 18,000 times.
BANDS, ROWS = 50, 6
SLOTS = 1 << 20
#: Coordinates of a signature; the bands take the first ones, estimates all.
WIDTH = 1024
#: Longs that hold two bits of each coordinate.
MARKS = WIDTH // 32
#: Least similarity by those bits at which a pair's full sets are compared: 3.5 deviations below PERCENT.
LEAST_ESTIMATE = 0.75 - 3.5 * (0.8125 * 0.1875 / WIDTH) ** 0.5 / 0.75


@cache
def _ranks() -> np.ndarray:
    """Row s: the ranks of slot s under every shift of the second permutation."""
    ring = np.random.default_rng(5).permutation(SLOTS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[:WIDTH]]), WIDTH)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash of a set of shingle hashes: the least rank under each shift."""
    slots = (mix(shingles ^ np.uint64(0x5BD1E995)) >> np.uint64(44)).astype(np.int64)
    return np.minimum.reduce([_ranks()[slots[i : i + 128]].min(axis=0) for i in range(0, len(slots), 128)])


def _bands(ranks: np.ndarray) -> np.ndarray:
    """A bucket number for each band: its place, and the low byte of each of its ranks."""
    packed = np.zeros((BANDS, 8), np.uint8)
    packed[:, :ROWS] = (ranks[: BANDS * ROWS] & 255).astype(np.uint8).reshape(BANDS, ROWS)
    return packed.view("<i8")[:, 0] | (np.arange(BANDS, dtype=np.int64) << 48)


def _marks(ranks: np.ndarray) -> np.ndarray:
    """Two bits of each rank, 32 ranks in a long."""
    bits = mix(ranks.astype(np.uint64)).reshape(MARKS, 32) & np.uint64(3)
    return np.bitwise_or.reduce(bits << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=1).view(np.int64)


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a batch."""
    texts = [(t or b"").lower() for t in batch.column("text").cast(pa.binary()).to_pylist()]
    for part in portions(texts):
        hashes, bounds = document_shingles(*document_words(texts[part]), SHINGLE)
        for start, end in zip(bounds, bounds[1:]):
            yield np.unique(hashes[start:end])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for s in _sets(batch):
            ranks = signature(s) if len(s) else None
            key = hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
            rows.append((len(s), key, None if ranks is None else _bands(ranks), None if ranks is None else _marks(ranks)))
        n, keys, bands, marks = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands", "marks"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.view(np.int64) for s in _sets(batch)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that have shingle sets which are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"
    )
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * shared >= PERCENT * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _estimate(x: str, y: str) -> Column:
    """The similarity of two rows by their marks; unequal texts agree on a quarter of them."""
    odd = sum(
        (F.bit_count((d := F.col(f"{x}.m{i}").bitwiseXOR(F.col(f"{y}.m{i}"))).bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(0x5555555555555555))) for i in range(MARKS)),
        F.lit(0),
    )
    return (0.75 - odd / F.lit(float(WIDTH))) / 0.75


def _rest(members: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) of different components that share a bucket.

    A bucket's main component is the one most of its members belong to. One side of each pair is a
    member outside it.
    """
    placed = members.join(found.withColumnRenamed("component", "known"), "id", "left").withColumn(
        "component", F.coalesce("known", "id")
    )
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"))
    split = placed.select("id", "bucket", "component").join(main.where("parts > 1").drop("parts"), "bucket")
    rows = stored(split.join(texts, "id"), "split-buckets")
    x, y = rows.where("component <> main").alias("x"), rows.alias("y")
    return (
        x.join(
            y,
            (F.col("x.bucket") == F.col("y.bucket"))
            & (F.col("x.component") != F.col("y.component"))
            & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
            & (100 * F.least("x.n_shingles", "y.n_shingles") >= PERCENT * F.greatest("x.n_shingles", "y.n_shingles"))
            & (_estimate("x", "y") >= LEAST_ESTIMATE)
            # Of all buckets that a pair shares, only the first lists it.
            & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.bucket")),
        )
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's component of near duplicates: doc_id, n_shingles, component_id, kept.

    Words are parted by ASCII white space and compared with A-Z in lower case. A text of fewer than
    five words is one shingle. Documents without words, or null texts, are linked with nothing.
    ``component_id`` is the smallest doc_id reachable over links; that document is kept. Rows that
    repeat a doc_id count as one document, linked by any of its texts. Rows without an id that have
    no copy with one get a null component and are kept. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(
        docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>, marks array<long>"), "sketches"
    )
    # Documents with the same shingles are one text from here on.
    same = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    texts = stored(
        sketches.withColumnRenamed("doc_id", "id").join(same, ["set_key", "id"]).dropDuplicates(["set_key", "id"]).drop("set_key"),
        "distinct-texts",
    )

    buckets = texts.select("id", F.explode("bands").alias("bucket"))
    order = F.xxhash64("id", F.shiftright("bucket", 48) % 3)  # not always the same member to compare with
    heads = buckets.groupBy("bucket").agg(F.min(F.struct(order.alias("o"), "id"))["id"].alias("head"), F.count("*").alias("n"))
    members = stored(buckets.join(heads.where("n > 1"), "bucket"), "buckets")
    pairs = stored(
        members.where("id <> head").select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct(), "pairs"
    )
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(
        docs.join(ids.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).mapInArrow(_shingle_sets, "id long, shingles array<long>"),
        "shingle-sets",
    )

    links = stored(_confirmed(pairs, sets), "links")
    marked = texts.select("id", "n_shingles", "bands", *(F.col("marks")[i].alias(f"m{i}") for i in range(MARKS)))
    more = _confirmed(_rest(members.where("n > 2").drop("head", "n"), components(links), marked).join(pairs, ["a", "b"], "left_anti"), sets)
    found = components(links.unionByName(more))

    placed = same.join(found, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.join(placed, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with all their columns, one document of each component."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near duplicates of every document."""
    return near_duplicates(load(spark, tables_dir, "documents"))
