"""Token counts, kept in a cache that is keyed by the digests of text and tokenizer.

Documents look up their count by the digest of their normalised text. Only texts that the cache
lacks are encoded, each once, and their counts are appended to it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir, path_exists
from tidemark.sources.tables import load

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"
#: Most tokens of a document that fits a training sequence.
LIMIT = 2048
#: Words, and parts of words, whose counts a worker remembers.
REMEMBERED = 400_000
#: Words of ASCII and composed Latin letters only. Normalising changes nothing in them but capitals.
LATIN = re.compile("[!-~\u00c0-\u012f\u0131-\u024f]+")


class WordCounter:
    """The tokens of texts, for tokenizers that part a text at white space and drop it.

    Such a text has the tokens of its words, so each distinct word is encoded once. Where the
    tokenizer's definition says how it parts a word, most words are parted here and their parts
    looked up in its model, which skips the work that the library does to keep track of positions.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, int] = {}
        self.parts: dict[str, int] = {}
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pattern = self._pattern(json.loads(definition))
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = re.compile("|".join(re.escape(t.content) for t in added) or "(?!)")

    @staticmethod
    def _pattern(definition: dict) -> regex.Pattern | None:
        """The pattern of a word's parts, if all that happens to a word is known here."""
        steps = definition["normalizer"] or {}, definition["pre_tokenizer"] or {}
        normal, parting = steps[0].get("normalizers", []), steps[1].get("pretokenizers", [])
        spaces = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
        if normal != [{"type": "NFC"}, spaces, {"type": "Lowercase"}] or [p["type"] for p in parting] != ["Split", "ByteLevel"]:
            return None
        split, to_bytes = parting
        known = (split["behavior"], split["invert"], to_bytes["add_prefix_space"], to_bytes["use_regex"]) == ("Removed", True, False, False)
        return regex.compile(split["pattern"]["Regex"]) if known and "Regex" in split["pattern"] else None

    def _encode(self, words: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)))

    def _count(self, words: list[str]) -> list[int]:
        if self.pattern is None:
            return self._encode(words)
        parted = [self.pattern.findall(w.lower()) if LATIN.fullmatch(w) and not self.added.search(w) else None for w in words]
        new = list({p for parts in parted if parts for p in parts}.difference(self.parts))
        if new:
            _make_room(self.parts, len(new))
            # Models of bytes spell each byte as a character; a space, which no part has, becomes one too.
            ((spelled, _),) = self.to_bytes.pre_tokenize_str(" ".join(new))
            ((space, _),) = self.to_bytes.pre_tokenize_str(" ")
            self.parts.update(zip(new, (len(self.tokenizer.model.tokenize(p)) for p in spelled.split(space))))
        others = iter(self._encode([w for w, parts in zip(words, parted) if parts is None]))
        return [next(others) if parts is None else sum(self._part(p) for p in parts) for parts in parted]

    def _part(self, part: str) -> int:
        if part not in self.parts:  # forgotten to make room
            self.parts[part] = self._encode([part])[0]
        return self.parts[part]

    def count(self, texts: list[bytes]) -> list[int]:
        counts = []
        for text in texts:
            words = text.split()
            new = list(set(words).difference(self.words))
            if new:
                if _make_room(self.words, len(new)):
                    new = list(set(words).difference(self.words))
                self.words.update(zip(new, self._count([w.decode() for w in new])))
            counts.append(sum(map(self.words.__getitem__, words)))
        return counts


def _make_room(known: dict, n: int) -> bool:
    """Forget the oldest entries if ``n`` more would be too many; tell whether any were forgotten."""
    full = len(known) + n > REMEMBERED
    if full:
        for old in list(islice(known, max(n, REMEMBERED // 4))):
            del known[old]
    return full


@cache
def word_counter(definition: str) -> WordCounter:
    """One counter for each worker, so that tasks share what it remembers."""
    return WordCounter(definition)


def _normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space, which changes no token; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def token_counts(docs: DataFrame, tokenizer_path: str, cache_dir: str, limit: int = LIMIT) -> DataFrame:
    """The tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer_path`` is a file of the ``tokenizers`` library whose tokenizer drops white space;
    special tokens are only counted where a text holds them. ``cache_dir`` is a Parquet folder that
    all executors reach; it is made if it doesn't exist, and later calls encode only new texts. A
    null text counts as empty and has no tokens. Repeated rows are repeated in the result.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)  # one tokenizer's vocabulary

    body = _normalised(F.col("text"))
    texts = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), body.alias("body"))
    texts = texts.withColumn("digest", F.coalesce(F.sha2("body", 256), F.lit("")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = word_counter(shared.value).count(batch.column("body").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(np.array(counts, np.int64))], ["digest", "n_tokens"])

    def known() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    missing = texts.select("digest", "body")
    if path_exists(spark, cache_dir):
        missing = missing.join(known().select("digest"), "digest", "left_anti")
    # Copies within a task are dropped before the texts are shuffled.
    missing = missing.groupBy("digest", "body").agg(F.count("*")).select("digest", "body")
    counted = missing.mapInArrow(encode, "digest string, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)
    # Two runs that add the same text at once leave two equal rows.
    counts = known().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return texts.drop("body").join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document, counted with a cache that starts empty.

    The tokenizer is word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(load(spark, tables_dir, "documents"), path, new_work_dir(spark, "token-counts"))
