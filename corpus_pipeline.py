"""From raw documents to training pieces: drop what isn't language, drop copies, mix sources, encode.

``STAGES`` lists the steps in order. Each function takes (spark, docs, tables_dir) and returns the
documents that it keeps, with the same columns; the last one returns their pieces. ``run`` writes
each stage's result to the shared folder and reads it back for the next one, so a lost executor
never repeats a finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.exact_dedup import drop_duplicates
from tidemark.llm.language import drop_unidentified
from tidemark.llm.mixing import mixed_documents
from tidemark.llm.near_dedup import drop_near_duplicates
from tidemark.llm.pieces import encode_documents
from tidemark.llm.storage import stored
from tidemark.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that are in a language."""
    return drop_unidentified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sampled pieces of every document, by the model in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of the documents that pass all stages."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
