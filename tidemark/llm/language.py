"""Language identification by rank-order profiles.

A profile lists a language's most frequent n-grams of letters, by rank. A document is given the
language whose profile is nearest to its own: for each of its n-grams, how far its rank is from the
one in the profile, with the longest distance for n-grams that the profile lacks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from pyspark.sql.window import Window

from tidemark.sources.tables import load

#: N-grams in a profile.
PROFILE = 400
#: About so many labelled documents of each language are learned from.
SAMPLE = 2000
UNKNOWN = "und"
#: Characters read at a time.
BLOCK = 1 << 20
#: A character that is part of no word; texts are only cut at these.
BETWEEN_WORDS = re.compile(r"[\W\d_]")
#: Least likeness to the nearest profile of a text that is taken for language at all.
LEAST_LIKENESS = 0.05


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three characters in a text, and their counts.

    Letters are lower-cased; everything between two words is one space, which alone is no n-gram.
    An n-gram is kept as its code points, 21 bits each.
    """
    found, start = [], 0
    while start < len(text):
        cut = BETWEEN_WORDS.search(text, start + BLOCK)
        end = cut.end() if cut else len(text)
        codes = np.frombuffer(text[start:end].lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        pairs = codes[:-1] << 21 | codes[1:]
        triples = (pairs[:-1] << 21 | codes[2:])[codes[1:-1] != 0]  # none reach into the next word
        grams = np.concatenate([codes[codes != 0], pairs, triples])
        found.append(np.unique(grams[grams != 0], return_counts=True))
        start = end
    if len(found) < 2:
        return found[0] if found else (np.empty(0, np.int64), np.empty(0, np.int64))
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)


@dataclass(frozen=True)
class Profiles:
    """Ranks of the learned languages' n-grams; PROFILE where a language lacks one."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def likeness(self, text: str | None) -> np.ndarray | None:
        """1 for the same order as a profile, 0 for nothing in common; None without letters."""
        grams, counts = _ngrams(text or "")
        if not len(grams) or not self.languages:
            return None
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        away = np.abs(self.ranks[at] - np.arange(len(top))[:, None])
        away[(self.ranks[at] == PROFILE) | (self.grams[at] != top)[:, None]] = PROFILE
        return 1 - away.mean(axis=0) / PROFILE


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE) -> Profiles:
    """The profile of each language of (doc_id, text, lang), from about ``sample`` documents of each.

    The sample is fixed by a hash of the ids. Rows without text or language teach nothing.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    # One row a language.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 * F.col("n") < sample
    rows = labelled.join(F.broadcast(sizes), "lang").where(drawn).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, counts = zip(*map(_ngrams, texts))
                summed = pd.Series(np.concatenate(counts), np.concatenate(grams)).groupby(level=0).sum()
                yield pd.DataFrame({"lang": lang, "gram": summed.index.astype("int64"), "n": summed.to_numpy("int64")})

    counts = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = counts.withColumn("rank", rank).where(F.col("rank") < PROFILE).select("lang", "gram", "rank").toPandas()
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy("int64"))
    ranks = np.full((len(grams), len(languages)), PROFILE, np.int64)
    ranks[np.searchsorted(grams, top["gram"]), np.searchsorted(languages, top["lang"])] = top["rank"]
    return Profiles(languages, grams, ranks)


def identify(text: Column, profiles: Profiles) -> Column:
    """The language of a text as a struct: lang, score, likeness.

    ``score`` (0 to 1) is how much nearer the chosen profile is than the next one. ``lang`` is
    ``und``, with a score of 0, for null, for texts without letters and if nothing was learned.
    Languages that are equally near are told apart by name.
    """

    @F.pandas_udf("lang string, score double, likeness double")
    def named(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for like in map(profiles.likeness, texts):
            if like is None:
                rows.append((UNKNOWN, 0.0, 0.0))
                continue
            best = int(like.argmax())
            away = np.sort(1 - like)
            rows.append((profiles.languages[best], 1 - away[0] / away[1] if len(away) > 1 and away[1] else float(like[best]), like[best]))
        return pd.DataFrame(rows, columns=["lang", "score", "likeness"])

    return named(text)


@F.pandas_udf(BooleanType())
def has_letters(texts: pd.Series) -> pd.Series:
    return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype="bool")


def held_out(doc_id: Column) -> Column:
    """The third of all documents that profiles are not learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of every text, learned from the labels of two thirds: doc_id, held_out, lang_pred, score, likeness.

    Only ``doc_id``, ``text`` and ``lang`` are read, and a prediction depends on the text alone.
    Repeated rows are repeated in the result; an empty table gives an empty one.
    """
    held = held_out(F.col("doc_id"))
    profiles = learn_profiles(docs.where(~held))
    found = docs.select("doc_id", held.alias("held_out"), identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.likeness")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language, with all their columns.

    Texts without letters go, and those whose n-grams have next to nothing in common with any profile.
    If no row has a language to learn from, there is no profile, and only texts without letters go.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(has_letters("text"))
    found = identify(F.col("text"), profiles)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), found.alias("found"))
    return rows.where((F.col("found.lang") != UNKNOWN) & (F.col("found.likeness") >= LEAST_LIKENESS)).select("row.*")


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return document_languages(load(spark, tables_dir, "documents"))
