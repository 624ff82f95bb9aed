"""How the vocabulary of each source differs from that of other sources in the same language.

Shares of terms are smoothed, so every source gives every term a share, and comparing two sources
means a sum over the whole vocabulary. Most terms are absent from most sources, though, and all
absent terms of a source have the same share. So the sum is taken as if one of the two lacked every
term of the other, from counts of counts alone, and corrected for the terms that both have. These are
found source by source: each of its terms is looked up in an index that lists the sources of a term,
and their corrections are added up in an array with one place for each of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.storage import stored
from tidemark.sources.tables import load

#: Turns the capitals A-Z into small letters and all other ASCII characters but letters into spaces.
_TO_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
#: Bytes of a text split at a time, and distinct terms counted in a task before they are passed on.
PORTION = 1 << 20
KEPT_TERMS = 1 << 18


def text_terms(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    text, counts, start = text.translate(_TO_TERMS), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PORTION)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up within the task."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def flush():
        for (lang, source), terms in counts.items():
            columns = [[lang] * len(terms), [source] * len(terms), list(terms), list(terms.values())]
            columns.append([docs[lang, source][t] for t in terms])
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            terms = text_terms(text.as_py())
            counts[lang, source].update(terms)
            docs[lang, source].update(terms.keys())
        if sum(map(len, counts.values())) > KEPT_TERMS:
            yield from flush()
    yield from flush()


def share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths, at least 1; all three are names of columns or numbers."""
    return F.expr(f"1 + (1000000000 * cast({count} + 1 AS decimal(20,0))) div cast(greatest({total} + {terms}, 1) AS decimal(20,0))")


def divergence(p: str, q: str) -> str:
    """SQL for the squared difference of two shares over the second one, rounded down."""
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the terms of an index, what each pair of sources that share terms has to be corrected by."""
    for batch in batches:
        lists = batch["sources"]
        starts, entries = lists.offsets.to_numpy(), lists.flatten()
        starts = starts - starts[0]
        group, p, absent = (entries.field(i).to_numpy() for i in range(3))
        names, peer = np.unique(group, return_inverse=True)
        term = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        order = np.argsort(peer, kind="stable")
        bounds = np.searchsorted(peer[order], np.arange(len(names) + 1))
        for row, name in enumerate(names):
            own = order[bounds[row] : bounds[row + 1]]  # this source's entries, one for each of its terms
            first, length = starts[term[own]], np.diff(starts)[term[own]]
            at = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
            mine, none = np.repeat(p[own], length), absent[own[0]]
            both = _divergence(mine, p[at]) - _divergence(mine, absent[at]) - _divergence(none, p[at]) + _divergence(none, absent[at])
            sums, met = np.zeros(len(names), np.int64), np.zeros(len(names), bool)
            np.add.at(sums, peer[at], both)
            met[peer[at]] = True
            met[row] = False
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(met.sum(), name)), pa.array(names[met]), pa.array(sums[met])], ["g", "h", "value"]
            )


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """Occurrences of the kept terms: lang, source, term, n, lang_n, and ``new`` on one row of each term."""
    counted = docs.select("lang", "source", F.encode("text", "UTF-8").alias("text")).mapInArrow(
        _counted, "lang string, source string, term binary, n long, docs long"
    )
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")  # one row for each source
    return counts.select(
        "lang",
        "source",
        F.col("term").cast("string").alias("term"),
        "n",
        F.sum("n").over(term).alias("lang_n"),
        F.sum("docs").over(term).alias("lang_docs"),
        (F.row_number().over(term.orderBy("source")) == 1).cast("long").alias("new"),
    ).where(F.col("lang_docs") >= least_docs)


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Where sources differ from each other and from their language: lang, source, part, item, value, rank.

    Rows with part ``pair`` compare a source with each other source of its language, over all terms
    that at least ``least_docs`` of the language's documents hold. Rows with part ``term`` list the
    terms that a source uses more than its language as a whole, up to ``top_terms``. The greatest
    values rank first, ties by item. Null texts, languages and sources count as empty. A source
    without terms is compared as well; in a language without kept terms all values are 0. Repeated
    rows count each time; columns other than ``text``, ``lang`` and ``source`` are not read. An empty
    table gives an empty result.

    A source or term that holds much of the corpus is added up within each task before it is
    shuffled, and terms are spread over tasks whatever their source.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = stored(term_counts(docs, least_docs), "term-counts")
    langs = counts.groupBy("lang").agg(F.sum("new").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        docs.select("lang", "source")
        .distinct()
        .join(langs, "lang", "left")
        .join(totals, ["lang", "source"], "left")
        .na.fill(0, ["terms", "lang_total", "total"])
        .select("*", share("0", "total", "terms").alias("absent"), F.monotonically_increasing_id().alias("g"))
    )
    # One row for each source. Read back from files, its size decides how Spark joins it.
    groups = stored(groups, "term-sources")
    shares = stored(
        counts.join(groups, ["lang", "source"]).select(
            "g",
            "lang",
            "source",
            "term",
            "absent",
            share("n", "total", "terms").alias("p"),
            share("lang_n", "lang_total", "terms").alias("q"),
        ),
        "term-shares",
    )

    peers = groups.select("lang", F.col("g").alias("h"), F.col("absent").alias("h_absent"))
    of_absent = divergence("absent", "h_absent")
    apart = groups.join(peers, "lang").where("g <> h").select("g", "h", F.expr(f"terms * ({of_absent})").alias("value"))
    # Sources have few different counts, so their terms are taken together by share.
    same_share = shares.groupBy("g", "lang", "absent", "p").agg(F.count("*").alias("n"))
    one_sided = (
        same_share.join(peers, "lang")
        .where("g <> h")
        .groupBy("g", "h")
        .agg(
            F.expr(f"sum(n * ({divergence('p', 'h_absent')} - {of_absent}))").alias("there"),
            F.expr(f"sum(n * ({divergence('h_absent', 'p')} - {divergence('h_absent', 'absent')}))").alias("back"),
        )
        .selectExpr("inline(array(struct(g, h, there AS value), struct(h AS g, g AS h, back AS value)))")
    )
    index = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("g", "p", "absent")).alias("sources"))
    shared = index.select("sources").mapInArrow(_corrections, "g long, h long, value long")
    sums = apart.unionByName(one_sided).unionByName(shared).groupBy("g", "h").agg(F.sum("value").alias("value"))
    pairs = sums.join(groups.select("g", "lang", "source"), "g").join(
        groups.select(F.col("g").alias("h"), F.col("source").alias("item")), "h"
    )

    above = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(divergence("p", "q")).alias("value"))
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ("lang", "source", "part", "item", "value", "rank")
    ranked = [
        df.withColumns({"part": F.lit(part), "rank": F.row_number().over(first)}).select(*columns)
        for part, df in (("pair", pairs), ("term", above))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the vocabularies of all sources of the documents differ."""
    return source_divergence(load(spark, tables_dir, "documents"))
