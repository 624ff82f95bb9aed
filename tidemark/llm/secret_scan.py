"""Secrets in texts, found by rules whose candidates come from a trigram index.

Each rule's pattern is turned into alternatives of trigrams that any match must hold. The index has
a row for each of those trigrams and each document with it; a document is a candidate for a rule if
it has all trigrams of one alternative. Only candidates are searched with the pattern itself. Rules
without such trigrams search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import load

#: Most literal strings that are followed at once through a pattern.
STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A pattern in the syntax that Java and Python share. Shorter matches of ``group`` don't count.

    Matches are leftmost and don't overlap; a match that is too short still takes its place.
    """

    kind: str
    pattern: str
    shortest: int = 0
    group: int = 0


#: The kinds that every scan reports.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Keys and tokens with a fixed prefix.
PREFIX_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match of ``pattern`` holds in full.

    Empty if a match needs no trigram. Literals, groups, branches, small character sets and options
    are followed as sets of strings; anything else ends the strings before it.
    """
    always = frozenset({frozenset()})

    def grams(strings: set[str]) -> frozenset[frozenset[str]]:
        found = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        return frozenset(x for x in found if not any(y < x for y in found))

    def both(x, y):
        found = {a | b for a in x for b in y}
        return frozenset(a for a in found if not any(b < a for b in found)) if len(found) <= STRINGS else x

    def strings_of(node) -> set[str] | None:
        """All strings that a part of the pattern matches, if they are few."""
        kind, value = str(node[0]), node[1]
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind == "SUBPATTERN":
            return joined(value[3])
        if kind == "BRANCH":
            parts = [joined(x) for x in value[1]]
            return None if None in parts else set().union(*parts)
        if kind == "MAX_REPEAT" and value[1] <= 8:
            part = joined(value[2])
            if part is not None and len(part) ** value[1] <= STRINGS:
                return set().union(*({""} if not n else reduce(lambda a, b: {x + y for x in a for y in b}, [part] * n) for n in range(value[0], value[1] + 1)))
        return {""} if kind == "AT" else None

    def joined(nodes) -> set[str] | None:
        found = {""}
        for node in nodes:
            part = strings_of(node)
            if part is None or len(found) * len(part) > STRINGS:
                return None
            found = {a + b for a in found for b in part}
        return found

    def needed(nodes):
        query, run = always, {""}
        for node in nodes:
            part = strings_of(node)
            if part is not None and len(run) * len(part) <= STRINGS:
                run = {a + b for a in run for b in part}
                continue
            query, run = both(query, grams(run)), part or {""}
            if part is None and str(node[0]) == "SUBPATTERN":
                query = both(query, needed(node[1][3]))
            elif part is None and str(node[0]) == "MAX_REPEAT" and node[1][0]:
                query = both(query, needed(node[1][2]))
        return both(query, grams(run))

    query = needed(re._parser.parse(pattern))
    return [] if frozenset() in query else sorted(query, key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The postings of the given lower-case trigrams: one row (trigram, doc_id) for each text with one."""
    text = F.lower("text")
    held = F.filter(F.array(*(F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams)), lambda t: t.isNotNull())
    return docs.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """The documents that satisfy each rule's query: doc_id, and for each kind whether it may occur."""
    trigrams = sorted({t for q in queries.values() for alternative in q for t in alternative})
    has = index.groupBy("doc_id").agg(*(F.max(F.col("trigram") == t).alias(f"has{i}") for i, t in enumerate(trigrams)))
    place = {t: F.col(f"has{i}") for i, t in enumerate(trigrams)}
    found = {
        kind: reduce(Column.__or__, (reduce(Column.__and__, (place[t] for t in sorted(a))) for a in query))
        for kind, query in queries.items()
    }
    return has.select("doc_id", *(x.alias(f"may_{kind}") for kind, x in found.items())).where(" OR ".join(f"may_{k}" for k in found))


#: Matches whose places are added up together.
MATCHES = 256


def spans(text: Column, rule: Rule) -> Column:
    """The matches of a rule in a text as an array of (start, end), in code points.

    The text is parted at its matches; the lengths of parts and matches in turn give the places. These
    are added up within blocks of matches, and from block to block, so that a text with very many of
    them takes hardly longer for each.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    lengths = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    checked = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    none = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + x["length"]
        kept = F.when(x["size"] >= rule.shortest, F.array(F.struct(begin.alias("start"), end.alias("end")))).otherwise(none)
        return F.struct(F.concat(state["found"], kept).alias("found"), end.alias("at"))

    def placed(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(none.alias("found"), at.alias("at")), step)["found"]

    def several(rows: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(rows), F.lit(MATCHES))
        blocks = F.transform(firsts, lambda i: F.slice(rows, i, MATCHES))
        sizes = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, x: n + x["gap"] + F.coalesce(x["length"], F.lit(0))))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda at, n: F.array_append(at, F.element_at(at, -1) + n))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), placed))

    # The part after the last match has no length beside it, so it adds nothing.
    rows = F.arrays_zip(gaps.alias("gap"), lengths.alias("length"), checked.alias("size"))
    # A transform over a single element keeps the searches to one for each text.
    return F.transform(F.array(rows), lambda r: F.when(F.size(r) <= MATCHES, placed(r, F.lit(0))).otherwise(several(r)))[0]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PREFIX_RULES) -> DataFrame:
    """The spans of each rule in every text: doc_id, and for each kind an array of (start, end).

    Null texts count as empty. Rows that repeat a doc_id are searched each for itself, for all rules
    that one of them is a candidate for. Rows without an id are searched with every rule.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = docs
    if queries:
        trigrams = sorted({t for q in queries.values() for a in q for t in a})
        found = candidates(trigram_index(docs.where("doc_id IS NOT NULL"), trigrams), queries)
        rows = docs.join(found, "doc_id", "left")

    def searched(rule: Rule) -> Column:
        whole = spans(F.col("text"), rule)
        if rule.kind not in queries:
            return whole
        may = F.col("doc_id").isNull() | F.coalesce(f"may_{rule.kind}", F.lit(False))
        return F.when(may, whole).otherwise(F.array().cast("array<struct<start:int,end:int>>"))

    return rows.select("doc_id", *(searched(r).alias(r.kind) for r in rules))


def listed(rules: tuple[Rule, ...]) -> Column:
    """All spans of the rules as kind:start:end, by start and then in the order of the rules."""

    def named(place: int, kind: str) -> Column:
        return F.transform(
            kind,
            lambda x: F.struct(x["start"].alias("start"), F.lit(place).alias("rule"), F.concat_ws(":", F.lit(kind), x["start"], x["end"]).alias("span")),
        )

    every = F.concat(*(named(i, r.kind) for i, r in enumerate(rules)))
    return F.concat_ws(",", F.transform(F.array_sort(every), lambda x: x["span"]))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: how many of each base kind, a digest of their spans, and all spans."""
    rules = BASE_RULES + PREFIX_RULES
    found = find_secrets(load(spark, tables_dir, "documents"), rules)
    counts = (F.size(r.kind).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES)
    return found.select("doc_id", *counts, F.sha2(listed(BASE_RULES), 256).alias("base_sha256"), listed(rules).alias("spans"))
