import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text, lang, source) rows, with columns that clash with names used inside."""

    def make(rows):
        full = [(i, t, lang, source, len(t or "")) for i, t, lang, source in rows]
        df = spark.createDataFrame(full, SCHEMA)
        return df.withColumns({c: F.lit("x") for c in ("digest", "body", "id", "component", "size", "row", "found", "n")})

    return make


WORDS = "amber basil cedar delta ember fjord grove heron inlet jetty kelp lotus maple nectar olive pearl quartz river slate thyme umber violet willow yarrow zephyr".split()


def prose(seed, n):
    """Made-up text of n words."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i * 3) % len(WORDS)] + str((seed * 31 + i) % 97) for i in range(n))
