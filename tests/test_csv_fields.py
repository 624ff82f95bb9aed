"""Lines of CSV are split at the commas outside double quotes."""

import pytest

from tidemark.functions.csvtext import fields

LINES = [
    ('a,"b,c",d', ["a", "b,c", "d"]),
    ('ab"c,d"e,f', ['ab"c,d"e', "f"]),
    ('"abc"def,x', ['"abc"def', "x"]),
    ('"say ""hi""", y ', ['say "hi"', " y "]),
    (r',\N,"",z,', [None, None, "", "z", None]),
    ('a,"open, to the end', ["a", '"open, to the end']),
    ('"' + "x" * 200_000 + '",b', ["x" * 200_000, "b"]),
    ('"' + '""' * 20_000 + '",b', ['"' * 20_000, "b"]),
]


@pytest.mark.parametrize("line,want", LINES, ids=range(len(LINES)))
def test_fields(spark, line, want):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(fields(df.line).alias("f")).first().f == want
