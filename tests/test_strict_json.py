"""Payloads are JSON objects, and their values have the type of their field."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.envelope import parse_envelopes, read_json
from tidemark.functions.numbers import decimal_value, money
from tidemark.plans.change_log import NESTED_PERSON_SCHEMA

ROWS = [
    # Made-up payloads: text, parsed, (id, name), operation
    ('{"data":{"id":1,"name":"a"},"metadata":{"operation":"load"}}', True, (1, "a"), "load"),
    ('{"data":{"id":1,"name":5},"metadata":{"operation":7}}', True, (1, None), None),
    ('{"data":{"id":1,"name":{"x":1}}}', True, (1, None), None),
    ('{"data":{"id":"1","name":"q"}}', True, (None, "q"), None),
    ('{"data":{"id":99999999999,"name":"q"}}', True, (None, "q"), None),
    ('{"data":"{\\"id\\":1}","metadata":{"operation":"load"}}', True, None, "load"),
    ('{"data":[1],"metadata":"x"}', True, None, None),
    (' {"data":{"id":1}} \n', True, (1, None), None),
    ("{}", True, None, None),
    ("{'data':{'id':1}}", False, None, None),
    ('{"data":{"id":1}} tail', False, None, None),
    ('{"data":{"id":1}} {"data":{"id":2}}', False, None, None),
    ('{"data":{"id":1}},{"data":{"id":2}}', False, None, None),
    ('[{"data":{"id":1}}]', False, None, None),
    ('{"data":{"id":1}}] tail', False, None, None),
    ('{"data":{"id":1}}]} tail', False, None, None),
    ('{"data":{"id":1}}],"x":[{}', False, None, None),
    ('{"data":{"id":1}}],"":[{}', False, None, None),
    ("null", False, None, None),
    ("", False, None, None),
    (None, False, None, None),
]


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame([(i, r[0]) for i, r in enumerate(ROWS)], "n int, payload string")


def test_types_and_objects_are_strict(payloads):
    for r in parse_envelopes(payloads).collect():
        _, parsed, data, operation = ROWS[r.n]
        assert (r.parsed, r.data and (r.data.id, r.data.name), r.metadata and r.metadata.operation) == (parsed, data, operation), ROWS[r.n]


def test_data_text_is_only_that_of_an_object(payloads):
    got = {r.n: r.data for r in parse_envelopes(payloads, data_type=T.StringType()).collect()}
    assert got[0] == '{"id":1,"name":"a"}' and all((got[n] is None) == (r[2] is None) for n, r in enumerate(ROWS))


def test_nested_values_have_the_type_of_their_field(spark):
    text = """{"id": "7", "address": {"city": "Bonn", "zip": 53111, "unit": null},
        "phones": [{"kind": "home", "number": 12, "ext": true}, {"number": "34"}],
        "prefs": {"mail": {"on": true, "since": 2024}, "sms": {"on": "yes", "since": "2025"}}}"""  # made up
    row = spark.createDataFrame([(text,)], "t string").select(read_json(F.col("t"), NESTED_PERSON_SCHEMA).alias("d")).first().d
    assert row.id is None and tuple(row.address) == ("Bonn", None, None)
    assert [tuple(p) for p in row.phones] == [("home", None, None), (None, "34", None)]
    assert {k: tuple(v) for k, v in row.prefs.items()} == {"mail": (True, None), "sms": (None, "2025")}


def test_amounts_may_be_numbers_or_texts(spark):
    from decimal import Decimal

    values = ["12.5", '"12.5"', '"+3"', "1e3", '"1e3"', "0.125", "true", '"x"', "null", "1234567890123456", "-7"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, t string").withColumn("v", F.parse_json("t"))
    got = {values[r.n]: (r.plain, r.money) for r in rows.select("n", decimal_value(F.col("v"), "decimal(38,2)").alias("plain"), money(F.col("v")).alias("money")).collect()}
    d = Decimal
    assert got == {
        "12.5": (d("12.5"), d("12.5")), '"12.5"': (d("12.5"), d("12.5")), '"+3"': (d(3), None), "1e3": (d(1000), d(1000)), '"1e3"': (None, d(1000)),
        "0.125": (d("0.13"), None), "true": (None, None), '"x"': (None, None), "null": (None, None), "1234567890123456": (d(1234567890123456), None), "-7": (d(-7), d(-7)),
    }
