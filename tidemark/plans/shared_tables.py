"""Keyed deduplication jobs on general-purpose tables (orders, line items)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.merge import latest_per_key
from tidemark.sources.tables import load

LINEITEM_TIE_ORDER = (
    "l_shipdate", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount", "l_tax",
    "l_returnflag", "l_linestatus",
)


def lineitem_composite_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line item per (l_orderkey, l_linenumber): the latest ship date, full tie order."""
    items = load(spark, tables_dir, "lineitem").filter(F.col("l_orderkey").isNotNull() & F.col("l_linenumber").isNotNull())
    kept = latest_per_key(items, ["l_orderkey", "l_linenumber"], [F.col(c) for c in LINEITEM_TIE_ORDER])
    return kept.select(*items.columns)


def orders_latest_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest order; equal dates go to the greatest order key."""
    orders = load(spark, tables_dir, "orders").filter(F.col("o_custkey").isNotNull())
    kept = latest_per_key(
        orders.select("o_custkey", "o_orderkey", "o_orderdate", "o_totalprice"),
        "o_custkey",
        [F.col("o_orderdate"), F.col("o_orderkey")],
    )
    return kept.select("o_custkey", "o_orderkey", "o_orderdate", "o_totalprice")


# SQL stating the expected result (DuckDB dialect).
LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT o_custkey, o_orderkey, o_orderdate, o_totalprice FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey
                               ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC NULLS LAST) AS rn
  FROM orders WHERE o_custkey IS NOT NULL)
WHERE rn = 1
"""

LATEST_LINEITEM_PER_KEY_SQL = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
       l_returnflag, l_linestatus, l_shipdate FROM (
  SELECT *, row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_shipdate DESC NULLS LAST, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST,
             l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST,
             l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST) AS rn
  FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL)
WHERE rn = 1
"""
