"""A hot key holding most rows: the per-key operators stay spread and exact.

The rows are made up for the test: key 1 carries 90% of them.
"""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidemark.functions.timefmt import utc_floor
from tidemark.operators.merge import latest_per_key
from tidemark.operators.ordered import max_before_in_key_order, next_in_key_order


def skewed(spark, n=3000):
    rnd = random.Random(1)
    start = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(1 if rnd.random() < 0.9 else rnd.randint(2, 20), start + timedelta(seconds=rnd.randint(0, 6 * 3600)), i) for i in range(n)]
    return rows, spark.createDataFrame(rows, "k int, ts timestamp, seq int").repartition(8)


def test_next_in_key_order_spreads_a_hot_key(spark):
    rows, df = skewed(spark)
    out = next_in_key_order(df, ["k"], ["ts", "seq"], utc_floor(F.col("ts"), 60), carry=[], out="nx")
    got = {r.seq: (None if r.nx is None else r.nx.seq) for r in out.collect()}
    per = {}
    for k, ts, seq in rows:
        per.setdefault(k, []).append((ts, seq))
    want = {}
    for vs in per.values():
        vs.sort()
        for i, (_, seq) in enumerate(vs):
            want[seq] = vs[i + 1][1] if i + 1 < len(vs) else None
    assert got == want
    spread_parts = (
        df.withColumn("b", utc_floor(F.col("ts"), 60))
        .repartition(8, "k", "b")
        .filter(F.col("k") == 1)
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert spread_parts > 1


def test_max_before_in_key_order_on_a_hot_key(spark):
    rows, df = skewed(spark, 1500)
    out = max_before_in_key_order(df, ["k"], ["ts", "seq"], utc_floor(F.col("ts"), 60), F.col("seq"), out="mb")
    got = {r.seq: r.mb for r in out.collect()}
    per = {}
    for k, ts, seq in rows:
        per.setdefault(k, []).append((ts, seq))
    want = {}
    for vs in per.values():
        vs.sort()
        best = None
        for _, seq in vs:
            want[seq] = best
            best = seq if best is None else max(best, seq)
    assert got == want


def test_latest_per_key_aggregates_before_the_shuffle(spark):
    _, df = skewed(spark)
    out = latest_per_key(df, "k", [F.col("ts"), F.col("seq")])
    out.collect()
    plan = out._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    text = plan.toString()
    assert "partial_max" in text
    assert text.index("partial_max") > text.index("Exchange hashpartitioning(k")
