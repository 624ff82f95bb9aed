"""Catalog entries and SQL over snapshots."""

from tidemark.session import new_work_dir
from tidemark.sources.catalog import register_path, sql_over_snapshot


def test_register_replaces_the_entry(spark):
    root = new_work_dir(spark, "catalog")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{root}/v1")
    spark.createDataFrame([(2,), (3,)], "x int").write.parquet(f"{root}/v2")
    register_path(spark, f"{root}/v1", "catalog_check.t")
    assert spark.table("catalog_check.t").count() == 1
    register_path(spark, f"{root}/v2", "catalog_check.t")
    assert sorted(r.x for r in spark.table("catalog_check.t").collect()) == [2, 3]


def test_parameters_stay_values(spark):
    df = spark.createDataFrame([("20250303",), ("x' OR '1'='1",)], "c string")
    # The second value is made up to look like an injection attempt.
    out = sql_over_snapshot(spark, df, "SELECT * FROM {snapshot} WHERE c = :v", {"v": "x' OR '1'='1"})
    assert [r.c for r in out.collect()] == ["x' OR '1'='1"]
