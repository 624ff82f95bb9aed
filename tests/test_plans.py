"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tidemark.plans import change_log, extracts, staff, stream_monitor


def executed(df):
    """The final physical plan (after adaptive re-planning), as text."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
    return plan.toString()


def formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize(
    "job",
    [
        change_log.envelope_parse,
        change_log.required_fields_split,
        change_log.full_load_then_cdc,
        stream_monitor.table_statistics,
    ],
)
def test_payload_parsed_once(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "job",
    [
        change_log.cdc_apply,
        change_log.person_scd2_history,
        change_log.ignored_stale_changes,
        staff.change_feed,
        staff.version_trend,
        staff.commit_day_rows,
        stream_monitor.hot_key_report,
        extracts.conversations_list_csv,
    ],
)
def test_no_python_in_plans(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = formatted(change_log.cdc_apply(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("payload" not in s for s in schemas)
    assert all("arrival_ts" not in s for s in schemas)


def test_gender_read_touches_only_its_folder(spark, sf001):
    extracts.partitioned_table_write(spark, sf001)
    from tidemark.session import new_work_dir

    path = new_work_dir(spark, "pruning")
    extracts.partitioned_write(spark.read.parquet(f"{sf001}/person_extract.parquet"), path, "gender")
    one = extracts.rows_with(spark.read.parquet(path), "gender", "M")
    assert "PartitionFilters: [isnotnull(gender" in formatted(one)
    assert one.collect()
    plan = one._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
    scan = plan.collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1


def test_windows_over_data_are_partitioned(spark, sf001):
    plan = formatted(change_log.person_scd2_history(spark, sf001))
    for spec in re.findall(r"Window \(\d+\)\nInput[^\n]*\nArguments: ([^\n]*)", plan):
        assert "[id" in spec
