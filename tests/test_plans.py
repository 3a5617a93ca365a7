"""Physical plans: reports stay in the JVM and read only what they need."""

import os

import pytest

from tallyspark import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["arrears_ranking", "bill_summary", "student_recap", "account_totals", "revenue_statement",
     "holder_running_balance", "current_bills", "unique_movements"],
)
def test_reports_run_without_python(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_the_needed_columns(spark, data_dir):
    df = jobs.arrears_ranking(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema and all("bill_date_raw" not in line and "payment_raw" not in line for line in schema)
    assert "IsNotNull(unpaid_flag)" in plan or "EqualTo(unpaid_flag,Belum)" in plan


def test_hot_groups_are_numbered_per_slice(spark, data_dir):
    import re

    df = jobs.bill_status_roster(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    assert "ExistingRDD" in plan
    numbering = re.findall(r"Window \[row_number\(\).*?\], \[(.*?)\]", plan)
    assert numbering and all("_slice" in w for w in numbering)
