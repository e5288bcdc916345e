"""Tests that physical query plans avoid operators and shuffles that do not scale."""

import re

import pytest

from cohortloom.jobs import JOBS
from cohortloom.models import states
from cohortloom.operators import bloom, skew
from cohortloom.operators.report import cohort_report
from cohortloom.plans import billing, matrices, retention, series, traffic
from cohortloom.settings import AS_OF
from tests.support import get_plan_nodes_above_scan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "Python",
    "Pandas",
)

# Only check jobs that write no output, so the result's plan still includes their joins and windows.
MODULES = (matrices, series, retention, traffic, billing, states)
PLAN_CHECKED_JOBS = [
    *(
        name
        for module in MODULES
        for name in module.__all__
        if not name.endswith("_log")
    ),
    "split_source_revenue",
    "cohort_revenue_projection",
    "revenue_concentration",
]


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1_000)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED_JOBS)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, awkward, name):
    plan = get_executed_plan(JOBS[name](spark, awkward))
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    broadcast_join_keys = set(
        re.findall(r"BroadcastHashJoin \[.*?\], \[.*?(\w+)#\w+\]", plan)
    )
    assert broadcast_join_keys <= {"_day", "deal_id", "_slice"}


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward):
    matrix = matrices.payment_matrix(
        spark, awkward, subscribed_from=AS_OF, paid_from=AS_OF
    )
    scans = [
        line for line in get_executed_plan(matrix).splitlines() if "FileScan" in line
    ]
    (payments_scan,) = (scan for scan in scans if "payments.parquet" in scan)
    assert (
        "EqualTo(status,2)" in payments_scan
        and "GreaterThanOrEqual(payment_date" in payments_scan
    )
    assert any("GreaterThanOrEqual(substartdate" in scan for scan in scans)
    assert not any("recorded_at" in scan for scan in scans)


@pytest.mark.parametrize("legacy", [False, True])
def test_sorted_report_shuffles_once_before_gap_filling(spark, awkward, legacy):
    matrix = matrices.weekly_matrix_by_product(spark, awkward)
    plan = get_executed_plan(cohort_report(matrix, AS_OF, ordered=True, legacy=legacy))
    plan_nodes = re.findall(r"Generate|Exchange \w+", plan)
    assert plan_nodes == ["Generate", "Exchange shufflepartitionidpassthrough"]


def test_matrix_scans_each_large_table_once(spark, sample):
    matrix = matrices.weekly_matrix_by_channel(spark, sample)
    matrix.collect()
    final_plan = get_executed_plan(matrix).split("== Initial Plan ==")[0]
    scanned_tables = re.findall(r"(\w+)\.parquet\]", final_plan)
    for table in ("subscriptions", "payments", "signup_transactions", "entrances"):
        assert scanned_tables.count(table) == 1


def test_matrix_shuffles_payments_once(spark, awkward):
    plan_nodes = get_plan_nodes_above_scan(
        matrices.weekly_matrix_by_source(spark, awkward), "payments.parquet"
    )
    assert plan_nodes[: plan_nodes.index("SortMergeJoin")].count("Exchange") == 1


@pytest.mark.parametrize("job", [billing.double_charges, billing.retry_recovery])
def test_timeline_scans_payments_once_excluding_sampling(spark, awkward, job):
    result = job(spark, awkward)
    result.collect()
    final_plan = get_executed_plan(result).split("== Initial Plan ==")[0]
    assert "_carry" in final_plan and final_plan.count("payments.parquet]") == 1
