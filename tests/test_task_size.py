"""Tests that task count, not task size, grows with the input, even with few shuffle partitions."""

import re

import pytest
from pyspark.sql import functions as F

from cohortloom.jobs import JOBS
from cohortloom.operators import skew
from cohortloom.operators.attribution import Attribution
from cohortloom.operators.matrix import join_payments, partition_members_and_payments
from cohortloom.plans.inputs import load_matrix_inputs, load_members
from cohortloom.settings import AS_OF
from cohortloom.sources.tables import Tables
from tests.extracts import HOT_ID, at, generate_edge_case_rows, write_extract
from tests.support import assert_frames_equal, run_sql
from tests.test_statements import SQL_BY_JOB

JOBS_SIZED_BY_PAYMENTS = [
    "catalog_sizes_run",
    "bucketed_matrix_run",
    "daily_report_unfilled",
    "charge_success_trend",
    "weekly_matrix_by_source",
    "weekly_report_by_source",
    "milestone_payment_rates",
    "weekly_matrix_by_channel",
    "weekly_report_by_channel",
    "approx_payer_matrix",
    "collated_close_run",
    "filled_matrix",
    "weekly_close_run",
    "weekly_matrix_by_product",
    "weekly_report_export",
    "weekly_report_legacy",
    "weekly_routine_all_sinks",
    "legacy_report_differences",
    "product_matrix_stored_sizes",
    "report_append_delimited",
]

JOBS_SIZED_BY_SIGNUPS = [
    "daily_report_unfilled",
    "weekly_matrix_by_channel",
    "weekly_matrix_by_product",
    "weekly_matrix_by_source",
    "weekly_report_by_source",
    "milestone_payment_rates",
    "weekly_report_by_channel",
    "approx_payer_matrix",
    "collated_close_run",
    "weekly_close_run",
    "filled_matrix",
    "weekly_report_export",
    "weekly_report_legacy",
    "weekly_routine_all_sinks",
    "legacy_report_differences",
    "product_matrix_stored_sizes",
    "report_append_delimited",
]


@pytest.mark.parametrize("name", JOBS_SIZED_BY_PAYMENTS)
def test_task_count_scales_with_payments_without_changing_results(
    spark, awkward, in_small_tasks, name
):
    job, statement = JOBS[name], SQL_BY_JOB.get(name)
    expected = (
        run_sql(statement, awkward) if statement else job(spark, awkward).toArrow()
    )
    assert_frames_equal(in_small_tasks(job), expected)


@pytest.mark.parametrize("payers", [1, 50_000])
def test_large_payment_join_has_bounded_partition_size(
    spark, tmp_path, configure, payers
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 1)
    num_payments, start = 3_000_000, at("2015-06-01")
    data = write_extract(
        tmp_path, subscriptions=[(n, "quiz", start, 1) for n in range(payers)]
    )
    payments = spark.range(num_payments).selectExpr(
        "id",
        f"id % {payers} request_id2",
        f"TIMESTAMP_NTZ '{start}' payment_date",
        "2 status",
    )
    payments.write.parquet(f"{data}/payments.parquet", "append")
    members, successful_payments, partitioning = load_matrix_inputs(
        Tables(spark, data), Attribution.NONE, AS_OF
    )
    joined_df = join_payments(
        *partition_members_and_payments(members, successful_payments, *partitioning)
    )
    payments_per_partition = [
        total
        for _, total in joined_df.groupBy(F.spark_partition_id())
        .sum("payments")
        .collect()
    ]
    assert (
        sum(payments_per_partition) == num_payments
        and max(payments_per_partition) < 1_200_000
    )


@pytest.mark.parametrize("name", JOBS_SIZED_BY_SIGNUPS)
def test_task_count_scales_with_signups_without_changing_results(
    spark, many_signups, in_small_tasks, name
):
    job, statement = JOBS[name], SQL_BY_JOB.get(name)
    expected = (
        run_sql(statement, many_signups)
        if statement
        else job(spark, many_signups).toArrow()
    )
    assert_frames_equal(in_small_tasks(job, many_signups, "subscriptions"), expected)


@pytest.mark.parametrize("hot_rows", [0, 8_000])
@pytest.mark.parametrize("attribution", list(Attribution))
def test_member_shuffle_partition_counts_scale_with_signups(
    spark, tmp_path, configure, monkeypatch, attribution, hot_rows
):
    rows_by_table = generate_edge_case_rows()
    start = at("2015-07-01")
    rows_by_table["subscriptions"] += [(HOT_ID, "quiz", start, 1, start)] * hot_rows
    rows_by_table["signup_transactions"] += [
        (HOT_ID, n % 400, f"source {n % 50}") for n in range(hot_rows)
    ]
    tables = Tables(spark, write_extract(tmp_path, **rows_by_table))
    expected = load_members(tables, attribution).toArrow()

    monkeypatch.setattr(skew, "TASK_ROWS", 400)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 1)
    members = load_members(tables, attribution)
    plan = members._jdf.queryExecution().executedPlan().toString()
    partition_counts = [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    ]
    assert min(partition_counts) * skew.TASK_ROWS >= len(rows_by_table["subscriptions"])
    assert_frames_equal(members, expected)
