"""Late-arriving data: arrival delays and their effect on reports.

`recorded_at` is a row's arrival time. A redelivered payment is an exact duplicate, including that
timestamp, so it falls on the same side of every cutoff as the original.
"""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.measures import revenue_per_subscriber, sum_where
from cohortloom.functions.periods import (
    current_week_start,
    day_bucket,
    last_complete_week,
    start_of_day,
    week_bucket,
)
from cohortloom.operators.charges import count_payments
from cohortloom.operators.filters import drop_null_rows
from cohortloom.operators.members import COHORT_KEY
from cohortloom.plans.inputs import load_closed_successes, load_member_arrivals
from cohortloom.settings import AS_OF, PRICE
from cohortloom.sources.partitioned import PartitionedTable
from cohortloom.sources.schemas import EVENT_TIME_COLUMNS
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import resolve_output_folder

__all__ = ["report_restatements", "report_history_backfill", "late_arrival_profile"]

# Default start date of the backfill: the Monday after the first week of business.
FIRST_RUN = date(2014, 12, 8)

HISTORY_SCHEMA = (
    "run_date date, product string, cohort date, originalSubscribers bigint, paymentsRT bigint, "
    "rpsRT double"
)


def report_restatements(
    spark: SparkSession,
    data: Location,
    *,
    published_on: date = AS_OF - timedelta(weeks=1),
    price: Decimal = PRICE,
) -> DataFrame:
    """Return the cohorts whose metrics in the `published_on` report changed due to late rows."""
    tables = Tables(spark, data, needs=["recorded_at"])
    known_at_publish = F.col("recorded_at") < start_of_day(
        published_on + timedelta(days=1)
    )
    members = load_member_arrivals(tables).filter(
        F.col("cohort") <= last_complete_week(published_on)
    )
    successes = load_closed_successes(tables, published_on).withColumn(
        "known", known_at_publish
    )
    payment_counts = (
        successes.select("request_id2", "id", "known")
        .distinct()
        .groupBy("request_id2")
        .agg(F.count_if("known").alias("paid_before"), F.count("*").alias("paid_after"))
    )
    cohorts = (
        members.join(payment_counts, "request_id2", "left")
        .fillna(0, ["paid_before", "paid_after"])
        .groupBy(*COHORT_KEY)
        .agg(
            F.count_if(known_at_publish).alias("members_before"),
            F.count("*").alias("members_after"),
            sum_where(known_at_publish, "paid_before").alias("payments_before"),
            F.sum("paid_after").alias("payments_after"),
        )
    )
    restated_cohorts = cohorts.filter(
        (F.col("members_before") != F.col("members_after"))
        | (F.col("payments_before") != F.col("payments_after"))
    )
    return restated_cohorts.withColumns(
        {
            f"rps_{suffix}": revenue_per_subscriber(
                f"payments_{suffix}", f"members_{suffix}", price
            )
            for suffix in ("before", "after")
        }
    )


def report_history_backfill(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    first_run: date = FIRST_RUN,
    last_run: date = current_week_start(AS_OF),
    replace: bool = False,
    price: Decimal = PRICE,
) -> DataFrame:
    """Backfill `output` with point-in-time cohort totals for each past Monday.

    The history is partitioned by `run_date`. Only missing Mondays from `first_run` through
    `last_run` are computed, or all Mondays in that range with `replace`, in a single pass over the
    input. Other partitions are left untouched.
    """
    folder = resolve_output_folder(spark, output, "report-history")
    table = PartitionedTable(spark, folder, HISTORY_SCHEMA, "run_date")
    days = (
        first_run + timedelta(days=offset)
        for offset in range((last_run - first_run).days + 1)
    )
    mondays = {day for day in days if day == current_week_start(day)}
    run_dates = sorted(mondays if replace else mondays - table.partitions())
    if run_dates:
        history = _compute_totals_by_run(
            Tables(spark, data, needs=["recorded_at"]), run_dates, price
        )
        table.commit(
            history, {"last_run": run_dates[-1].isoformat()}, replacing=run_dates
        )
    return table.read()


def late_arrival_profile(spark: SparkSession, data: Location) -> DataFrame:
    """Return the distribution of days from event time to arrival for sign-ups and payments.

    `cumulative_share` shows the lookback a refresh needs to capture a given share of the rows.
    """
    tables = Tables(spark, data, needs=["recorded_at"])

    def compute_delays(table_name: str) -> DataFrame:
        df = drop_null_rows(
            tables.scan(table_name), EVENT_TIME_COLUMNS[table_name]
        ).distinct()
        days_late = F.datediff(
            day_bucket("recorded_at"), day_bucket(EVENT_TIME_COLUMNS[table_name])
        ).cast("long")
        return df.select(
            F.lit(table_name).alias("table_name"), days_late.alias("days_late")
        )

    delays = compute_delays("subscriptions").unionByName(compute_delays("payments"))
    counts = delays.groupBy("table_name", "days_late").agg(
        F.count("*").alias("row_count")
    )
    table_window = Window.partitionBy("table_name")
    row_count_sum = F.sum("row_count")
    running_total = row_count_sum.over(table_window.orderBy("days_late"))
    return counts.withColumn(
        "cumulative_share", running_total / row_count_sum.over(table_window)
    )


def _compute_totals_by_run(
    tables: Tables, run_dates: list[date], price: Decimal
) -> DataFrame:
    """Compute each cohort's size and payments as of each Monday in `run_dates`.

    A row visible to one run is visible to all later runs. Members and payments are therefore
    counted once, under the first Monday they are visible, and only those small aggregates are
    exploded across the later runs.
    """

    def first_visible_run_date(week_column: str) -> Column:
        return F.date_add(F.greatest(week_bucket("recorded_at"), week_column), 7)

    members = load_member_arrivals(tables).withColumn(
        "seen", first_visible_run_date("cohort")
    )
    successes = load_closed_successes(tables, run_dates[-1]).withColumn(
        "paid_seen", first_visible_run_date("payWeek")
    )
    member_payments = members.join(
        count_payments(successes, "paid_seen"), "request_id2"
    )
    increments = (
        member_payments.withColumn("seen", F.greatest("seen", "paid_seen"))
        .unionByName(members.withColumn("members", F.lit(1)), allowMissingColumns=True)
        .groupBy(*COHORT_KEY, "seen")
        .agg(F.count("members").alias("members"), F.sum("payments").alias("payments"))
        .fillna(0)
    )
    visible_run_dates = F.filter(
        F.lit(run_dates), lambda run_date: run_date >= F.col("seen")
    )
    return (
        increments.withColumn("run_date", F.explode(visible_run_dates))
        .groupBy("run_date", *COHORT_KEY)
        .agg(
            F.sum("members").alias("originalSubscribers"),
            F.sum("payments").alias("paymentsRT"),
        )
        .withColumn(
            "rpsRT", revenue_per_subscriber("paymentsRT", "originalSubscribers", price)
        )
    )
