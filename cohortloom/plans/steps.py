"""Intermediate steps of the weekly report, for tracing a metric back to its source rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.periods import last_complete_week
from cohortloom.operators.attribution import Attribution
from cohortloom.operators.charges import get_successes_with_period
from cohortloom.operators.fill import (
    MISSING_PERIODS_COL,
    OFFSET_COL,
    detect_gaps,
    fill_gaps,
    starts_series,
)
from cohortloom.operators.filters import exclude_open_week, filter_paid_since
from cohortloom.operators.matrix import CELL_KEY, join_payments
from cohortloom.operators.members import MEMBER_KEY, get_eligible_signups
from cohortloom.plans.inputs import load_members, load_reported_paid_weeks
from cohortloom.plans.matrices import weekly_matrix_by_product
from cohortloom.plans.reports import BUNDLED_QUERY, run_query
from cohortloom.settings import AS_OF
from cohortloom.sources.tables import Location, Tables

__all__ = [
    "scan_table",
    "scan_query",
    "counted_subscriptions",
    "counted_payments",
    "weekly_members",
    "members_by_source",
    "members_by_channel",
    "member_payments",
    "series_gaps",
    "filled_matrix",
]


def scan_table(
    spark: SparkSession, data: Location, *, table: str = "subscriptions"
) -> DataFrame:
    """Read an input table as the reports do, validated against and cast to its schema."""
    return Tables(spark, data).scan(table)


def scan_query(
    spark: SparkSession,
    data: Location,
    *,
    query_file: str = BUNDLED_QUERY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return a query's raw result, to preview it before running `report_from_query`."""
    return run_query(spark, data, query_file, as_of)


def counted_subscriptions(spark: SparkSession, data: Location) -> DataFrame:
    """Return valid sign-ups that have an id and a non-placeholder product, case-normalized."""
    return get_eligible_signups(Tables(spark, data).subscriptions)


def counted_payments(
    spark: SparkSession,
    data: Location,
    *,
    as_of: date = AS_OF,
    paid_from: date | None = None,
) -> DataFrame:
    """Return deduplicated successful payments with a subscription id, excluding the open week."""
    tables = Tables(spark, data)
    successful_df = get_successes_with_period(
        filter_paid_since(tables.payments, paid_from), tables.calendar
    )
    return exclude_open_week(successful_df, "payWeek", as_of).drop("status").distinct()


def weekly_members(
    spark: SparkSession,
    data: Location,
    *,
    products: Sequence[str] | None = None,
    subscribed_from: date | None = None,
) -> DataFrame:
    """Return the members of each product's weekly cohorts."""
    return load_members(
        Tables(spark, data), products=products, subscribed_from=subscribed_from
    )


def members_by_source(
    spark: SparkSession, data: Location, *, sources: Sequence[str] | None = None
) -> DataFrame:
    """Return cohort members attributed to each of their declared sources."""
    return load_members(Tables(spark, data), Attribution.DECLARED, sources=sources)


def members_by_channel(
    spark: SparkSession, data: Location, *, sources: Sequence[str] | None = None
) -> DataFrame:
    """Return cohort members attributed to each of their tracked sources, with the channel."""
    return load_members(Tables(spark, data), Attribution.TRACKED, sources=sources)


def member_payments(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each member's payment count for each cell of the weekly matrix by product."""
    tables = Tables(spark, data)
    members_df = exclude_open_week(load_members(tables), "cohort", as_of)
    payments_df = join_payments(members_df, load_reported_paid_weeks(tables, as_of))
    return payments_df.select(*MEMBER_KEY, "payWeek", "age", "payments")


def series_gaps(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Flag series starts in the matrix by product and count the unpaid weeks after each cell."""
    matrix_df = weekly_matrix_by_product(spark, data, as_of=as_of)
    return detect_gaps(matrix_df, last_complete_week(as_of)).select(
        *CELL_KEY,
        starts_series().alias("starts_series"),
        F.col(MISSING_PERIODS_COL).alias("missing_weeks"),
    )


def filled_matrix(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF, to_horizon: bool = True
) -> DataFrame:
    """Return the gap-filled matrix by product, before any totals are added.

    If `to_horizon` is false, only the gaps between paid weeks are filled.
    """
    matrix_df = weekly_matrix_by_product(spark, data, as_of=as_of)
    horizon = last_complete_week(as_of) if to_horizon else None
    return fill_gaps(detect_gaps(matrix_df, horizon)).drop(OFFSET_COL)
