"""Diagnostics and data quality checks for report series and cells."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.measures import sum_where
from cohortloom.functions.periods import Grain, last_complete_week
from cohortloom.operators.attribution import Attribution
from cohortloom.operators.checks import (
    find_series_warnings,
    find_filled_gaps,
    find_pre_cohort_payments,
    find_first_period_anomalies,
)
from cohortloom.operators.filters import exclude_open_week, drop_null_rows
from cohortloom.operators.matrix import CELL_KEY, join_payments
from cohortloom.operators.members import SERIES_KEY, count_members
from cohortloom.operators.report import cohort_report, milestone_columns
from cohortloom.operators.running import compute_milestone_rates
from cohortloom.plans.inputs import (
    load_signup_deals,
    load_members,
    load_reported_paid_weeks,
    build_weekly_cells,
)
from cohortloom.plans.matrices import (
    payment_matrix,
    weekly_matrix_by_product,
    weekly_matrix_by_source,
)
from cohortloom.settings import AFFILIATE, AS_OF, WEBMASTER
from cohortloom.sources.files import save_table
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import materialize, resolve_output_folder

__all__ = [
    "milestone_payment_rates",
    "pre_cohort_series",
    "first_period_anomalies",
    "stalled_series",
    "report_warning_log",
    "mixed_channel_cells",
    "unreported_cohorts",
    "legacy_report_differences",
]

SIDES = ("legacy", "corrected")

# Grain and attribution of each report supported by the warning log.
REPORTS = {
    "product": (Grain.WEEK, Attribution.NONE),
    "source": (Grain.WEEK, Attribution.DECLARED),
    "channel": (Grain.WEEK, Attribution.TRACKED),
    "daily_product": (Grain.DAY, Attribution.NONE),
    "daily": (Grain.DAY, Attribution.DECLARED),
    "daily_channel": (Grain.DAY, Attribution.TRACKED),
}


def milestone_payment_rates(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute actual-to-possible payment rates after weeks 1 to 4 by declared source and cohort."""
    matrix = weekly_matrix_by_source(spark, data, as_of=as_of)
    return compute_milestone_rates(matrix, last_complete_week(as_of))


def pre_cohort_series(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Find series in the report by source that have payments before their cohort week."""
    return find_pre_cohort_payments(_build_cells_by_source(spark, data, as_of))


def first_period_anomalies(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Find first-week rows in the report by source whose milestone 1 includes earlier payments."""
    return find_first_period_anomalies(
        _build_cells_by_source(spark, data, as_of), last_complete_week(as_of)
    )


def stalled_series(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the ranges of weeks without payments that are gap-filled in the report by source."""
    return find_filled_gaps(
        _build_cells_by_source(spark, data, as_of), last_complete_week(as_of)
    )


def report_warning_log(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    reports: Sequence[str] = ("daily", "channel"),
) -> DataFrame:
    """Write all series warnings for the selected reports to one table, overwriting `output`.

    The weekly reports are product, source and channel; the daily reports are daily_product, daily
    (by declared source) and daily_channel. See `find_series_warnings` for the warning types.
    """
    if not reports or not set(reports) <= set(REPORTS):
        raise ValueError(f"Choose reports among: {', '.join(REPORTS)}")

    def find_report_warnings(report_name: str) -> DataFrame:
        grain, attribution = REPORTS[report_name]
        matrix = payment_matrix(
            spark, data, as_of=as_of, grain=grain, attribution=attribution
        )
        series_warnings = find_series_warnings(matrix, last_complete_week(as_of), grain)
        return series_warnings.select(F.lit(report_name).alias("report"), "*")

    warning_log = reduce(
        DataFrame.union, map(find_report_warnings, dict.fromkeys(reports))
    )
    return save_table(warning_log, resolve_output_folder(spark, output, "warning-log"))


def mixed_channel_cells(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Find cells in the matrix by channel that mix affiliate and webmaster traffic under one label.

    A member linked to the source through both deal types is counted in both channels.
    """
    tables = Tables(spark, data)
    deals_with_source = drop_null_rows(load_signup_deals(tables), "source")
    channel_flags = deals_with_source.groupBy("request_id2", "source").agg(
        F.bool_or(F.col("A_W") == AFFILIATE).alias("affiliate"),
        F.bool_or(F.col("A_W") == WEBMASTER).alias("webmaster"),
    )
    members = exclude_open_week(load_members(tables), "cohort", as_of).join(
        channel_flags, "request_id2"
    )
    cells = (
        join_payments(members, load_reported_paid_weeks(tables, as_of))
        .groupBy(*CELL_KEY)
        .agg(
            F.sum("payments").alias("payments"),
            sum_where(F.col("affiliate"), "payments").alias("affiliatePayments"),
            sum_where(F.col("webmaster"), "payments").alias("webmasterPayments"),
        )
    )
    return cells.filter(
        (F.col("affiliatePayments") > 0) & (F.col("webmasterPayments") > 0)
    )


def unreported_cohorts(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Find cohorts missing from the sum of the report's `subscribers` column.

    That column is populated only for the cohort week, and only if that week has a payment.
    """
    tables = Tables(spark, data)
    members = load_members(tables, Attribution.DECLARED)
    paid_series = (
        build_weekly_cells(tables, members, as_of)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("payWeek").alias("first_paid_week"),
            F.bool_or(F.col("payWeek") == F.col("cohort")).alias("reported"),
        )
    )
    cohort_sizes = count_members(
        exclude_open_week(members, "cohort", as_of), SERIES_KEY
    )
    unreported = cohort_sizes.join(paid_series, SERIES_KEY, "left").filter(
        ~F.col("reported").eqNullSafe(True)
    )
    reason = F.when(F.col("first_paid_week").isNull(), "never_paid").otherwise(
        "no_first_week"
    )
    return unreported.select(
        *SERIES_KEY, "members", reason.alias("reason"), "first_paid_week"
    )


def legacy_report_differences(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """List the metrics that differ between the legacy and corrected weekly reports.

    Returns one row per cell and milestone column that differs. A row present in only one report
    is listed with `figure` set to 'row', with 1 for that report and 0 for the other.
    """
    matrix = materialize(weekly_matrix_by_product(spark, data, as_of=as_of))

    def build_report_metrics(variant: str) -> DataFrame:
        report = cohort_report(matrix, as_of, legacy=variant == "legacy")
        metrics = F.struct(F.lit(1).cast("long").alias("row"), *milestone_columns())
        return report.select(*CELL_KEY, metrics.alias(variant))

    def build_comparison(metric: str) -> Column:
        variant_values = (
            F.coalesce(F.col(variant)[metric], F.lit(0)).alias(variant)
            for variant in SIDES
        )
        return F.struct(F.lit(metric).alias("figure"), *variant_values)

    legacy, corrected = map(build_report_metrics, SIDES)
    is_in_both = F.col("legacy").isNotNull() & F.col("corrected").isNotNull()
    milestone_comparisons = F.array(*map(build_comparison, milestone_columns()))
    comparisons = F.when(is_in_both, milestone_comparisons).otherwise(
        F.array(build_comparison("row"))
    )
    metric_pairs = legacy.join(corrected, CELL_KEY, "full").select(
        *CELL_KEY, F.inline(comparisons)
    )
    return metric_pairs.filter(F.col("legacy") != F.col("corrected")).drop("source")


def _build_cells_by_source(
    spark: SparkSession, data: Location, as_of: date
) -> DataFrame:
    tables = Tables(spark, data)
    return build_weekly_cells(tables, load_members(tables, Attribution.DECLARED), as_of)
