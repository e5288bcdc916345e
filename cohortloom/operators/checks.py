"""Data quality checks that flag matrix series whose figures may be unreliable."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.measures import sum_where
from cohortloom.functions.periods import Grain, age_in_periods, add_periods
from cohortloom.operators.fill import (
    IS_LAST_COL,
    MISSING_PERIODS_COL,
    detect_gaps,
    gap_fill_note,
    last_reported_period,
    starts_series,
)
from cohortloom.operators.members import SERIES_KEY


def find_pre_cohort_payments(cells: DataFrame, grain: Grain = Grain.WEEK) -> DataFrame:
    """Find series with payments before their cohort period, which suggests a wrong start date.

    Returns the first such period, the age in that period, and the total `earlyPayments`.
    """
    pre_cohort = cells.filter(F.col("payWeek") < F.col("cohort")).groupBy(*SERIES_KEY)
    return pre_cohort.agg(
        F.min("payWeek").alias("payWeek"),
        age_in_periods("cohort", F.min("payWeek"), grain).alias("weeks"),
        F.sum("payments").alias("earlyPayments"),
    )


def find_first_period_anomalies(cells: DataFrame, horizon: date) -> DataFrame:
    """Find report rows at age 1 that are preceded by earlier rows, which inflate milestone 1.

    `filler` indicates whether the row was added by gap filling.
    """
    period, cohort = F.col("payWeek"), F.col("cohort")
    series = cells.groupBy(*SERIES_KEY).agg(
        F.min("payWeek").alias("first_period"),
        last_reported_period(horizon).alias("last_period"),
        sum_where(period == cohort, "payments").alias("payments"),
        sum_where(period <= cohort, "payments").alias("paymentsRT"),
    )
    anomalies = series.filter(
        (F.col("first_period") < cohort) & (cohort <= F.col("last_period"))
    )
    is_filler = (F.col("payments") == 0).alias("filler")
    return anomalies.select(*SERIES_KEY, "payments", is_filler, "paymentsRT")


def find_filled_gaps(
    cells: DataFrame, horizon: date, grain: Grain = Grain.WEEK
) -> DataFrame:
    """Return one row per gap (consecutive periods without payments) that the report fills."""
    gaps = detect_gaps(cells, horizon, grain).filter(F.col(MISSING_PERIODS_COL) > 0)
    return gaps.select(
        *SERIES_KEY,
        F.col("payWeek").alias("lastPaidWeek"),
        add_periods("payWeek", F.col(MISSING_PERIODS_COL), grain).alias("filledTo"),
        F.col(MISSING_PERIODS_COL).alias("missingWeeks"),
        gap_fill_note().alias("notes"),
    )


def find_series_warnings(
    cells: DataFrame, horizon: date, grain: Grain = Grain.WEEK
) -> DataFrame:
    """Return every `warning` for the series in `cells`, using a single pass over each series.

    'pre_cohort' flags a first cell before the cohort period. If that series extends to the cohort
    period, it also gets 'first_period_paid' or 'first_period_filled'. 'gap' (between cells) and
    'stalled' (after the last cell) report the `missingPeriods` after a cell, through `filledTo`.
    """
    period = F.col("payWeek")
    cohort = F.col("cohort")
    num_missing = F.col(MISSING_PERIODS_COL)
    gaps = detect_gaps(cells, horizon, grain).withColumn("is_first", starts_series())
    is_first = F.col("is_first")
    filled_to = add_periods(period, num_missing, grain)

    def build_warning(
        name: str, condition: Column, warning_period: Column, is_gap: bool = False
    ) -> Column:
        fields = {
            "warning": F.lit(name),
            "payWeek": warning_period,
            "weeks": age_in_periods(cohort, warning_period, grain),
            "filledTo": F.when(F.lit(is_gap), filled_to),
            "missingPeriods": F.when(F.lit(is_gap), num_missing),
        }
        return F.when(
            condition,
            F.struct(*(value.alias(field) for field, value in fields.items())),
        )

    warning_structs = F.array(
        build_warning("pre_cohort", is_first & (period < cohort), period),
        build_warning("first_period_paid", ~is_first & (period == cohort), cohort),
        build_warning(
            "first_period_filled", (period < cohort) & (cohort <= filled_to), cohort
        ),
        build_warning(
            "gap", (num_missing > 0) & ~F.col(IS_LAST_COL), period, is_gap=True
        ),
        build_warning(
            "stalled", (num_missing > 0) & F.col(IS_LAST_COL), period, is_gap=True
        ),
    )
    warnings_df = gaps.select(*SERIES_KEY, F.inline(F.array_compact(warning_structs)))
    return warnings_df.select(
        "warning", *SERIES_KEY, "payWeek", "weeks", "filledTo", "missingPeriods"
    )
