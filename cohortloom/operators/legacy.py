"""Legacy behavior for reproducing the figures in previously published reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.fill import (
    IS_LAST_COL,
    MISSING_PERIODS_COL,
    OFFSET_COL,
    starts_series,
)
from cohortloom.operators.members import SERIES_KEY
from cohortloom.operators.running import cumulative_series_window
from cohortloom.settings import MILESTONE_AGES


def apply_legacy_trailing_gaps(
    gaps_df: DataFrame, matrix: DataFrame, horizon: date
) -> DataFrame:
    """Override the trailing gap lengths from `detect_gaps` to match legacy reports.

    The series that sorts last in `matrix` gets no trailing rows. Any other series that extends past
    `horizon` gets one.
    """
    series_key = F.struct(*SERIES_KEY)
    is_last_series = (
        series_key
        == matrix.orderBy(series_key.desc()).limit(1).select(series_key).scalar()
    )
    missing_periods = (
        F.when(F.col(IS_LAST_COL) & is_last_series, 0)
        .when(F.col(IS_LAST_COL) & (F.col("payWeek") > horizon), 1)
        .otherwise(F.col(MISSING_PERIODS_COL))
    )
    return gaps_df.withColumn(MISSING_PERIODS_COL, missing_periods)


def add_legacy_milestones(
    df: DataFrame, ages: Sequence[int] = MILESTONE_AGES
) -> DataFrame:
    """Add milestone columns to gap-filled data using the legacy rules.

    Each milestone is forward-filled from the latest row that set it. The first row of a series sets
    only milestone 1, regardless of its age. Later rows set the milestone for their age, and a paid
    row at age 1 also sets milestone 2. Gap-filled rows count one possible payment per period, even
    at daily grain. When such a row sets the possible payments for milestone 1, that value applies
    only until the next paid row.
    """
    age = F.col("weeks")
    cohort_size = F.col("originalSubscribers")
    is_original = F.col(OFFSET_COL) == 0
    unprorated_possible = F.when(is_original, F.col("possiblePayments")).otherwise(
        cohort_size * age
    )
    df = df.withColumns(
        {"possiblePayments": unprorated_possible, "_is_first": starts_series(df)}
    )
    is_first = F.col("_is_first")
    paid_at_age_one = is_original & (age == 1)

    def forward_fill(total_col: str, condition: Column) -> Column:
        latest = F.last(F.when(condition, F.col(total_col)), ignorenulls=True).over(
            cumulative_series_window(df)
        )
        return F.coalesce(latest, F.lit(0))

    update_conditions = {k: ~is_first & (age == k) for k in ages}
    update_conditions[1] = is_first | (age == 1)
    update_conditions[2] = ~is_first & ((age == 2) | paid_at_age_one)
    columns = {}
    for k in ages:
        columns[f"paymentsRT{k}"] = forward_fill("paymentsRT", update_conditions[k])
        columns[f"possiblePaymentsRT{k}"] = forward_fill(
            "possiblePayments", update_conditions[k]
        )
    if 1 in ages:
        filled_since_age_one = (age >= 1) & (age - F.col(OFFSET_COL) < 1)
        original_possible = forward_fill("possiblePayments", is_first | paid_at_age_one)
        columns["possiblePaymentsRT1"] = F.when(
            filled_since_age_one, cohort_size
        ).otherwise(original_possible)
    return df.withColumns(columns).drop("_is_first")
