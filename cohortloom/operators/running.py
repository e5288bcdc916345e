"""Running totals per series, and milestones that snapshot them at early cohort ages."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortloom.functions.measures import (
    max_possible_payments,
    revenue,
    revenue_per_subscriber,
    sum_where,
    zero_unless,
)
from cohortloom.functions.periods import Grain, age_in_periods
from cohortloom.operators.fill import last_reported_period, series_window
from cohortloom.operators.members import SERIES_KEY
from cohortloom.settings import MILESTONE_AGES, PRICE


def cumulative_series_window(df: DataFrame | None = None) -> WindowSpec:
    """Return a window from the start of a series through the current row."""
    return series_window(df).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def add_running_payments(
    matrix: DataFrame, ages: Sequence[int] = MILESTONE_AGES
) -> DataFrame:
    """Add the running total `paymentsRT` and, as `paymentsRTk`, the portion paid through age k.

    Both include payments dated before the cohort. Periods without payments affect neither, so the
    totals are computed before gap filling and then forward-filled into the added rows.
    """
    totals = {
        "paymentsRT": F.sum("payments"),
        **{
            f"paymentsRT{age}": sum_where(F.col("weeks") <= age, "payments")
            for age in ages
        },
    }
    cumulative_window = cumulative_series_window(matrix)
    return matrix.withColumns(
        {name: total.over(cumulative_window) for name, total in totals.items()}
    )


def add_milestones(
    df: DataFrame, grain: Grain = Grain.WEEK, ages: Sequence[int] = MILESTONE_AGES
) -> DataFrame:
    """Add actual and possible payments at each milestone age k, populated from that age onward.

    Requires the output of `add_running_payments`. Earlier rows are 0, so that cohorts of different
    ages are only compared at milestones they have reached.
    """
    columns = {}
    for age in ages:
        has_reached_age = F.col("weeks") >= age
        possible_payments = max_possible_payments(
            F.col("originalSubscribers"), F.lit(age), grain
        )
        columns[f"paymentsRT{age}"] = zero_unless(
            has_reached_age, F.col(f"paymentsRT{age}")
        )
        columns[f"possiblePaymentsRT{age}"] = zero_unless(
            has_reached_age, possible_payments
        )
    return df.withColumns(columns)


def compute_milestone_rates(
    matrix: DataFrame,
    horizon: date,
    grain: Grain = Grain.WEEK,
    ages: Sequence[int] = MILESTONE_AGES,
) -> DataFrame:
    """Compute `paymentPercentk` per series: the fraction of possible payments made by age k.

    A rate is 0 if the series does not reach that age in the report gap-filled through `horizon`.
    """
    final_age = age_in_periods("cohort", last_reported_period(horizon), grain)
    rates = []
    for age in ages:
        actual_payments = sum_where(F.col("weeks") <= age, "payments")
        possible_payments = max_possible_payments(
            F.col("originalSubscribers"), F.lit(age), grain
        )
        rate = zero_unless(
            final_age >= age, F.try_divide(actual_payments, possible_payments)
        )
        rates.append(rate.alias(f"paymentPercent{age}"))
    return matrix.groupBy(*SERIES_KEY, "originalSubscribers").agg(*rates)


def add_running_revenue(df: DataFrame, price: Decimal = PRICE) -> DataFrame:
    """Add per-period and cumulative revenue and revenue per subscriber.

    Requires the output of `add_running_payments`.
    """
    return df.withColumns(
        {
            "revenue": revenue("payments", price),
            "rps": revenue_per_subscriber("payments", "originalSubscribers", price),
            "revenueRT": revenue("paymentsRT", price),
            "rpsRT": revenue_per_subscriber("paymentsRT", "originalSubscribers", price),
        }
    )
