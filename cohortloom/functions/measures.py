"""Column expressions for revenue, rates and billing opportunities.

Amounts are multiplied as decimals before being cast to double, so three payments total 7.2 rather
than 7.199999999999999. Rates with a zero denominator are null, regardless of ANSI mode.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.functions.periods import Grain
from cohortloom.settings import BILLING_DAYS, PRICE


def exact_revenue(payments_col: str, price: Decimal = PRICE) -> Column:
    """Return revenue as a decimal, given the count of successful charges in `payments_col`."""
    return F.col(payments_col) * F.lit(Decimal(str(price)))


def revenue(payments_col: str, price: Decimal = PRICE) -> Column:
    """Return revenue as a double, given the count of successful charges in `payments_col`."""
    return exact_revenue(payments_col, price).cast("double")


def revenue_per_subscriber(
    payments_col: str, size_col: str, price: Decimal = PRICE
) -> Column:
    """Return revenue divided by cohort size, which includes non-paying subscribers."""
    return F.try_divide(revenue(payments_col, price), size_col)


def max_possible_payments(
    cohort_size: Column, age: Column, grain: Grain = Grain.WEEK
) -> Column:
    """Return a cohort's cumulative payments by `age`, assuming no churn and no failed charges.

    Billing is weekly at either grain. At daily grain, the first charge is due immediately and each
    later day accrues one seventh of the next, so the result is fractional.
    """
    if grain == Grain.WEEK:
        return cohort_size * age
    return cohort_size * (age - 1 + BILLING_DAYS) / BILLING_DAYS


def zero_unless(condition: Column, value: Column) -> Column:
    """Return `value` where `condition` is true, otherwise 0."""
    return F.when(condition, value).otherwise(0)


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum `value_col` over the rows matching `condition`; 0 if none match."""
    return F.sum(zero_unless(condition, F.col(value_col)))
