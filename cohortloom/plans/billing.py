"""Billing health metrics: double charges, retries and the daily success rate."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.labels import is_success
from cohortloom.functions.measures import revenue
from cohortloom.functions.periods import (
    Grain,
    day_bucket,
    hours_interval,
    seconds_between,
)
from cohortloom.operators.charges import (
    get_attempt_outcomes,
    build_charge_timeline,
    get_successful_attempts,
    get_attempts_with_period,
)
from cohortloom.operators.filters import paid_before
from cohortloom.operators.members import get_product_subscribers
from cohortloom.operators.skew import partition_for_join, estimate_partition_count
from cohortloom.operators.spine import fill_missing_periods
from cohortloom.plans.inputs import find_hot_subscription_ids
from cohortloom.settings import AS_OF, PRICE
from cohortloom.sources.tables import Location, Tables

__all__ = ["double_charges", "retry_recovery", "charge_success_trend"]

TRAILING_DAYS = 7


def double_charges(
    spark: SparkSession, data: Location, *, within_hours: int = 24
) -> DataFrame:
    """Find successful charges less than `within_hours` after the subscription's previous success.

    They inflate the report's payer count and may need refunds. Redelivered rows are deduplicated
    first, so they do not count as double charges.
    """
    successes = get_successful_attempts(Tables(spark, data).payments)
    with_previous = build_charge_timeline(successes).look_back(
        successes.distinct(),
        nearest={"previous_id": F.col("id"), "previous_at": F.col("payment_date")},
    )
    previous_at = F.col("previous_at")
    paid_at = F.col("payment_date")
    return with_previous.filter(
        paid_at - previous_at < hours_interval(within_hours)
    ).select(
        "id",
        "request_id2",
        "payment_date",
        "previous_id",
        seconds_between(previous_at, paid_at).alias("gap_seconds"),
    )


def retry_recovery(
    spark: SparkSession,
    data: Location,
    *,
    within_hours: int = 48,
    price: Decimal = PRICE
) -> DataFrame:
    """Compute the charge success rate and recovered revenue for each attempt number.

    An attempt is a retry if the previous attempt failed at most `within_hours` earlier.
    """
    attempts = get_attempt_outcomes(Tables(spark, data).payments)
    timeline = build_charge_timeline(attempts)
    indexed = timeline.look_back(
        attempts.distinct(),
        nearest={
            "previous_at": F.col("payment_date"),
            "previous_succeeded": F.col("succeeded"),
        },
        totals={"place": F.lit(1)},
    )
    in_retry_window = F.col("payment_date") - F.col("previous_at") <= hours_interval(
        within_hours
    )
    first_try_index = F.when(
        in_retry_window & ~F.col("previous_succeeded"), None
    ).otherwise(F.col("place"))
    with_last_start = timeline.look_back(
        indexed, nearest={"last_start": first_try_index}
    )
    try_number = F.col("place") - F.coalesce(first_try_index, "last_start") + 1
    counts_by_try = with_last_start.groupBy(try_number.alias("try_number")).agg(
        F.count("*").alias("attempts"), F.count_if("succeeded").alias("successes")
    )
    return counts_by_try.withColumns(
        {
            "success_rate": F.col("successes") / F.col("attempts"),
            "revenue": revenue("successes", price),
        }
    )


def charge_success_trend(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each product's daily and trailing seven-day charge success rates.

    A drop across all products indicates a billing problem; a drop in one points to its traffic.
    """
    tables = Tables(spark, data)
    payments_to_date = paid_before(tables.payments, as_of + timedelta(days=1))
    attempts = get_attempts_with_period(payments_to_date, tables.calendar).select(
        "request_id2",
        "id",
        day_bucket("payment_date").alias("pay_day"),
        is_success().alias("paid"),
    )
    subscribers, (hot_keys,) = get_product_subscribers(
        tables.subscriptions
    ), find_hot_subscription_ids(tables.payments)
    subscribers, attempts, join_key = partition_for_join(
        subscribers,
        attempts,
        "request_id2",
        {},
        hot_keys,
        estimate_partition_count(tables.payments),
    )
    by_subscription = (
        attempts.distinct()
        .groupBy(*join_key, "pay_day")
        .agg(F.count("*").alias("attempts"), F.count_if("paid").alias("successes"))
    )
    by_product = (
        subscribers.join(by_subscription, join_key)
        .groupBy("product", "pay_day")
        .agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"))
    )
    daily_counts = fill_missing_periods(
        by_product, ["product"], "pay_day", as_of, Grain.DAY
    )
    window = (
        Window.partitionBy("product")
        .orderBy("pay_day")
        .rowsBetween(1 - TRAILING_DAYS, 0)
    )
    trailing_rate = F.try_divide(
        F.sum("successes").over(window), F.sum("attempts").over(window)
    )
    return daily_counts.withColumns(
        {
            "success_rate": F.try_divide("successes", "attempts"),
            "trailing_rate": trailing_rate,
        }
    )
