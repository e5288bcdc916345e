"""Payer retention, churn and survival analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.periods import (
    age_in_periods,
    last_complete_week,
    periods_between,
    seconds_between,
    latest_mature_cohort,
)
from cohortloom.operators.charges import (
    get_successful_attempts,
    add_subsequent_successes,
)
from cohortloom.operators.matrix import join_payments, count_payers_by_age
from cohortloom.operators.members import (
    COHORT_KEY,
    MEMBER_KEY,
    get_cohort_signups,
    get_product_subscribers,
)
from cohortloom.operators.quantiles import exact_percentiles
from cohortloom.operators.spine import fill_missing_periods
from cohortloom.plans.inputs import (
    load_closed_paid_weeks,
    load_closed_successes,
    load_members,
)
from cohortloom.settings import AS_OF
from cohortloom.sources.tables import Location, Tables

__all__ = [
    "retention_triangle",
    "weekly_payer_movements",
    "payer_survival_curve",
    "time_to_first_payment",
    "payment_streaks",
]

# A payer counts as churned after this many complete weeks without a successful payment.
CHURN_WEEKS = 4


def retention_triangle(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF, weeks: int = 12
) -> DataFrame:
    """Compute the share of each cohort paying in weeks 1 to `weeks`; future weeks are null."""
    tables = Tables(spark, data)
    horizon = last_complete_week(as_of)
    members = load_members(tables, through=horizon)
    payer_counts = count_payers_by_age(
        members, load_closed_paid_weeks(tables, as_of), COHORT_KEY, weeks
    )
    current_age = age_in_periods("cohort", F.lit(horizon))
    retention_rates = (
        F.when(current_age >= age, F.col(f"payers_{age}") / F.col("members")).alias(
            f"week_{age}"
        )
        for age in range(1, weeks + 1)
    )
    return payer_counts.select(*COHORT_KEY, "members", *retention_rates)


def weekly_payer_movements(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Count each product's weekly payers, split into first-time, retained and returned.

    `lapsed` counts subscribers who paid in the previous week but not in the current one.
    """
    tables = Tables(spark, data)
    previous_paid_week = F.lag("payWeek").over(
        Window.partitionBy("request_id2").orderBy("payWeek")
    )
    paid_weeks = load_closed_paid_weeks(tables, as_of).withColumn(
        "previous", previous_paid_week
    )
    weeks_since_previous = periods_between("previous", "payWeek")
    weekly_counts = (
        get_product_subscribers(tables.subscriptions)
        .join(paid_weeks, "request_id2")
        .groupBy("product", "payWeek")
        .agg(
            F.count("*").alias("active"),
            F.count_if(weeks_since_previous.isNull()).alias("first_time"),
            F.count_if(weeks_since_previous == 1).alias("retained"),
            F.count_if(weeks_since_previous > 1).alias("returned"),
        )
    )
    filled_counts = fill_missing_periods(
        weekly_counts, ["product"], "payWeek", last_complete_week(as_of)
    )
    previous_active = F.lag("active", default=0).over(
        Window.partitionBy("product").orderBy("payWeek")
    )
    return filled_counts.withColumn("lapsed", previous_active - F.col("retained"))


def payer_survival_curve(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of payer lifetime in weeks for each product.

    Members who paid recently may pay again, so they are right-censored: at risk but not churned.
    """
    lifetimes = compute_payer_lifetimes(Tables(spark, data), as_of)
    product_window = Window.partitionBy("product")
    at_risk = F.sum(F.col("churned") + F.col("censored")).over(
        product_window.orderBy(F.desc("lifetime"))
    )
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(
        product_window.orderBy("lifetime")
    )
    risk_table = lifetimes.select(
        "product", "lifetime", at_risk.alias("at_risk"), "churned", "censored"
    )
    return risk_table.withColumn("survival", survival)


def time_to_first_payment(spark: SparkSession, data: Location) -> DataFrame:
    """Compute each cohort's exact p50 and p90 time from sign-up to first successful payment."""
    tables = Tables(spark, data)
    signups = get_cohort_signups(tables.subscriptions, tables.calendar)
    signup_times = signups.select(*MEMBER_KEY, F.col("substartdate").alias("at"))
    with_next_payment = add_subsequent_successes(
        signup_times, get_successful_attempts(tables.payments)
    )
    # Measure from the member's earliest sign-up. The two minimums can be taken independently
    # because a later sign-up never has an earlier next payment.
    wait_seconds = seconds_between(F.min("at"), F.min("next_paid_at"))
    wait_times = with_next_payment.groupBy(*MEMBER_KEY).agg(wait_seconds.alias("wait"))
    percentiles = exact_percentiles(
        wait_times, COHORT_KEY, "wait", {"p50_seconds": 50, "p90_seconds": 90}
    )
    return percentiles.withColumnsRenamed({"rows": "members", "values": "converted"})


def payment_streaks(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Find each subscription's streaks of consecutive paid weeks and the gap before each streak."""
    paid_weeks = load_closed_paid_weeks(Tables(spark, data), as_of)
    subscription_window = Window.partitionBy("request_id2").orderBy("payWeek")
    gap_weeks = (
        periods_between(F.lag("payWeek").over(subscription_window), "payWeek") - 1
    )
    # Gaps and islands: week minus row number is constant within a streak, so it identifies it.
    streak_id = F.date_sub("payWeek", F.row_number().over(subscription_window) * 7)
    with_streak_ids = paid_weeks.withColumns({"pause": gap_weeks, "streak": streak_id})
    streaks = with_streak_ids.groupBy("request_id2", "streak").agg(
        F.min("payWeek").alias("first_week"),
        F.max("payWeek").alias("last_week"),
        F.count("*").alias("weeks"),
        F.sum("payments").alias("payments"),
        F.min_by("pause", "payWeek").alias("pause_before"),
    )
    return streaks.drop("streak")


def compute_payer_lifetimes(tables: Tables, as_of: date) -> DataFrame:
    """Count `churned` and `censored` payers by product and `lifetime` (age at last payment)."""
    successful_payments = load_closed_successes(tables, as_of)
    last_paid_weeks = successful_payments.groupBy("request_id2").agg(
        F.max("payWeek").alias("payWeek")
    )
    payers = join_payments(load_members(tables), last_paid_weeks).filter(
        F.col("age") >= 1
    )
    has_churned = F.col("payWeek") < latest_mature_cohort(CHURN_WEEKS, as_of)
    return payers.groupBy("product", F.col("age").alias("lifetime")).agg(
        F.count_if(has_churned).alias("churned"),
        F.count_if(~has_churned).alias("censored"),
    )
