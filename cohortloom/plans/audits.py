"""Data quality audits: which input rows the reports exclude, and why."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.labels import normalize_key, is_success
from cohortloom.functions.measures import revenue, sum_where
from cohortloom.functions.periods import current_week_start, day_bucket
from cohortloom.operators.attribution import get_deals, join_deals, join_visits
from cohortloom.operators.calendar import join_calendar
from cohortloom.operators.charges import count_payments, get_successes_with_period
from cohortloom.operators.filters import exclude_open_week, is_listed, drop_null_rows
from cohortloom.operators.members import COHORT_KEY, count_members
from cohortloom.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    semi_join,
    salted_join,
)
from cohortloom.plans.inputs import load_members
from cohortloom.settings import AS_OF, INVALID_STATUS, PLACEHOLDER_PRODUCTS, PRICE
from cohortloom.sources.files import save_table
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import materialize, resolve_output_folder

__all__ = [
    "validate_subscriptions",
    "payment_reconciliation",
    "attribution_coverage",
    "source_mismatch",
    "multiply_counted_subscriptions",
]


def validate_subscriptions(
    spark: SparkSession, data: Location, *, output: str | None = None
) -> DataFrame:
    """Split sign-ups into `clean` and `quarantine` tables under `output` and return the latter.

    Every input row is written unchanged to exactly one table. Quarantined rows include a `reason`.
    """
    tables = Tables(spark, data, needs=["recorded_at"])
    signups = _add_exclusion_reasons(tables).drop("cohort")
    is_clean = F.col("reason").isNull()
    folder = resolve_output_folder(spark, output, "subscriptions")
    save_table(signups.filter(is_clean).drop("reason"), f"{folder}/clean")
    return save_table(signups.filter(~is_clean), f"{folder}/quarantine")


def payment_reconciliation(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Reconcile charge attempts by arrival day and outcome (counted, or the reason for exclusion).

    `delivered_rows` sums to the payments table's row count, and `report_payments` to the weekly
    report's total. Successful payments that the report drops are written to `output` with their
    outcome.
    """
    tables = Tables(spark, data, needs=["recorded_at"])
    payments = tables.payments
    deduplicated = payments.groupBy(*payments.columns).agg(
        F.count("*").alias("delivered_rows")
    )
    failures = deduplicated.filter(~is_success()).withColumn(
        "outcome", F.lit("not_successful")
    )
    successes = _add_success_outcomes(
        tables, deduplicated.filter(is_success()), current_week_start(as_of)
    )

    # Compute both outputs in one pass: keep dropped successes at row level and aggregate the rest.
    is_counted = F.col("outcome") == "counted"
    dropped_payment = F.when(is_success() & ~is_counted, F.struct(*payments.columns))
    reconciliation = materialize(
        failures.unionByName(successes, allowMissingColumns=True)
        .withColumn("arrival_day", day_bucket("recorded_at"))
        .groupBy("arrival_day", "outcome", dropped_payment.alias("dropped"))
        .agg(
            F.count("*").alias("payments"),
            F.sum("delivered_rows").alias("delivered_rows"),
            sum_where(is_counted, "cohorts").alias("report_payments"),
        )
    )
    folder = resolve_output_folder(spark, output, "dropped-payments")
    save_table(
        reconciliation.filter(F.col("dropped").isNotNull()).select(
            "dropped.*", "outcome"
        ),
        folder,
    )
    count_cols = ("payments", "delivered_rows", "report_payments")
    totals = (F.sum(name).alias(name) for name in count_cols)
    return reconciliation.groupBy("arrival_day", "outcome").agg(*totals)


def attribution_coverage(spark: SparkSession, data: Location) -> DataFrame:
    """Count the members of each cohort that match at each stage of the attribution joins.

    The reports by source and by channel silently exclude members that are not fully attributed.
    """
    tables = Tables(spark, data)
    has_source = F.col("source").isNotNull()
    transactions = drop_null_rows(tables.transactions, "request_id2").select(
        "request_id2", "vid", has_source.alias("declared")
    )
    known_deals = get_deals(tables.rates).select("deal_id", has_source.alias("tracked"))
    joined = join_visits(transactions, tables.entrances, "left").join(
        broadcast_if_small(known_deals), "deal_id", "left"
    )
    stages = {
        "with_transaction": F.lit(True),
        "with_declared_source": F.col("declared"),
        "with_visit": F.col("visited"),
        "with_deal": F.col("tracked").isNotNull(),
        "with_tracked_source": F.col("tracked"),
    }
    coverage = joined.groupBy("request_id2").agg(
        *(F.bool_or(condition).alias(stage) for stage, condition in stages.items())
    )
    by_cohort = (
        load_members(tables).join(coverage, "request_id2", "left").groupBy(*COHORT_KEY)
    )
    return by_cohort.agg(
        F.count("*").alias("members"),
        *(F.count_if(stage).alias(stage) for stage in stages),
    )


def source_mismatch(spark: SparkSession, data: Location) -> DataFrame:
    """Count sign-ups by declared and tracked source, to explain why the two source reports differ.

    `share` is the pair's fraction of all sign-ups listed under its tracked source.
    """
    tables = Tables(spark, data)
    transactions = drop_null_rows(tables.transactions, "request_id2", "source").select(
        "request_id2", "vid", normalize_key("source").alias("declared_source")
    )
    tracked = drop_null_rows(
        join_deals(transactions, tables.entrances, tables.rates), "source"
    )
    by_pair = tracked.groupBy(
        "declared_source", F.col("source").alias("tracked_source")
    )
    pair_counts = materialize(
        by_pair.agg(F.count_distinct("request_id2").alias("signups"))
    )
    # Declared sources are free text, so one tracked source can have any number of pairs.
    totals = pair_counts.groupBy("tracked_source").agg(F.sum("signups").alias("total"))
    return salted_join(pair_counts, totals, "tracked_source").select(
        "declared_source",
        "tracked_source",
        "signups",
        (F.col("declared_source") == F.col("tracked_source")).alias("agrees"),
        (F.col("signups") / F.col("total")).alias("share"),
    )


def multiply_counted_subscriptions(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF, price: Decimal = PRICE
) -> DataFrame:
    """Find paying subscription ids that belong to multiple cohorts, and their overcounted revenue.

    Payments have no product or start date, so the weekly report counts them in full for every
    cohort of their id. Reported revenue exceeds actual revenue by the sum of `excess_revenue`.
    """
    tables = Tables(spark, data)
    members = exclude_open_week(load_members(tables), "cohort", as_of)
    multi_cohort_ids = materialize(
        count_members(members, ["request_id2"], "cohorts").filter("cohorts > 1")
    )
    successes = get_successes_with_period(tables.payments, tables.calendar)
    reported = exclude_open_week(successes, "payWeek", as_of).select(
        "request_id2", "id"
    )
    payment_counts = count_payments(
        semi_join(reported, multi_cohort_ids, "request_id2")
    )
    return (
        multi_cohort_ids.join(payment_counts, "request_id2")
        .withColumn("excess_payments", (F.col("cohorts") - 1) * F.col("payments"))
        .withColumn("excess_revenue", revenue("excess_payments", price))
    )


def _add_exclusion_reasons(tables: Tables) -> DataFrame:
    """Return every sign-up with its `cohort` and first exclusion `reason` (null for members)."""
    reason = (
        F.when(F.col("request_id2").isNull(), "no_id")
        .when(F.col("status").isNull(), "no_status")
        .when(F.col("status") == INVALID_STATUS, "invalid_status")
        .when(F.col("product").isNull(), "no_product")
        .when(is_listed("product", PLACEHOLDER_PRODUCTS), "placeholder")
        .when(F.col("substartdate").isNull(), "no_start")
        .when(F.col("cohort").isNull(), "outside_calendar")
    )
    with_cohort = join_calendar(
        tables.subscriptions, "substartdate", "cohort", tables.calendar, "left"
    )
    return with_cohort.withColumn("reason", reason)


def _add_success_outcomes(
    tables: Tables, successes: DataFrame, open_week: date
) -> DataFrame:
    """Add each successful payment's `outcome` and the number of reported `cohorts` for its id."""
    is_member = F.col("reason").isNull()
    is_reported = is_member & (F.col("cohort") != open_week)
    cohort_count = F.count_distinct(
        F.when(is_reported, normalize_key("product")), "cohort"
    )
    by_id = _add_exclusion_reasons(tables).groupBy("request_id2")
    membership = by_id.agg(
        F.bool_or(is_member).alias("is_member"), cohort_count.alias("cohorts")
    )

    with_pay_week = join_calendar(
        successes, "payment_date", "payWeek", tables.calendar, "left"
    )
    hot_keys = find_hot_keys(tables.payments, "request_id2")
    outcome = (
        F.when(F.col("payWeek").isNull(), "no_week")
        .when(F.col("payWeek") == open_week, "open_week")
        .when(F.col("is_member").isNull(), "no_subscription")
        .when(~F.col("is_member"), "no_member")
        .when(F.col("cohorts") == 0, "open_cohort")
        .otherwise("counted")
    )
    return salted_join(
        with_pay_week, membership, "request_id2", "left", hot_keys
    ).withColumn("outcome", outcome)
