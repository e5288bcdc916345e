"""Revenue analyses: rollups, source attribution, concentration and cohort projections."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.labels import is_success
from cohortloom.functions.measures import revenue, sum_where
from cohortloom.functions.periods import age_in_periods, last_complete_week
from cohortloom.operators.attribution import declared_sources
from cohortloom.operators.charges import count_payments
from cohortloom.operators.matrix import aggregate_cell_payments
from cohortloom.operators.members import (
    COHORT_KEY,
    MEMBER_KEY,
    SERIES_KEY,
    SUBSCRIBER_KEY,
    get_cohort_signups,
    count_members,
    get_product_subscribers,
)
from cohortloom.operators.skew import salted_join
from cohortloom.plans.inputs import (
    load_closed_attempts,
    load_closed_paid_weeks,
    load_closed_successes,
    find_hot_subscription_ids,
    load_members,
)
from cohortloom.settings import AS_OF, PRICE
from cohortloom.sources.files import save_table
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import resolve_output_folder

__all__ = [
    "revenue_rollup",
    "split_source_revenue",
    "cohort_revenue_projection",
    "subscription_value_table",
    "revenue_concentration",
]


def revenue_rollup(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    price: Decimal = PRICE,
) -> DataFrame:
    """Write revenue and payer counts by product, declared source and week, with all subtotals.

    Rolled-up dimensions are null in subtotal rows. A payment attributed to two products or sources
    counts once in their subtotal. To avoid distinct counts per group, subtotal rows are added per
    subscription to each join input, so a subscription appears at most once in each group.
    """
    tables = Tables(spark, data)
    products = get_cohort_signups(tables.subscriptions, tables.calendar).select(
        *SUBSCRIBER_KEY
    )
    sources = declared_sources(tables.transactions)
    weekly_payments = (
        _add_subtotal_rows(load_closed_paid_weeks(tables, as_of), "payWeek")
        .groupBy("request_id2", "payWeek")
        .agg(F.sum("payments").alias("payments"))
    )
    (hot_keys,) = find_hot_subscription_ids(tables.transactions)
    joined = _add_subtotal_rows(sources, "source").distinct()
    for right_df in (
        _add_subtotal_rows(products, "product").distinct(),
        weekly_payments,
    ):
        joined = salted_join(joined, right_df, "request_id2", hot=hot_keys)
    totals = joined.groupBy("product", "source", "payWeek").agg(
        F.sum("payments").alias("payments"), F.count("*").alias("paying_ids")
    )
    rollup = totals.withColumn("revenue", revenue("payments", price))
    return save_table(rollup, resolve_output_folder(spark, output, "revenue-rollup"))


def split_source_revenue(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF, price: Decimal = PRICE
) -> DataFrame:
    """Attribute members and revenue to declared sources, weighting a member's sources equally.

    Unlike the report by source, the results sum to the cohort's actual totals. Members without a
    source are grouped under a null source.
    """
    tables = Tables(spark, data)
    sources = declared_sources(tables.transactions)
    members = (
        load_members(tables, through=last_complete_week(as_of))
        .join(
            count_payments(load_closed_successes(tables, as_of)), "request_id2", "left"
        )
        .join(count_members(sources, ["request_id2"], "shares"), "request_id2", "left")
        .fillna({"payments": 0, "shares": 1})
    )
    weighted_totals = (
        members.join(sources, "request_id2", "left")
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(1 / F.col("shares")).alias("members"),
            (F.sum(F.col("payments") / F.col("shares")) * float(price)).alias(
                "revenue"
            ),
        )
    )
    return weighted_totals.withColumn("rps", F.col("revenue") / F.col("members"))


def cohort_revenue_projection(
    spark: SparkSession,
    data: Location,
    *,
    as_of: date = AS_OF,
    weeks: int = 26,
    price: Decimal = PRICE,
) -> DataFrame:
    """Project each cohort's payments and revenue per subscriber to age `weeks`.

    Uses the chain-ladder method: cumulative payments grow from one age to the next by a development
    factor estimated from the product's cohorts that have reached both ages.
    """
    tables = Tables(spark, data)
    horizon = last_complete_week(as_of)
    members = load_members(tables, through=horizon)
    cohort_age = F.least(age_in_periods("cohort", F.lit(horizon)), F.lit(weeks))
    payment_age = F.col("paid_at")
    development_age = F.col("step")
    cells = (
        aggregate_cell_payments(members, load_closed_paid_weeks(tables, as_of))
        .withColumn(
            "paid_at", F.greatest(age_in_periods("cohort", "payWeek"), F.lit(1))
        )
        .filter(payment_age <= weeks)
    )

    # A cell contributes to the cumulative total at every age from its own to the cohort's current age.
    grouped_by_age = cells.withColumn(
        "step", F.explode(F.sequence(payment_age, cohort_age))
    ).groupBy("product", "step")
    development_factor = F.try_divide(
        F.sum("payments"), sum_where(payment_age < development_age, "payments")
    )
    factors = grouped_by_age.agg(
        F.coalesce(development_factor, F.lit(1.0)).alias("factor")
    )
    # The collected array is bounded: at most `weeks` factors per product.
    factors_by_product = factors.groupBy("product").agg(
        F.sort_array(F.collect_list(F.struct("step", "factor"))).alias("ladder")
    )

    totals = cells.groupBy(*COHORT_KEY).agg(F.sum("payments").alias("payments"))
    cohorts = (
        count_members(members, COHORT_KEY)
        .withColumn("age", cohort_age)
        .join(totals.join(factors_by_product, "product"), COHORT_KEY, "left")
        .fillna(0, ["payments"])
    )
    remaining_factors = F.filter("ladder", lambda x: x.step > F.col("age"))
    payments_to_date = F.col("payments").cast("double")
    projected_payments = F.aggregate(
        remaining_factors, payments_to_date, lambda acc, x: acc * x.factor
    )
    return (
        cohorts.withColumn(
            "projected_payments", F.coalesce(projected_payments, payments_to_date)
        )
        .withColumn(
            "projected_rps",
            float(price) * F.col("projected_payments") / F.col("members"),
        )
        .drop("ladder")
    )


def subscription_value_table(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    price: Decimal = PRICE,
) -> DataFrame:
    """Write the report's drill-down table: charge attempts, paid weeks and revenue per member."""
    tables = Tables(spark, data)
    paid_at = F.when(is_success(), F.col("payment_date")).alias("paid_at")
    attempts = load_closed_attempts(tables, as_of).select(
        "request_id2", "payWeek", "id", paid_at
    )
    weekly_totals = (
        attempts.distinct()
        .groupBy("request_id2", "payWeek")
        .agg(
            F.count("*").alias("attempts"),
            F.count("paid_at").alias("payments"),
            F.min("paid_at").alias("first_paid_at"),
            F.max("paid_at").alias("last_paid_at"),
        )
    )
    subscription_totals = weekly_totals.groupBy("request_id2").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("payments").alias("payments"),
        F.count("first_paid_at").alias("paid_weeks"),
        F.min("first_paid_at").alias("first_paid_at"),
        F.max("last_paid_at").alias("last_paid_at"),
    )
    count_columns = ["attempts", "payments", "paid_weeks"]
    members = (
        load_members(tables)
        .join(subscription_totals, "request_id2", "left")
        .fillna(0, count_columns)
    )
    member_revenue = revenue("payments", price).alias("revenue")
    member_values = members.select(
        *MEMBER_KEY, *count_columns, member_revenue, "first_paid_at", "last_paid_at"
    )
    return save_table(
        member_values, resolve_output_folder(spark, output, "subscription-values")
    )


def revenue_concentration(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each product's Gini index and the payment share of its top 1% and 10% of subscribers.

    Revenue per subscriber is misleading when a few subscribers make most of the payments. To avoid
    ranking individual subscribers, they are grouped by payment count into a small number of tiers.
    """
    tables = Tables(spark, data)
    payment_counts = count_payments(load_closed_successes(tables, as_of))
    subscribers = get_product_subscribers(tables.subscriptions).join(
        payment_counts, "request_id2", "left"
    )
    subscriber_values = subscribers.select(
        "product", F.coalesce("payments", F.lit(0)).alias("value")
    )
    product_window = Window.partitionBy("product")
    tier_size = F.col("size")
    tier_value = F.col("value")
    tiers = count_members(subscriber_values, ["product", "value"], "size").withColumns(
        {
            "subscribers": F.sum(tier_size).over(product_window),
            "above": F.sum(tier_size).over(product_window.orderBy(F.desc("value")))
            - tier_size,
        }
    )
    total_subscribers = F.col("subscribers")
    count_above = F.col("above")
    total_payments = F.sum(tier_size * tier_value)

    def compute_top_share(num_quantiles: int) -> Column:
        remaining_slots = F.greatest(
            F.ceil(total_subscribers / num_quantiles) - count_above, F.lit(0)
        )
        return F.try_divide(
            F.sum(F.least(tier_size, remaining_slots) * tier_value), total_payments
        )

    # In the sum of pairwise differences, a value is added once per subscriber in a lower tier and
    # subtracted once per subscriber in a higher tier.
    count_below = total_subscribers - count_above - tier_size
    pairwise_diff_sum = F.sum(
        (tier_size * tier_value).cast("decimal(19,0)") * (count_below - count_above)
    )
    return tiers.groupBy("product", "subscribers").agg(
        total_payments.alias("payments"),
        compute_top_share(100).alias("top_percent_share"),
        compute_top_share(10).alias("top_tenth_share"),
        F.try_divide(
            pairwise_diff_sum.cast("double"),
            total_subscribers.cast("double") * total_payments,
        ).alias("gini"),
    )


def _add_subtotal_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return each row plus a copy with `column` set to null, for computing subtotals."""
    return rows.withColumn(column, F.explode(F.array(column, F.lit(None))))
