"""Traffic quality analyses: which sources, channels and deals bring in paying subscribers."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.measures import (
    exact_revenue,
    revenue,
    revenue_per_subscriber,
    zero_unless,
)
from cohortloom.functions.periods import (
    age_in_periods,
    last_complete_week,
    latest_mature_cohort,
)
from cohortloom.operators.attribution import Attribution, get_deals, declared_sources
from cohortloom.operators.charges import count_payments
from cohortloom.operators.filters import filter_successful_payments, drop_null_rows
from cohortloom.operators.matrix import (
    join_payments,
    count_payers_by_age,
    aggregate_cell_payments,
)
from cohortloom.operators.members import (
    COHORT_KEY,
    MEMBER_KEY,
    SERIES_KEY,
    count_members,
    get_eligible_signups,
)
from cohortloom.operators.running import cumulative_series_window
from cohortloom.operators.skew import salted_join
from cohortloom.plans.inputs import (
    load_closed_paid_weeks,
    load_signup_deals,
    find_hot_subscription_ids,
    load_members,
)
from cohortloom.settings import AS_OF, PRICE, UNKNOWN
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import materialize

__all__ = [
    "payment_curve_by_age",
    "source_quality_ranking",
    "source_mix_shift",
    "channel_comparison",
    "source_payback",
    "deal_conversion_funnel",
    "cohort_quality_alerts",
]

# Traffic quality is measured on payments in a cohort's first TRIAL_WEEKS weeks.
TRIAL_WEEKS = 4

# A cohort with at least ALERT_MIN_MEMBERS members is flagged when it falls below the one-sided 1%
# bound (normal approximation) of a baseline taken over the preceding BASELINE_WEEKS weeks.
BASELINE_WEEKS = 8
ALERT_MIN_MEMBERS = 10
ALERT_DEVIATIONS = 2.326

MONEY = "decimal(18,2)"


def payment_curve_by_age(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF, price: Decimal = PRICE
) -> DataFrame:
    """Compute payment rate and cumulative revenue per subscriber by product, declared source and age.

    Each age pools only the cohorts that have reached it, so recent cohorts do not bias it downward.
    """
    tables = Tables(spark, data)
    horizon = last_complete_week(as_of)
    members_df = load_members(tables, Attribution.DECLARED, through=horizon)
    cells_df = aggregate_cell_payments(
        members_df, load_closed_paid_weeks(tables, as_of)
    )
    payment_age = age_in_periods("cohort", "payWeek")
    current_age = age_in_periods("cohort", F.lit(horizon))
    payments = F.col("payments")

    def build_delta(age: Column, payment_count: Column, change: Column) -> Column:
        return F.struct(
            age.alias("age"), payment_count.alias("payments"), change.alias("change")
        )

    # Add each cell to the running total at its own age; subtract it after its cohort's current age.
    add_delta = build_delta(
        F.greatest(payment_age, F.lit(1)),
        zero_unless(payment_age >= 1, payments),
        payments,
    )
    subtract_delta = build_delta(current_age + 1, F.lit(0), -payments)
    group_cols = ["product", "source"]
    deltas_df = cells_df.select(
        *group_cols, F.inline(F.array(add_delta, subtract_delta))
    )
    ages = F.explode(F.sequence(F.lit(1), current_age))
    pooled_df = (
        count_members(members_df, SERIES_KEY)
        .select(*group_cols, ages.alias("age"), "members")
        .unionByName(deltas_df, allowMissingColumns=True)
        .groupBy(*group_cols, "age")
        .agg(*(F.sum(name).alias(name) for name in ("members", "payments", "change")))
        .fillna(0)
        .withColumn(
            "to_date",
            F.sum("change").over(Window.partitionBy(*group_cols).orderBy("age")),
        )
    )
    return pooled_df.filter(F.col("members") > 0).select(
        *group_cols,
        "age",
        "members",
        "payments",
        (payments / F.col("members")).alias("payment_rate"),
        revenue_per_subscriber("to_date", "members", price).alias("cumulative_rps"),
    )


def source_quality_ranking(
    spark: SparkSession,
    data: Location,
    *,
    as_of: date = AS_OF,
    places: int = 5,
    min_members: int = 20,
) -> DataFrame:
    """Rank each product's top declared sources by payment rate over the first four weeks."""
    tables = Tables(spark, data)
    group_cols = ["product", "source"]
    mature_cutoff = latest_mature_cohort(TRIAL_WEEKS, as_of)
    members_df = load_members(tables, Attribution.DECLARED, through=mature_cutoff)
    payments_df = _sum_trial_payments(tables, members_df, as_of, group_cols)
    sizes_df = count_members(members_df, group_cols).filter(
        F.col("members") >= min_members
    )
    rates_df = (
        sizes_df.join(payments_df, group_cols, "left")
        .fillna(0)
        .withColumn("payment_rate", _trial_rate())
    )
    rank_window = Window.partitionBy("product").orderBy(
        F.desc("payment_rate"), F.desc("members"), "source"
    )
    ranked_df = rates_df.withColumn("place", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("place") <= places).select(
        "product", "place", "source", "members", "payments", "payment_rate"
    )


def source_mix_shift(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Decompose the weekly change in a product's four-week payment rate into rate and mix effects.

    `same_mix_rate` is the cohort's rate weighted by the previous week's mix of declared sources;
    a source that is no longer present keeps its previous rate. The change from `previous_rate` to
    `same_mix_rate` is the rate effect, and the change from there to `payment_rate` is the mix effect.
    """
    grouped_trials = get_trials_by_source(Tables(spark, data), as_of).groupBy(
        *SERIES_KEY
    )
    sources_df = grouped_trials.agg(
        F.count("*").alias("members"), F.sum("payments").alias("payments")
    )
    source_window = Window.partitionBy("product", "source").orderBy("cohort")
    has_next_week = F.lead("cohort").over(source_window) == F.date_add("cohort", 7)
    next_rate = F.when(
        has_next_week, F.lead(_trial_rate()).over(source_window)
    ).otherwise(_trial_rate())
    cohorts_df = (
        sources_df.withColumn("next_rate", next_rate)
        .groupBy(*COHORT_KEY)
        .agg(
            F.sum("members").alias("members"),
            F.sum("payments").alias("payments"),
            (F.sum(F.col("members") * F.col("next_rate")) / F.sum("members")).alias(
                "next_rate"
            ),
        )
    )
    prev_week_window = (
        Window.partitionBy("product")
        .orderBy(F.unix_date("cohort"))
        .rangeBetween(-7, -7)
    )
    return cohorts_df.select(
        *COHORT_KEY,
        F.col("members").alias("source_members"),
        _trial_rate().alias("payment_rate"),
        F.max(_trial_rate()).over(prev_week_window).alias("previous_rate"),
        F.max("next_rate").over(prev_week_window).alias("same_mix_rate"),
    )


def channel_comparison(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF, price: Decimal = PRICE
) -> DataFrame:
    """Compare affiliate, webmaster and untracked traffic over each cohort's first four weeks."""
    tables = Tables(spark, data)
    members_df = load_members(tables, through=latest_mature_cohort(TRIAL_WEEKS, as_of))
    channels_df = load_signup_deals(tables).select("request_id2", "A_W").distinct()
    attributed_df = members_df.join(channels_df, "request_id2", "left").fillna(
        UNKNOWN, ["A_W"]
    )
    group_cols = [*COHORT_KEY, "A_W"]
    payments_df = (
        _sum_trial_payments(tables, attributed_df, as_of, [*MEMBER_KEY, "A_W"])
        .groupBy(*group_cols)
        .agg(F.count("*").alias("paying_members"), F.sum("payments").alias("payments"))
    )
    comparison_df = (
        count_members(attributed_df, group_cols)
        .join(payments_df, group_cols, "left")
        .fillna(0)
    )
    return comparison_df.withColumns(
        {
            "payment_rate": _trial_rate(),
            "rps": revenue_per_subscriber("payments", "members", price),
        }
    )


def source_payback(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF, price: Decimal = PRICE
) -> DataFrame:
    """Compute acquisition cost, revenue and payback age for each tracked source's cohorts.

    A member's cost for a source is the total payout of the distinct deals that referred the member.
    """
    tables = Tables(spark, data, needs=["payout"])
    attributed_df = drop_null_rows(load_signup_deals(tables), "source")
    payouts_df = attributed_df.select(
        "request_id2", "source", "deal_id", "payout"
    ).distinct()
    costs_df = payouts_df.groupBy("request_id2", "source").agg(
        F.sum("payout").alias("cost")
    )
    members_df = load_members(tables, through=last_complete_week(as_of))
    members_df = materialize(members_df.join(costs_df, "request_id2"))
    cohorts_df = members_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("members"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("cost"),
    )
    cells_df = aggregate_cell_payments(
        members_df, load_closed_paid_weeks(tables, as_of)
    )
    cumulative_df = cells_df.withColumn(
        "to_date", F.sum("payments").over(cumulative_series_window())
    )

    cumulative_revenue = F.coalesce(exact_revenue("to_date", price), F.lit(0))
    age = F.greatest(age_in_periods("cohort", "payWeek"), F.lit(1))
    break_even_age = F.when(F.col("cost") <= 0, 1).when(
        cumulative_revenue >= F.col("cost"), age
    )
    return (
        cohorts_df.join(cumulative_df, SERIES_KEY, "left")
        .groupBy(*SERIES_KEY, "members", "cost")
        .agg(
            F.max(cumulative_revenue).cast(MONEY).alias("revenue"),
            F.min(break_even_age).alias("payback_age"),
        )
    )


def deal_conversion_funnel(
    spark: SparkSession, data: Location, *, price: Decimal = PRICE
) -> DataFrame:
    """Build each deal's funnel of visits, sign-ups and paying subscriptions, with revenue per visit.

    A subscription attributed to multiple deals counts in full for each.
    """
    tables = Tables(spark, data)
    subscribed_df = (
        get_eligible_signups(tables.subscriptions).select("request_id2").distinct()
    )
    payment_counts_df = count_payments(filter_successful_payments(tables.payments))
    subscriber_payments_df = subscribed_df.join(
        payment_counts_df, "request_id2", "left"
    ).fillna(0, ["payments"])
    signups_df = load_signup_deals(tables).select("deal_id", "request_id2").distinct()
    conversions_df = (
        signups_df.join(subscriber_payments_df, "request_id2", "left")
        .groupBy("deal_id")
        .agg(
            F.count("*").alias("signups"),
            F.count("payments").alias("subscribed"),
            F.count_if(F.col("payments") > 0).alias("paying"),
            F.sum("payments").alias("payments"),
        )
    )
    funnel_df = (
        count_deal_visits(tables).join(conversions_df, "deal_id", "left").fillna(0)
    )
    deal_revenue = revenue("payments", price)
    return funnel_df.withColumns(
        {
            "revenue": deal_revenue,
            "revenue_per_visit": F.try_divide(deal_revenue, "visits"),
        }
    ).drop("payments")


def cohort_quality_alerts(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Flag cohorts whose first-week payer rate is significantly below their source's baseline."""
    tables = Tables(spark, data)
    members_df = load_members(
        tables, Attribution.DECLARED, through=last_complete_week(as_of)
    )
    cohorts_df = count_payers_by_age(
        members_df, load_closed_paid_weeks(tables, as_of), ["source", "cohort"], 1
    )
    source_window = Window.partitionBy("source").orderBy(F.unix_date("cohort"))
    baseline_window = source_window.rangeBetween(-7 * BASELINE_WEEKS, -7)
    baseline = F.sum("payers_1").over(baseline_window) / F.sum("members").over(
        baseline_window
    )

    size = F.col("members")
    rate = F.col("baseline_rate")
    lower_bound = size * rate - ALERT_DEVIATIONS * F.sqrt(size * rate * (1 - rate))
    should_alert = (size >= ALERT_MIN_MEMBERS) & (F.col("payers_1") < lower_bound)
    return (
        cohorts_df.withColumn("baseline_rate", baseline)
        .withColumn("alert", F.coalesce(should_alert, F.lit(False)))
        .withColumnRenamed("payers_1", "first_week_payers")
    )


def count_deal_visits(tables: Tables) -> DataFrame:
    """Return one row per deal with its `deal_id`, `source` and number of `visits`."""
    grouped_entrances = tables.entrances.groupBy(
        F.col("trafficrateid").alias("deal_id")
    )
    visits_df = grouped_entrances.agg(F.count("*").alias("visits"))
    deals_df = get_deals(tables.rates).select("deal_id", "source")
    return deals_df.join(visits_df, "deal_id", "left").fillna(0, ["visits"])


def get_trials_by_source(tables: Tables, as_of: date) -> DataFrame:
    """Return trial-period `payments` per member and declared source, for mature cohorts only."""
    mature_cutoff = latest_mature_cohort(TRIAL_WEEKS, as_of)
    members_df = load_members(tables, through=mature_cutoff)
    trials_df = members_df.join(
        _sum_trial_payments(tables, members_df, as_of, MEMBER_KEY), MEMBER_KEY, "left"
    )
    (hot_ids,) = find_hot_subscription_ids(tables.transactions)
    sources_df = declared_sources(tables.transactions)
    return salted_join(
        sources_df, trials_df.fillna(0, ["payments"]), "request_id2", hot=hot_ids
    )


def _sum_trial_payments(
    tables: Tables, members_df: DataFrame, as_of: date, by: list[str]
) -> DataFrame:
    payments_df = join_payments(members_df, load_closed_paid_weeks(tables, as_of))
    trial_payments_df = payments_df.filter(F.col("age") <= TRIAL_WEEKS)
    return trial_payments_df.groupBy(*by).agg(F.sum("payments").alias("payments"))


def _trial_rate() -> Column:
    return F.col("payments") / (F.col("members") * TRIAL_WEEKS)
