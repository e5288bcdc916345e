"""Approximate metrics from sketches and samples, which shuffle fewer rows than exact queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.periods import last_complete_week, seconds_between
from cohortloom.operators.attribution import Attribution
from cohortloom.operators.charges import (
    build_charge_timeline,
    count_payments,
    get_attempts_with_period,
)
from cohortloom.operators.matrix import (
    CELL_KEY,
    join_payments,
    partition_members_and_payments,
)
from cohortloom.operators.members import (
    COHORT_KEY,
    MEMBER_KEY,
    count_members,
    get_product_subscribers,
)
from cohortloom.operators.skew import null_safe_isin, semi_join, salted_join
from cohortloom.plans.inputs import (
    load_closed_paid_weeks,
    load_closed_successes,
    load_matrix_inputs,
    load_members,
)
from cohortloom.settings import AS_OF
from cohortloom.sources.files import save_table
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import materialize, resolve_output_folder

__all__ = [
    "approx_payer_matrix",
    "approx_rolling_payers",
    "approx_payment_gap_quantiles",
    "heavy_subscriptions",
    "spot_check_sample",
]

# HyperLogLog sketches with 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14

ROLLING_WEEKS = (1, 4, 13)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
GAP_QUANTILES = {
    "p10_seconds": 0.1,
    "p50_seconds": 0.5,
    "p90_seconds": 0.9,
    "p99_seconds": 0.99,
}
QUANTILE_ACCURACY = 2_000

# A frequent-items sketch that tracks this many ids has a count error below 0.3% of its rows, so a
# 1.5% threshold finds every id with at least 2% of the rows and none with less than 1%.
TRACKED_IDS = 1_000
HEAVY_SHARE = 0.015


def approx_payer_matrix(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Count distinct payers and payments in each cell of the weekly matrix by source.

    The report's own `payers` column counts payments, not people. Only estimates are guaranteed,
    but the single shuffle that the join needs yields exact counts faster than sketches would.
    """
    members, successes, partitioning = load_matrix_inputs(
        Tables(spark, data), Attribution.DECLARED, as_of
    )
    # Only hot payers can have multiple rows in a cell, so only they need deduplicating.
    hot_id = F.when(
        null_safe_isin("request_id2", partitioning.hot_payers), F.col("request_id2")
    ).alias("hot_id")
    grouped = join_payments(
        *partition_members_and_payments(members, successes, *partitioning)
    ).groupBy(*CELL_KEY, hot_id)
    partial_counts = grouped.agg(
        F.count("*").alias("rows"), F.sum("payments").alias("payments")
    )
    return partial_counts.groupBy(*CELL_KEY).agg(
        F.sum(F.when(F.col("hot_id").isNull(), F.col("rows")).otherwise(1)).alias(
            "approx_payers"
        ),
        F.sum("payments").alias("approx_payments"),
    )


def approx_rolling_payers(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Estimate distinct payers per product and week over rolling 1-, 4- and 13-week windows.

    Writes one small HyperLogLog sketch per product and week to `output` and estimates from those.
    """
    tables = Tables(spark, data)
    subscribers = get_product_subscribers(tables.subscriptions)
    payers = subscribers.join(load_closed_paid_weeks(tables, as_of), "request_id2")
    sketch = F.hll_sketch_agg(F.xxhash64("request_id2"), SKETCH_BITS)
    sketches = payers.groupBy("product", "payWeek").agg(sketch.alias("sketch"))
    return estimate_rolling_payers(
        save_table(sketches, resolve_output_folder(spark, output, "payer-sketches"))
    )


def estimate_rolling_payers(
    sketches: DataFrame, spans: tuple[int, ...] = ROLLING_WEEKS
) -> DataFrame:
    """Merge stored weekly sketches to estimate distinct payers over each trailing span of weeks."""
    window = Window.partitionBy("product").orderBy(F.unix_date("payWeek"))
    unions = {
        f"payers_{span}w": F.hll_union_agg("sketch").over(
            window.rangeBetween(-7 * (span - 1), 0)
        )
        for span in spans
    }
    estimates = (
        F.hll_sketch_estimate(union).alias(name) for name, union in unions.items()
    )
    return sketches.select("product", "payWeek", *estimates)


def approx_payment_gap_quantiles(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate quantiles of the time between a subscriber's successful charges, per product.

    Use them to check the report's assumption that a subscriber can be charged once a week.
    """
    tables = Tables(spark, data)
    successes = load_closed_successes(tables, as_of).select(
        "request_id2", "payment_date", "id"
    )
    timeline = build_charge_timeline(successes)
    paid_at = F.col("payment_date")
    with_previous = timeline.look_back(
        successes.distinct(), nearest={"previous_at": paid_at}
    )
    gap = seconds_between(F.col("previous_at"), paid_at)
    gaps = with_previous.select("request_id2", "id", gap.alias("gap")).filter(
        F.col("gap").isNotNull()
    )

    subscribers = get_product_subscribers(tables.subscriptions)
    quantiles = F.percentile_approx(
        "gap", list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        salted_join(gaps, subscribers, "request_id2", hot=timeline.hot)
        .groupBy("product")
        .agg(
            F.count("*").alias("gaps"),
            *(quantiles[index].alias(name) for index, name in enumerate(GAP_QUANTILES)),
        )
    )


def heavy_subscriptions(spark: SparkSession, data: Location) -> DataFrame:
    """Find heavy hitters: subscriptions whose share of a week's charge rows distorts their cohorts.

    Scans the payments once and shuffles only one sketch per task and week.
    """
    tables = Tables(spark, data)
    max_candidates = F.lit(int(1 / HEAVY_SHARE) + 1)
    top_k = F.call_function(
        "approx_top_k", F.col("request_id2"), max_candidates, F.lit(TRACKED_IDS)
    )
    by_week = get_attempts_with_period(tables.payments, tables.calendar).groupBy(
        "payWeek"
    )
    weekly_top_k = by_week.agg(F.count("*").alias("week_rows"), top_k.alias("top"))
    candidates = weekly_top_k.select("payWeek", "week_rows", F.inline("top"))
    return candidates.filter(F.col("count") >= F.col("week_rows") * HEAVY_SHARE).select(
        "payWeek",
        F.col("item").alias("request_id2"),
        "week_rows",
        F.col("count").alias("approx_rows"),
    )


def spot_check_sample(
    spark: SparkSession,
    data: Location,
    *,
    as_of: date = AS_OF,
    per_cohort: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample `per_cohort` members of each cohort, with payment counts, to check the report by hand.

    Members are ranked by a hash of their key and `seed`, so sampling is uniform and deterministic.
    """
    tables = Tables(spark, data)
    members = load_members(tables, through=last_complete_week(as_of))
    sample_window = Window.partitionBy(*COHORT_KEY).orderBy(
        F.xxhash64(*MEMBER_KEY, F.lit(seed)), "request_id2"
    )
    ranked = members.withColumn("lot", F.row_number().over(sample_window))
    # Spark applies the row number limit within each task before the shuffle.
    sampled_members = ranked.filter(F.col("lot") <= per_cohort)
    sample = materialize(
        sampled_members.join(count_members(members, COHORT_KEY), COHORT_KEY)
    )

    successes = load_closed_successes(tables, as_of).select("request_id2", "id")
    sample_payments = semi_join(successes, sample, "request_id2")
    with_counts = sample.join(
        count_payments(sample_payments), "request_id2", "left"
    ).fillna(0, ["payments"])
    return with_counts.select(*COHORT_KEY, "request_id2", "members", "payments")
