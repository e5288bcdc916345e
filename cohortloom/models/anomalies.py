"""Anomaly detection for traffic deals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.periods import day_bucket, week_bucket, latest_mature_cohort
from cohortloom.operators.charges import get_successful_attempts
from cohortloom.operators.skew import find_hot_keys, salted_join
from cohortloom.operators.timeline import Timeline
from cohortloom.plans.inputs import load_signup_deals
from cohortloom.plans.traffic import TRIAL_WEEKS, count_deal_visits
from cohortloom.settings import AS_OF, INVALID_STATUS
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import materialize

__all__ = ["suspicious_deal_detection"]

# Each signal is a rate: (hits column, trials column, suspicious direction or 0 for two-sided).
SIGNALS = {
    "conversion": ("converted_visits", "visits", 0),
    "shared_visits": ("sharing", "signups", 1),
    "invalid_signups": ("invalid", "subscribed", 1),
    "paid_before_signup": ("prepaid", "subscribed", 1),
    "early_payment": ("paid_early", "mature", -1),
}

# The median of a squared standard normal variable.
MEDIAN_SQUARED_NORMAL = 0.4549


def suspicious_deal_detection(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF, threshold: float = 4.0
) -> DataFrame:
    """Rank traffic deals by anomaly score, to avoid paying for fraudulent traffic.

    The signals are a deal's visit conversion rate and the fractions of its sign-ups that share a
    visit, are invalid, paid before their start date, or paid within four weeks. Each is reported
    as a rate and as a z-score relative to the other deals. `score` is the L2 norm of the z-scores
    in their suspicious directions, `main_signal` is its largest contributor, and `suspicious` flags
    scores of at least `threshold`. Returns one row per deal; `rank` 1 is the most anomalous.
    """
    signals = [
        F.struct(
            F.lit(name).alias("signal"),
            F.col(hits).alias("hits"),
            F.col(trials).alias("trials"),
            F.lit(side).alias("side"),
        )
        for name, (hits, trials, side) in SIGNALS.items()
    ]
    deal_cols = ["deal_id", "source", "visits", "signups"]
    counts = _deal_counts(Tables(spark, data), as_of)
    scores = with_funnel_scores(counts.select(*deal_cols, F.inline(F.array(*signals))))

    z, side = F.col("z"), F.col("side")
    signal_score = F.when(side == 0, F.abs(z)).otherwise(
        F.greatest(z * side, F.lit(0.0))
    )
    signal_metrics = [
        F.max(F.when(F.col("signal") == name, F.col(metric))).alias(f"{name}_{metric}")
        for name in SIGNALS
        for metric in ("rate", "z")
    ]
    deals = scores.groupBy(*deal_cols).agg(
        F.sqrt(F.sum(signal_score * signal_score)).alias("score"),
        F.max(F.when(signal_score > 0, F.struct(signal_score, "signal")))[
            "signal"
        ].alias("main_signal"),
        *signal_metrics,
    )
    ranking_input = materialize(
        deals.withColumns({"list": F.lit(0), "normality": -F.col("score")})
    )
    ranking = Timeline(ranking_input, "list", ["normality", "deal_id"])
    ranked = ranking.look_back(ranking_input, totals={"above": F.lit(1)})
    return ranked.select(
        (F.col("above") + 1).alias("rank"),
        *deal_cols,
        (F.col("score") >= threshold).alias("suspicious"),
        *deals.columns[len(deal_cols) :],
    )


def with_funnel_scores(rates: DataFrame) -> DataFrame:
    """Add `rate` and its per-signal z-score `z` to rows of `signal`, `hits` and `trials`.

    As in a funnel plot (Spiegelhalter, "Funnel plots for comparing institutional performance",
    2005), rates are compared on the arcsine scale, where sampling variance depends only on the
    number of trials. Legitimate deals also vary, so an overdispersion term is added: large deals
    are not flagged for small differences, nor small deals for sampling noise. Medians keep the
    baseline robust to outliers.
    """
    hits, trials = F.col("hits"), F.col("trials")
    metrics = {
        "rate": F.try_divide(hits, trials),
        "angle": F.when(trials > 0, F.asin(F.sqrt((hits + 3 / 8) / (trials + 3 / 4)))),
        "noise": 1 / (4 * trials + 2),
    }
    with_centre = _with_median(
        materialize(rates.withColumns(metrics)), F.col("angle"), "centre"
    )
    residual = F.col("angle") - F.col("centre")
    sampling_var = F.col("noise")
    with_spread = _with_median(
        with_centre,
        residual * residual / MEDIAN_SQUARED_NORMAL - sampling_var,
        "spread",
    )
    z = residual / F.sqrt(sampling_var + F.greatest("spread", F.lit(0.0)))
    return with_spread.select(
        *rates.columns, "rate", F.coalesce(z, F.lit(0.0)).alias("z")
    )


def _with_median(rows: DataFrame, value: Column, name: str) -> DataFrame:
    medians = rows.groupBy("signal").agg(F.percentile_approx(value, 0.5).alias(name))
    # Safe to broadcast: one row per signal, and there are only a few signals.
    return rows.join(F.broadcast(medians), "signal")


def _deal_counts(tables: Tables, as_of: date) -> DataFrame:
    """Return one row per deal with the hit and trial counts for every signal."""
    signup_visits = (
        load_signup_deals(tables).select("deal_id", "vid", "request_id2").distinct()
    )
    visits = signup_visits.groupBy("deal_id", "vid").agg(
        (F.count("*") > 1).alias("shared")
    )
    conversions = visits.groupBy("deal_id").agg(F.count("*").alias("converted_visits"))
    hot_visits = find_hot_keys(tables.transactions, "vid")
    signups = (
        salted_join(signup_visits, visits.drop("deal_id"), "vid", hot=hot_visits)
        .groupBy("deal_id", "request_id2")
        .agg(F.bool_or("shared").alias("shared"))
    )

    subscriptions = tables.subscriptions.groupBy("request_id2").agg(
        F.min("substartdate").alias("start"),
        F.bool_or(F.col("status").eqNullSafe(INVALID_STATUS)).alias("is_invalid"),
    )
    by_subscription = get_successful_attempts(tables.payments).groupBy("request_id2")
    first_payments = by_subscription.agg(F.min("payment_date").alias("first_paid"))
    cohort = week_bucket("start")
    is_mature = ~F.col("is_invalid") & (
        cohort <= latest_mature_cohort(TRIAL_WEEKS, as_of)
    )
    paid_early = day_bucket("first_paid") < F.date_add(cohort, 7 * TRIAL_WEEKS)
    outcomes = (
        signups.join(subscriptions, "request_id2", "left")
        .join(first_payments, "request_id2", "left")
        .groupBy("deal_id")
        .agg(
            F.count("*").alias("signups"),
            F.count_if("shared").alias("sharing"),
            F.count("is_invalid").alias("subscribed"),
            F.count_if("is_invalid").alias("invalid"),
            F.count_if(F.col("first_paid") < F.col("start")).alias("prepaid"),
            F.count_if(is_mature).alias("mature"),
            F.count_if(is_mature & paid_early).alias("paid_early"),
        )
    )
    counts = conversions.join(outcomes, "deal_id")
    return count_deal_visits(tables).join(counts, "deal_id", "left").fillna(0)
