"""Prediction jobs for individual subscriptions and charge attempts.

Each job trains on an earlier period, saves the model to `output`, and scores a later period with
the saved model. With `fit=False`, it skips training and uses the existing model. Each prediction
is returned with its actual outcome, so every run doubles as a backtest. All declared sources of a
subscription are used as features. See `fit_scorecard` for `hashed_traits` and `most_iterations`.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.measures import zero_unless
from cohortloom.functions.periods import (
    current_week_start,
    day_bucket,
    periods_between,
    seconds_between,
    latest_mature_cohort,
)
from cohortloom.models.scorecard import (
    NUM_HASHED_FEATURES,
    MAX_ITERATIONS,
    apply_scorecard,
    band,
    fit_scorecard,
    traits,
)
from cohortloom.operators.attribution import source_codes
from cohortloom.operators.charges import (
    add_attempt_history,
    get_attempt_outcomes,
    build_charge_timeline,
)
from cohortloom.operators.filters import paid_before
from cohortloom.operators.members import (
    MEMBER_KEY,
    SUBSCRIBER_KEY,
    get_cohort_signups,
    get_product_subscribers,
)
from cohortloom.operators.skew import salted_join
from cohortloom.plans.inputs import load_closed_attempt_weeks
from cohortloom.settings import AS_OF
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import materialize, resolve_output_folder

__all__ = ["early_value_model", "lapse_risk_model", "charge_success_model"]

# Early value model: the feature window (a member's first weeks) and the label window after it.
EVIDENCE_WEEKS = 4
VALUE_WEEKS = 8

# Number of most recent complete weeks held out for scoring the lapse and charge models.
HOLDOUT_WEEKS = 4

# Lookback window of the lapse model, in weeks before the cutoff.
HISTORY_WEEKS = 8

# Bin edges for the charge model: hours since the last attempt and since the last success.
UNTRIED_HOURS = (1, 12, 36, 96, 156, 192)
UNPAID_HOURS = (12, 180, 240, 360, 528, 864, 1536)


def early_value_model(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    scored_cohorts: int = 10,
    fit: bool = True,
    hashed_traits: int = NUM_HASHED_FEATURES,
    most_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict a member's number of paid weeks in weeks 5 to 12 from their first four weeks.

    This estimates the value of paid traffic two months earlier. The latest `scored_cohorts` cohorts
    with twelve complete weeks are scored, and all earlier cohorts are used for training.
    """
    tables = Tables(spark, data)
    total_weeks = EVIDENCE_WEEKS + VALUE_WEEKS
    members = (
        get_cohort_signups(tables.subscriptions, tables.calendar)
        .filter(F.col("cohort") <= latest_mature_cohort(total_weeks, as_of))
        .groupBy(*MEMBER_KEY)
        .agg(F.weekday(F.min(day_bucket("substartdate"))).alias("start_day"))
    )
    histories = (
        members.join(load_closed_attempt_weeks(tables, as_of), "request_id2", "left")
        .groupBy(*MEMBER_KEY, "start_day")
        .agg(
            _encode_weekly_history(
                periods_between("cohort", "payWeek"), total_weeks
            ).alias("record")
        )
        .join(source_codes(tables.transactions, hashed_traits), "request_id2", "left")
    )
    early_history = F.left("record", F.lit(EVIDENCE_WEEKS))
    features = traits(
        product="product",
        source="sources",
        start_day="start_day",
        record=early_history,
        last_weeks=F.right(early_history, F.lit(2)),
        last_week=F.right(early_history, F.lit(1)),
        weeks_paid=_count("p", early_history),
    )
    label = _count("p", F.right("record", F.lit(VALUE_WEEKS))).cast("long")
    examples = materialize(
        histories.select(*MEMBER_KEY, label.alias("paid_weeks"), features)
    )

    is_holdout = F.col("cohort") > latest_mature_cohort(
        total_weeks + scored_cohorts, as_of
    )
    model_dir = resolve_output_folder(spark, output, "early-value-model")
    if fit:
        train_df = examples.filter(~is_holdout)
        positives = F.col("paid_weeks")
        fit_scorecard(
            train_df, positives, VALUE_WEEKS, model_dir, hashed_traits, most_iterations
        )
    scored_df = apply_scorecard(examples.filter(is_holdout), model_dir)
    return scored_df.select(
        *MEMBER_KEY, "paid_weeks", (F.col("chance") * VALUE_WEEKS).alias("predicted")
    )


def lapse_risk_model(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    fit: bool = True,
    hashed_traits: int = NUM_HASHED_FEATURES,
    most_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Score each recently paying subscriber's risk of making no payment in the next four weeks.

    The scoring cutoff is four complete weeks before `as_of`. The model trains on every earlier
    weekly cutoff whose outcome was already known at the scoring cutoff.
    """
    tables = Tables(spark, data)
    cutoff = latest_mature_cohort(HOLDOUT_WEEKS, as_of)
    end = current_week_start(as_of)
    week_offset = periods_between(F.lit(cutoff), day_bucket("payment_date"))
    histories = (
        get_attempt_outcomes(paid_before(tables.scan("payments", before=end), end))
        .groupBy("request_id2")
        .agg(
            F.collect_set(week_offset).alias("tried"),
            F.collect_set(F.when(F.col("succeeded"), week_offset)).alias("paid"),
        )
        .join(get_product_subscribers(tables.subscriptions), "request_id2")
        .join(source_codes(tables.transactions, hashed_traits), "request_id2", "left")
    )
    # Take a snapshot of each subscriber in each of the HOLDOUT_WEEKS weeks after a paid week.
    candidate_cutoffs = F.transform(
        "paid", lambda paid_week: F.sequence(paid_week + 1, paid_week + HOLDOUT_WEEKS)
    )
    snapshots = histories.withColumn(
        "cut", F.explode(F.array_distinct(F.flatten(candidate_cutoffs)))
    )
    cutoff_offset = F.col("cut")

    def encode_window(weeks: range) -> Column:
        def contains_week(column: str, offset: int) -> Column:
            return F.array_contains(column, cutoff_offset + offset)

        return F.concat(
            *(
                _encode_week_status(
                    contains_week("paid", week), contains_week("tried", week)
                )
                for week in weeks
            )
        )

    snapshots = snapshots.filter(
        (cutoff_offset == 0) | (cutoff_offset <= -HOLDOUT_WEEKS)
    ).withColumns(
        {
            "evidence": encode_window(range(-HISTORY_WEEKS, 0)),
            "outcome": encode_window(range(HOLDOUT_WEEKS)),
        }
    )
    recent_history = F.col("evidence")
    # Billing is weekly, so a subscription with no charge attempt last week has likely ended.
    last_week = F.right(recent_history, F.lit(1))
    features = traits(
        product="product",
        source="sources",
        last_week=last_week,
        last_weeks=F.right(recent_history, F.lit(3)),
        weeks_paid=F.concat(last_week, _count("p", recent_history)),
        weeks_failed=F.concat(last_week, _count("f", recent_history)),
    )
    lapsed = (~F.col("outcome").contains("p")).alias("lapsed")
    examples = materialize(snapshots.select(*SUBSCRIBER_KEY, "cut", lapsed, features))

    is_holdout = cutoff_offset == 0
    model_dir = resolve_output_folder(spark, output, "lapse-risk-model")
    if fit:
        train_df = examples.filter(~is_holdout)
        positives = F.col("lapsed").cast("int")
        fit_scorecard(train_df, positives, 1, model_dir, hashed_traits, most_iterations)
    scored_df = apply_scorecard(examples.filter(is_holdout), model_dir)
    return scored_df.select(*SUBSCRIBER_KEY, "lapsed", F.col("chance").alias("risk"))


def charge_success_model(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    fit: bool = True,
    hashed_traits: int = NUM_HASHED_FEATURES,
    most_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict whether a charge attempt will succeed, to decide which retries are worth making.

    Attempts in the last four complete weeks are scored. Features come from the attempt's timestamp,
    its subscription's source, and the outcomes of strictly earlier attempts.
    """
    tables = Tables(spark, data)
    attempts = get_attempt_outcomes(
        paid_before(tables.payments, current_week_start(as_of))
    )
    timeline = build_charge_timeline(attempts)
    attempted_at = F.col("payment_date")
    attempts_with_history = add_attempt_history(attempts, timeline).withColumns(
        {
            "untried": seconds_between(F.col("tried_at"), attempted_at) / 3600,
            "unpaid": seconds_between(F.col("paid_at"), attempted_at) / 3600,
            "scored": day_bucket("payment_date")
            >= latest_mature_cohort(HOLDOUT_WEEKS, as_of),
        }
    )
    hours_since_attempt = F.col("untried")
    hours_since_success = F.col("unpaid")
    success_rate_bin = F.floor(10 * (F.col("successes") + 1) / (F.col("tries") + 2))
    features = traits(
        source="sources",
        last_try=F.struct(
            band(hours_since_attempt, UNTRIED_HOURS),
            hours_since_success.eqNullSafe(hours_since_attempt),
        ),
        unpaid=band(hours_since_success, UNPAID_HOURS),
        record=F.struct(success_rate_bin, band(F.col("tries"), [3, 10])),
        week_of_month=F.floor(F.dayofmonth(day_bucket("payment_date")) / 7),
    )
    sources = source_codes(tables.transactions, hashed_traits)
    attempts_with_sources = salted_join(
        attempts_with_history, sources, "request_id2", "left", timeline.hot
    )
    # Build both sets in one pass: holdout attempts keep one row each, training ones are aggregated.
    holdout_id = F.when(F.col("scored"), F.col("id")).alias("id")
    examples = materialize(
        attempts_with_sources.groupBy(holdout_id, "succeeded", features).count()
    )

    is_holdout = F.col("id").isNotNull()
    attempt_count = F.col("count")
    positives = zero_unless(F.col("succeeded"), attempt_count)
    model_dir = resolve_output_folder(spark, output, "charge-success-model")
    if fit:
        train_df = examples.filter(~is_holdout)
        fit_scorecard(
            train_df,
            positives,
            attempt_count,
            model_dir,
            hashed_traits,
            most_iterations,
        )
    return apply_scorecard(examples.filter(is_holdout), model_dir).select(
        "id", "succeeded", "chance"
    )


def _encode_weekly_history(week: Column, weeks: int) -> Column:
    """Aggregate attempts into a string with one status code per `week`, from 0 to `weeks` - 1.

    The code is p if any charge `succeeded` that week, f if all failed, and - if none was attempted.
    `weeks` must be at most 64 to fit the bitmask.
    """
    one = F.lit(1).cast("long")
    week_bit = F.when(
        week.between(0, weeks - 1), F.call_function("shiftleft", one, week.cast("int"))
    )
    attempted_mask = F.bit_or(week_bit)
    paid_mask = F.bit_or(F.when(F.col("succeeded"), week_bit))

    def get_status_code(week_index: int) -> Column:
        return _encode_week_status(
            *(
                mask.bitwiseAND(1 << week_index) != 0
                for mask in (paid_mask, attempted_mask)
            )
        )

    return F.concat(*map(get_status_code, range(weeks)))


def _encode_week_status(was_paid: Column, was_attempted: Column) -> Column:
    return F.when(was_paid, "p").when(was_attempted, "f").otherwise("-")


def _count(status_code: str, record: Column) -> Column:
    return F.regexp_count(record, F.lit(status_code))
