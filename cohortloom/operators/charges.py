"""Pre-aggregate charge attempts to a few rows per subscription before joining other tables.

The data is skewed: one reseller's subscription can account for a large share of all charges. The
distinct count distributes its rows by payment id and leaves one row per period for later joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import is_success
from cohortloom.functions.periods import Grain
from cohortloom.operators.calendar import assign_period
from cohortloom.operators.filters import filter_successful_payments, drop_null_rows
from cohortloom.operators.timeline import SLICE_COL, Timeline


def get_valid_attempts(payments: DataFrame) -> DataFrame:
    """Return attempts with a non-null subscription id and timestamp, keeping duplicates."""
    return drop_null_rows(payments, "request_id2", "payment_date")


def get_successful_attempts(payments: DataFrame) -> DataFrame:
    """Return valid attempts that succeeded: request_id2, payment_date, id."""
    return get_valid_attempts(filter_successful_payments(payments)).select(
        "request_id2", "payment_date", "id"
    )


def get_attempt_outcomes(payments: DataFrame) -> DataFrame:
    """Return valid attempts with their outcome: request_id2, payment_date, id, succeeded."""
    succeeded = is_success().alias("succeeded")
    return get_valid_attempts(payments).select(
        "request_id2", "payment_date", "id", succeeded
    )


def get_attempts_with_period(
    payments: DataFrame, calendar: DataFrame | None = None, grain: Grain = Grain.WEEK
) -> DataFrame:
    """Return valid attempts that fall in a pay period, with that period as `payWeek`."""
    return assign_period(
        get_valid_attempts(payments), "payment_date", "payWeek", calendar, grain
    )


def get_successes_with_period(
    payments: DataFrame, calendar: DataFrame | None = None, grain: Grain = Grain.WEEK
) -> DataFrame:
    """Return only the successful attempts from `get_attempts_with_period`."""
    return get_attempts_with_period(
        filter_successful_payments(payments), calendar, grain
    )


def count_payments(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct `payments` per subscription id and `group_cols`; redeliveries count once."""
    return df.groupBy("request_id2", *group_cols).agg(
        F.count_distinct("id").alias("payments")
    )


def count_payments_by_period(
    payments: DataFrame, calendar: DataFrame | None = None, grain: Grain = Grain.WEEK
) -> DataFrame:
    """Count successful payments per subscription id and period: request_id2, payWeek, payments."""
    return count_payments(
        get_successes_with_period(payments, calendar, grain), "payWeek"
    )


def build_charge_timeline(attempts: DataFrame) -> Timeline:
    """Build a timeline of each subscription's attempts, ordered by timestamp and then by id."""
    return Timeline(attempts, "request_id2", ["payment_date", "id"])


def add_attempt_history(attempts: DataFrame, timeline: Timeline) -> DataFrame:
    """Deduplicate `get_attempt_outcomes` rows and add their subscription's strictly prior history.

    Adds the latest `tried_at` and `paid_at`, and running counts of `tries` and `successes`. When
    attempts share a timestamp, the first one's history is forward-filled to the rest so that
    simultaneous outcomes do not leak.
    """
    attempt_time = F.col("payment_date")
    succeeded = F.col("succeeded")
    last_values = {"tried_at": attempt_time, "paid_at": F.when(succeeded, attempt_time)}
    totals = {"tries": F.lit(1), "successes": succeeded.cast("long")}
    with_history = timeline.look_back(attempts.distinct(), last_values, totals)
    history_if_first = F.when(
        ~attempt_time.eqNullSafe(F.col("tried_at")), F.struct(*last_values, *totals)
    )
    forward_filled = timeline.look_back(
        with_history.withColumn("own", history_if_first), {"handed": F.col("own")}
    )
    histories = forward_filled.withColumn("history", F.coalesce("own", "handed"))
    return histories.select(*attempts.columns, "history.*")


def add_subsequent_successes(events: DataFrame, successes: DataFrame) -> DataFrame:
    """For each distinct row of `events`, summarize its subscription's successes at or after `at`.

    Adds `next_paid_at` and the count `later_payments`. The inputs are unioned into one timeline
    instead of joined, so the cost per subscription is the sum of their row counts, not the product.
    """
    extra_cols = [name for name in events.columns if name not in ("request_id2", "at")]
    input_events = events.withColumn("paid", F.lit(False))
    payment_events = successes.select(
        "request_id2", F.col("payment_date").alias("at"), "id"
    )
    all_events = input_events.unionByName(
        payment_events.withColumn("paid", F.lit(True)), allowMissingColumns=True
    )
    timeline = Timeline(all_events, "request_id2", ["at", "paid", "id", *extra_cols])
    enriched = timeline.look_ahead(
        all_events.distinct(),
        nearest={"next_paid_at": F.when(F.col("paid"), F.col("at"))},
        totals={"later_payments": F.col("paid").cast("long")},
    )
    return enriched.filter(~F.col("paid")).drop("paid", "id", SLICE_COL)
