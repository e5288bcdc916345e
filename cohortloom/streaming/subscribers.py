"""Streaming jobs that track first-week conversion and payment lapses per subscription."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.periods import hours_interval, start_of_day, week_bucket
from cohortloom.operators.charges import (
    get_successful_attempts,
    add_subsequent_successes,
)
from cohortloom.operators.filters import drop_null_rows
from cohortloom.operators.members import get_eligible_signups
from cohortloom.operators.skew import semi_join
from cohortloom.settings import AS_OF
from cohortloom.sources.partitioned import PartitionedTable
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import resolve_output_folder
from cohortloom.streaming.runner import FILES_PER_BATCH, run_batches
from cohortloom.streaming.silences import track_inactivity_changes
from cohortloom.streaming.sinks import StreamTable, stream_log, table_folder

__all__ = ["stream_first_week_conversion", "stream_lapse_alerts"]

FIRST_WEEK_HOURS = 168
LAPSE_HOURS = 336

SIGNUP = ["request_id2", "product", "substartdate"]
SILENCE = ["request_id2", "since"]
LAPSE = ["request_id2", "last_paid_at"]


def stream_first_week_conversion(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the count of successful payments in each sign-up's first seven days.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, successful payments are stored partitioned by week. Each micro-batch recomputes only
    the sign-ups that are new or have new payments, reading the two weekly partitions that each
    sign-up's window can overlap.
    """
    tables = Tables(spark, data)
    eligible = get_eligible_signups(tables.stream("subscriptions", files_per_batch))
    signups = _with_week(
        drop_null_rows(eligible, "substartdate").select(*SIGNUP), "substartdate"
    )
    charges = get_successful_attempts(tables.stream("payments", files_per_batch))
    successes = _with_week(charges, "payment_date")
    events = signups.unionByName(successes, allowMissingColumns=True)

    folder = resolve_output_folder(spark, output, "stream-conversion")
    payment_log = stream_log(spark, folder, "successes", successes.schema, "week")
    schema = f"{signups.schema.toDDL()}, payments bigint, first_paid_at timestamp_ntz"
    table = StreamTable(spark, folder, "conversions", schema, "week")
    week = timedelta(weeks=1)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        new_payments = drop_null_rows(rows, "payment_date").select(*successes.columns)
        payment_log.write(batch_id, new_payments)
        affected = drop_null_rows(rows, "substartdate").select(*SIGNUP, "week")
        if table.partitions():
            payment_weeks = table.partitions_of(new_payments)
            stored = table.read(payment_weeks | {day - week for day in payment_weeks})
            paid_signups = semi_join(
                stored.select(*SIGNUP, "week"), new_payments, "request_id2"
            )
            affected = affected.unionByName(paid_signups)
        start_weeks = table.partitions_of(affected)
        candidate_payments = payment_log.read(
            start_weeks | {day + week for day in start_weeks}
        )
        matched_payments = semi_join(candidate_payments, affected, "request_id2")
        table.upsert_batch(
            batch_id, _count_first_week_payments(affected, matched_payments), SIGNUP
        )

    run_batches(events, folder, process_batch, interval)
    return table.read().drop("week")


def stream_lapse_alerts(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain an alert for each gap of over two weeks after a subscription's successful payment.

    A late-arriving payment retracts, shortens or splits the alert it falls in. The subscription's
    keyed state identifies that alert, so no micro-batch searches earlier payments or alerts.
    All inactivity periods are stored alongside the alerts, including those still too short to
    trigger one. The cutoff is the end of the day `as_of`; running with a different date rebuilds
    the alerts in one scan of the inactivity periods.
    """
    end = as_of + timedelta(days=1)
    successes = get_successful_attempts(
        Tables(spark, data).stream("payments", files_per_batch)
    )
    change_feed = _with_week(
        track_inactivity_changes(successes, timedelta(hours=LAPSE_HOURS)), "since"
    )
    folder = resolve_output_folder(spark, output, "stream-lapses")
    gaps = change_feed.drop("withdrawn")
    gaps_path = table_folder(spark, folder, "silences")
    gaps_table = PartitionedTable(spark, gaps_path, gaps.schema, "week")
    alerts = PartitionedTable(
        spark, f"{folder}/alerts", _find_lapses(gaps, end).schema, "week"
    )
    progress = {"end": end.isoformat()}

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        upserts = changes.filter(~F.col("withdrawn"))
        deletes = changes.filter("withdrawn")
        # A replayed batch contains the same changes, and applying them is idempotent.
        alerts.upsert(
            _find_lapses(upserts, end), LAPSE, progress, _find_lapses(deletes, end)
        )
        gaps_table.upsert(
            upserts.drop("withdrawn"), SILENCE, {"batch": batch_id}, deletes
        )

    if alerts.progress not in (None, progress):
        alerts.commit(
            _find_lapses(gaps_table.read(), end),
            progress,
            replacing=alerts.partitions(),
        )
    run_batches(change_feed, folder, apply_changes, interval)
    return alerts.read().drop("week")


def _with_week(rows: DataFrame, timestamp_col: str) -> DataFrame:
    return rows.withColumn("week", week_bucket(timestamp_col))


def _count_first_week_payments(signups: DataFrame, successes: DataFrame) -> DataFrame:
    """Count payments at or after the first week's start, minus those at or after its end."""
    start = F.col("substartdate")
    end = start + hours_interval(FIRST_WEEK_HOURS)
    window_bounds = signups.select(*SIGNUP, F.explode(F.array(start, end)).alias("at"))
    later_payments = F.col("later_payments")
    next_paid_at = F.col("next_paid_at")
    return (
        add_subsequent_successes(window_bounds, successes)
        .groupBy(*SIGNUP)
        .agg(
            (F.max(later_payments) - F.min(later_payments)).alias("payments"),
            F.min(F.when(next_paid_at < end, next_paid_at)).alias("first_paid_at"),
        )
        .withColumn("week", week_bucket("substartdate"))
    )


def _find_lapses(gaps: DataFrame, end: date) -> DataFrame:
    since, until = F.col("since"), F.col("until")
    has_lapsed = F.least(until, start_of_day(end)) > _lapsed_at()
    return gaps.filter(has_lapsed).select(
        "request_id2",
        since.alias("last_paid_at"),
        _lapsed_at().alias("lapsed_at"),
        F.when(until < start_of_day(end), until).alias("resumed_at"),
        "week",
    )


def _lapsed_at() -> Column:
    return F.col("since") + hours_interval(LAPSE_HOURS)
