"""Streaming jobs that ingest charge attempts and monitor their success rate."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.labels import is_success
from cohortloom.functions.measures import revenue
from cohortloom.functions.periods import day_bucket, hour_bucket, week_bucket
from cohortloom.operators.filters import drop_null_rows
from cohortloom.settings import PRICE
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import resolve_output_folder
from cohortloom.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_stream_by_key,
    deduplicate_stream,
    run_batches,
)
from cohortloom.streaming.sinks import StreamTable, stream_log

__all__ = ["stream_payment_landing", "stream_hourly_charge_health"]

# Flag an hour with at least this many attempts and a success rate below 1 / ALARM_ONE_IN.
ALARM_MIN_ATTEMPTS = 10
ALARM_ONE_IN = 10

HEALTH_SCHEMA = (
    "hour_start timestamp_ntz, attempts bigint, successes bigint, success_rate double, "
    "revenue double, alarm boolean, month date"
)


def stream_payment_landing(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each charge attempt exactly once into the `payments` table, partitioned by pay week.

    Attempts missing a subscription id, payment date or status go to `quarantine` with a reason.
    """
    payments_df = Tables(spark, data, needs=["recorded_at"]).stream(
        "payments", files_per_batch
    )
    reject_reason = (
        F.when(F.col("request_id2").isNull(), "no_subscription_id")
        .when(F.col("payment_date").isNull(), "no_payment_date")
        .when(F.col("status").isNull(), "no_status")
    )
    # Only valid attempts get a pay week, so the same write also separates out the invalid ones.
    pay_week = F.when(reject_reason.isNull(), week_bucket("payment_date"))

    def add_date_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"pay_day": day_bucket("payment_date"), "pay_week": pay_week}
        )

    def get_invalid_rows(df: DataFrame) -> DataFrame:
        quarantine_columns = {
            "reason": reject_reason,
            "arrival_week": week_bucket("recorded_at"),
        }
        return df.filter(reject_reason.isNotNull()).withColumns(quarantine_columns)

    folder = resolve_output_folder(spark, output, "stream-landing")
    payments_sink = stream_log(
        spark, folder, "payments", add_date_columns(payments_df).schema, "pay_week"
    )
    quarantine_sink = stream_log(
        spark,
        folder,
        "quarantine",
        get_invalid_rows(payments_df).schema,
        "arrival_week",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        payments_sink.write(batch_id, add_date_columns(batch_df), keep_undated=False)
        quarantine_sink.write(batch_id, get_invalid_rows(payments_sink.left_out()))

    run_batches(
        deduplicate_stream_by_key(payments_df, "id"),
        folder,
        write_batch,
        interval,
        reads_once=True,
    )
    return payments_sink.read().drop("pay_week")


def stream_hourly_charge_health(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    price: Decimal = PRICE,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain charge success metrics per event-time hour, flagging hours where nearly all fail."""
    folder = resolve_output_folder(spark, output, "stream-health")
    table = StreamTable(
        spark, folder, "hourly_health", HEALTH_SCHEMA, "month", price=price
    )
    payments_df = Tables(spark, data).stream("payments", files_per_batch)
    attempts_df = drop_null_rows(payments_df, "payment_date").select(
        "id",
        hour_bucket("payment_date").alias("hour_start"),
        is_success().alias("succeeded"),
    )
    attempts = F.col("attempts")
    successes = F.col("successes")
    health_metrics = {
        "success_rate": successes / attempts,
        "revenue": revenue("successes", price),
        "alarm": (attempts >= ALARM_MIN_ATTEMPTS)
        & (successes * ALARM_ONE_IN < attempts),
    }
    month = F.trunc(day_bucket("hour_start"), "month").alias("month")

    def upsert_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy("hour_start", month).agg(
            F.count("*").alias("attempts"), F.count_if("succeeded").alias("successes")
        )
        totals_df = table.plus_stored(increments_df, ["hour_start", "month"])
        table.upsert_batch(
            batch_id, totals_df.withColumns(health_metrics), ["hour_start"]
        )

    run_batches(deduplicate_stream(attempts_df), folder, upsert_hourly_totals, interval)
    return table.read().drop("month")
