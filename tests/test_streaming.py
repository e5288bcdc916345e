"""Tests that streaming jobs match batch results regardless of micro-batching and restarts."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortloom.jobs import JOBS
from cohortloom.sources import batch_log
from cohortloom.streaming.charges import (
    stream_hourly_charge_health,
    stream_payment_landing,
)
from cohortloom.streaming.subscribers import stream_lapse_alerts
from tests.extracts import at, append_table_file, write_extract, write_rows
from tests.support import (
    assert_frames_equal,
    read_data_files,
    collect_sorted_rows,
    run_sql,
    corrupt_parquet_files,
    inject_failure,
)
from tests.test_statements import SQL_BY_JOB


@pytest.mark.parametrize("name", ["stream_lapse_alerts"])
def test_incremental_batch_does_not_read_old_partitions(spark, tmp_path, name):
    start_times = [at("2015-01-05") + timedelta(weeks=3 * n) for n in range(13)]
    signups = [
        (n, "quiz", start, 1, at("2015-10-28")) for n, start in enumerate(start_times)
    ]
    payments = [(n, n, start, 2, start) for n, start in enumerate(start_times)]
    data = write_extract(tmp_path, subscriptions=signups, payments=payments)
    output_dir = tmp_path / "job"
    JOBS[name](spark, data, output=output_dir)
    original_contents = {
        file: file.read_bytes()
        for file in output_dir.glob("**/*=2015-0[1-8]-*/**/part-*")
    }
    assert corrupt_parquet_files(output_dir, "**/*=2015-0[1-8]-*/**") >= 12

    append_table_file(
        data, "payments", [(99, 12, at("2015-10-06"), 2, at("2015-10-06"))]
    )
    result = JOBS[name](spark, data, output=output_dir)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_frames_equal(result, run_sql(SQL_BY_JOB[name], data))


def test_invalid_attempts_are_quarantined_once_with_reason(spark, tmp_path):
    timestamp = at("2015-06-01")
    attempts = [
        (1, None, timestamp, 2, timestamp),
        (2, 7, None, 2, timestamp),
        (3, 7, timestamp, None, timestamp),
    ]
    data = write_extract(tmp_path, payments=attempts)
    append_table_file(data, "payments", attempts)
    assert stream_payment_landing(
        spark, data, output=tmp_path / "job", files_per_batch=1
    ).isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/job/quarantine"), "id", "reason"
    ) == [
        (1, "no_subscription_id"),
        (2, "no_payment_date"),
        (3, "no_status"),
    ]


def test_landing_writes_attempts_once_and_splits_large_partition_across_tasks(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    timestamp = at("2015-06-01")
    data = write_extract(
        tmp_path, payments=[(n, n, timestamp, 2, timestamp) for n in range(5_000)]
    )
    output_dir = tmp_path / "job"
    assert stream_payment_landing(spark, data, output=output_dir).count() == 5_000
    files = list(output_dir.rglob("part-*.parquet"))
    assert sum(pq.read_metadata(file).num_rows for file in files) == 5_000
    assert len(list(output_dir.glob("payments/pay_week=2015-06-01/batch=0/part-*"))) > 1


def test_edge_case_attempts_are_written_exactly_once_after_partial_write_failure(
    spark, tmp_path, monkeypatch
):
    timestamps = [at("2015-06-01"), at("2015-06-08"), at("1970-01-01")]
    valid_rows = [(n, 7, timestamp, 1, None) for n, timestamp in enumerate(timestamps)]
    invalid_rows = [
        (3, None, None, None, None),
        (4, 7, timestamps[0], None, timestamps[1]),
    ]
    data = write_extract(tmp_path, payments=(valid_rows + invalid_rows) * 2)
    output_dir = tmp_path / "job"
    inject_failure(monkeypatch, batch_log, "move_data_files", call=2, after=True)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        stream_payment_landing(spark, data, output=output_dir)
    stream_payment_landing(spark, data, output=output_dir)

    for batch_rows in ([], invalid_rows):
        append_table_file(data, "payments", batch_rows)
    landed_df = stream_payment_landing(
        spark, data, output=output_dir, files_per_batch=1
    )
    assert collect_sorted_rows(landed_df) == [
        (*row, row[2].date()) for row in valid_rows
    ]
    assert spark.read.parquet(f"{output_dir}/payments").count() == len(valid_rows)
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/quarantine")) == [
        (*invalid_rows[0], "no_subscription_id", None, 0),
        (*invalid_rows[1], "no_status", date(2015, 6, 8), 0),
    ]


def test_late_success_clears_alarm_without_rewriting_other_partitions(spark, tmp_path):
    timestamp = at("2015-06-01 09:59:59")
    failures = [(n, None, timestamp, 1) for n in range(18)]
    data = write_extract(tmp_path, payments=[*failures, (20, 1, at("2015-07-01"), 1)])
    output_dir = tmp_path / "job"
    health_df = stream_hourly_charge_health(spark, data, output=output_dir)
    assert collect_sorted_rows(health_df, "attempts", "alarm") == [
        (1, False),
        (18, True),
    ]
    july_files = read_data_files(output_dir / "hourly_health/month=2015-07-01")

    append_table_file(data, "payments", [(21, 1, timestamp, 2), (22, 1, timestamp, 2)])
    health_df = stream_hourly_charge_health(spark, data, output=output_dir)
    assert collect_sorted_rows(health_df, "attempts", "alarm") == [
        (1, False),
        (20, False),
    ]
    assert (
        july_files
        and read_data_files(output_dir / "hourly_health/month=2015-07-01") == july_files
    )
    with pytest.raises(ValueError, match="was built with"):
        stream_hourly_charge_health(spark, data, output=output_dir, price=Decimal(3))


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    def wait_for_batch(batch_id: int) -> None:
        deadline = monotonic() + 120
        while not (tmp_path / f"job/checkpoint/commits/{batch_id}").exists():
            assert monotonic() < deadline and not future.done()
            sleep(0.1)

    append_table_file(tmp_path, "payments", [(1, 1, at("2015-06-01"), 2)])
    write_rows(tmp_path / "arriving", "payments", [(2, 1, at("2015-06-01"), 2)])
    options = {"output": tmp_path / "job", "interval": "1 second"}
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_hourly_charge_health, spark, str(tmp_path), **options
        )
        try:
            wait_for_batch(0)
            (tmp_path / "arriving").rename(tmp_path / "payments.parquet/later.parquet")
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "attempts") == [(2,)]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    append_table_file(tmp_path, "payments", [(1, 1, at("2015-06-01"), 2)])
    stream_hourly_charge_health(spark, str(tmp_path), output=tmp_path / "job")
    append_table_file(tmp_path, "payments", [(2, 1, at("2015-06-01"), 2)])
    os.utime(max(tmp_path.glob("payments.parquet/*")), (10**9, 10**9))
    health_df = stream_hourly_charge_health(
        spark, str(tmp_path), output=tmp_path / "job"
    )
    assert collect_sorted_rows(health_df, "attempts") == [(2,)]


def test_late_payments_split_and_retract_lapses(spark, tmp_path):
    def ingest_and_get_lapses(*payment_days: str) -> list[str]:
        payments = [
            (int(day.replace("-", "")), 1, at(f"2015-{day}"), 2) for day in payment_days
        ]
        append_table_file(tmp_path, "payments", payments)
        alerts_df = stream_lapse_alerts(spark, str(tmp_path), output=tmp_path / "job")
        lapses = collect_sorted_rows(alerts_df, "last_paid_at", "resumed_at")
        return [
            f"{last_paid_at:%m-%d} to {resumed_at:%m-%d}"
            for last_paid_at, resumed_at in lapses
        ]

    assert ingest_and_get_lapses("09-01", "10-20") == ["09-01 to 10-20"]
    assert ingest_and_get_lapses("09-25") == ["09-01 to 09-25", "09-25 to 10-20"]
    assert ingest_and_get_lapses("09-15", "10-09") == []


def test_lapses_open_and_close_when_as_of_date_advances(spark, tmp_path):
    append_table_file(
        tmp_path, "payments", [(1, 1, at("2015-10-01"), 2), (2, 1, at("2015-10-21"), 2)]
    )

    def get_resumptions_as_of(day: int) -> list[tuple]:
        options = {"output": tmp_path / "job", "as_of": date(2015, 10, day)}
        return collect_sorted_rows(
            stream_lapse_alerts(spark, str(tmp_path), **options), "resumed_at"
        )

    assert get_resumptions_as_of(14) == []
    assert get_resumptions_as_of(15) == [(None,)]
    assert get_resumptions_as_of(21) == [(at("2015-10-21"),)]
