"""Tests for streaming jobs with keyed state."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.jobs import JOBS
from tests.extracts import at, append_table_file
from tests.support import assert_frames_equal, run_sql
from tests.test_statements import SQL_BY_JOB

START, LATE = at("2015-06-01"), at("2015-10-27")


@pytest.fixture
def batches(monkeypatch) -> list:
    """Collect the micro-batch progress reports of each streaming query when it stops."""
    progress_reports = []
    original_stop = StreamingQuery.stop

    def stop_and_record_progress(query: StreamingQuery) -> None:
        original_stop(query)
        progress_reports.extend(query.recentProgress)

    monkeypatch.setattr(StreamingQuery, "stop", stop_and_record_progress)
    return progress_reports


@pytest.mark.parametrize("name", ["stream_lapse_alerts"])
def test_supports_string_ids_and_special_characters_in_output_path(
    spark, awkward, tmp_path, name
):
    data_dir = tmp_path / "text"
    for table in ("subscriptions", "payments", "calendar_days"):
        df = spark.read.parquet(f"{awkward}/{table}.parquet")
        string_casts = {
            key: F.col(key).cast("string") for key in {"request_id2"} & set(df.columns)
        }
        df.withColumns(string_casts).write.parquet(f"{data_dir}/{table}.parquet")
    result_df = JOBS[name](spark, str(data_dir), output=tmp_path / "100% a%20job")
    long_casts = {
        key: F.col(key).cast("long") for key in {"request_id2"} & set(result_df.columns)
    }
    assert_frames_equal(
        result_df.withColumns(long_casts), run_sql(SQL_BY_JOB[name], awkward)
    )


def test_lapse_detection_has_microsecond_precision_at_any_date(spark, tmp_path):
    threshold = timedelta(hours=336)
    epsilon = timedelta(microseconds=1)
    starts = map(at, ("1600-01-01", "1969-12-25", "2015-03-08 02:30", "9000-01-01"))
    times = [
        start + offset
        for start in starts
        for offset in (epsilon, epsilon + threshold, 2 * (epsilon + threshold))
    ]
    for part in range(2):
        append_table_file(
            tmp_path,
            "payments",
            [(n, -5, time, 2) for n, time in enumerate(times)][part::2],
        )
    name = "stream_lapse_alerts"
    options = {"output": tmp_path / "job", "files_per_batch": 1}
    expected = run_sql(SQL_BY_JOB[name], str(tmp_path), ["payments"])
    assert expected.num_rows == 6
    assert_frames_equal(JOBS[name](spark, str(tmp_path), **options), expected)
