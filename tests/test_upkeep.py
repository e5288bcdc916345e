"""Tests for jobs that persist tables across runs: write scope, idempotency and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortloom.plans import audits, close, lateness_sql
from cohortloom.plans.close_sql import WEEKLY_CLOSE_RUN
from cohortloom.plans.lateness import report_history_backfill
from cohortloom.plans.matrices import payment_matrix, weekly_matrix_by_product
from cohortloom.plans.sizes import refresh_cohort_sizes
from cohortloom.sources import batch_log, partitioned
from cohortloom.sources.batch_log import BatchLog
from cohortloom.sources.partitioned import PartitionedTable
from cohortloom.sources.schemas import SchemaError
from tests.extracts import at, write_extract
from tests.support import (
    Stopped,
    assert_frames_equal,
    read_data_files,
    collect_sorted_rows,
    run_sql,
    inject_failure,
)

WEEKS = [date(2015, 9, 14), date(2015, 9, 21), date(2015, 9, 28)]


def read_partition_files(table_path, partition: str) -> dict[str, bytes]:
    return {
        name: content
        for name, content in read_data_files(table_path).items()
        if partition in name
    }


def test_refresh_recomputes_only_partitions_from_start_week(spark, tmp_path):
    stored_sizes = [("Quiz", WEEKS[0], "net", 9)] * 2 + [("quiz", None, None, None)]
    signups = [(1, "quiz", at("2015-09-21"), 1), (2, "quiz", at("2015-09-29"), 1)]
    extract_path = write_extract(
        tmp_path / "first", subscriptions=signups, stored_cohort_sizes=stored_sizes
    )
    table_path = tmp_path / "sizes"
    assert refresh_cohort_sizes(spark, extract_path, size_table=table_path).count() == 5
    original_files = read_partition_files(table_path, "2015-09-14")

    # The later extract marks the second sign-up as invalid, which leaves its cohort empty.
    signups[1:] = [(2, "quiz", at("2015-09-29"), -1), (3, "QUIZ", at("2015-09-27"), 1)]
    extract_path = write_extract(tmp_path / "later", subscriptions=signups)
    for _ in range(2):
        refreshed_df = refresh_cohort_sizes(
            spark, extract_path, size_table=table_path, start=date(2015, 9, 24)
        )
        assert collect_sorted_rows(refreshed_df) == [
            *stored_sizes[:2],
            ("quiz", WEEKS[1], "source", 2),
            stored_sizes[2],
        ]
    assert (
        original_files
        and read_partition_files(table_path, "2015-09-14") == original_files
    )
    assert spark.read.parquet(str(table_path)).count() == 4


def test_refresh_rejects_directory_not_partitioned_by_cohort(spark, awkward):
    with pytest.raises(ValueError, match="not a table partitioned by cohort"):
        refresh_cohort_sizes(
            spark, awkward, size_table=f"{awkward}/stored_cohort_sizes.parquet"
        )


def test_interrupted_commit_is_completed_on_table_open(spark, tmp_path, monkeypatch):
    def create_df(*rows):
        return spark.createDataFrame(rows, "key int, value string, week date")

    initial_df = create_df(
        (1, "old", WEEKS[0]), (2, "kept", WEEKS[0]), (3, "gone", WEEKS[1])
    )
    table = PartitionedTable(spark, str(tmp_path), initial_df.schema, "week")
    table.commit(initial_df, {"step": 1})
    inject_failure(monkeypatch, PartitionedTable, "_publish")
    with pytest.raises(Stopped):
        updates_df = create_df((1, "new", WEEKS[0]), (4, "added", WEEKS[2]))
        table.upsert(
            updates_df, ["key"], {"step": 2}, withdrawn=initial_df.filter("key = 3")
        )
    for name in read_partition_files(tmp_path, "2015-09-14"):
        (tmp_path / name).write_bytes(b"cut off in the middle")

    table = PartitionedTable(spark, str(tmp_path), initial_df.schema, "week")
    assert collect_sorted_rows(table.read(), "key", "value") == [
        (1, "new"),
        (2, "kept"),
        (4, "added"),
    ]
    assert table.progress == {"step": 2}


def test_weekly_close_recovers_from_failure_at_every_stage(spark, awkward, tmp_path):
    failure_points = [
        (partitioned, "write_note", 1),
        (partitioned, "write_note", 2),
        (close, "save_table", 1),
        (close, "write_delimited", 1),
        (close, "save_table", 3),
    ]
    for failure_point in failure_points:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            inject_failure(patch, *failure_point)
            close.weekly_close_run(spark, awkward, output=tmp_path)
    report_df = close.weekly_close_run(spark, awkward, output=tmp_path)
    assert_frames_equal(report_df, run_sql(WEEKLY_CLOSE_RUN, awkward))

    stalled_df = spark.read.parquet(f"{tmp_path}/warnings/stalled_series")
    pre_cohort_df = spark.read.parquet(f"{tmp_path}/warnings/pre_cohort_series")
    assert (
        stalled_df.agg(F.sum("missingWeeks")).first()[0]
        == report_df.agg(F.count("notes")).first()[0]
    )
    series_keys = ["product", "cohort"]
    assert_frames_equal(
        pre_cohort_df.select(series_keys),
        report_df.filter("weeks < 1").select(series_keys).distinct(),
    )


@pytest.mark.parametrize(
    "tables", [{"payments": [(1, 1)]}, {"stored_cohort_sizes": [("quiz",)]}]
)
def test_weekly_close_writes_nothing_on_schema_error(spark, tmp_path, tables):
    with pytest.raises(SchemaError):
        close.weekly_close_run(
            spark, write_extract(tmp_path, **tables), output=tmp_path / "close"
        )
    assert not (tmp_path / "close").exists()


def test_catalog_size_table_refresh_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    early_ts = at("2015-09-15")
    late_ts = at("2015-10-01")
    extract_path = write_extract(
        tmp_path,
        subscriptions=[
            (1, "quiz", early_ts, 1, early_ts),
            (2, "quiz", early_ts, 1, late_ts),
        ],
        signup_transactions=[(1, 1, "net"), (2, 1, "net")],
        payments=[(1, 2, early_ts, 2, early_ts)],
    )
    options = {"size_table": "catalog:by_source", "attribution": "declared"}
    inject_failure(monkeypatch, partitioned, "write_note", 2)
    with pytest.raises(Stopped):
        refresh_cohort_sizes(
            spark, extract_path, first_known_before=WEEKS[2], **options
        )
    for _ in range(2):
        refresh_cohort_sizes(spark, extract_path, **options)
    assert collect_sorted_rows(spark.table("by_source")) == [
        ("quiz", "net", 1, WEEKS[0])
    ]
    matrix_df = payment_matrix(spark, extract_path, **options)
    assert collect_sorted_rows(matrix_df, "originalSubscribers", "payments") == [(1, 1)]


def test_batch_log_compaction_recovers_from_failure(spark, tmp_path, monkeypatch):
    def create_batch(batch_id: int):
        return spark.sql(f"SELECT {batch_id} AS request_id2, DATE '2015-06-01' AS week")

    def open_log() -> BatchLog:
        return BatchLog(spark, str(tmp_path), create_batch(0).schema, "week")

    monkeypatch.setattr(batch_log, "MOST_BATCHES", 2)
    for batch_id in range(3):
        open_log().write(batch_id, create_batch(batch_id))
    inject_failure(monkeypatch, batch_log, "write_note", 2)
    with pytest.raises(Stopped):
        open_log().write(3, create_batch(3))
    for _ in range(2):
        open_log().write(3, create_batch(3))
    assert collect_sorted_rows(open_log().read(), "request_id2") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert (
        len(read_data_files(tmp_path)) == 2 and open_log().read(through=2).count() == 3
    )


def test_batch_log_computes_each_batch_once(spark, tmp_path):
    udf_call_count = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def get_week(request_id):
        udf_call_count.add(1)
        return WEEKS[request_id]

    batch_df = spark.range(3).select(
        F.col("id").alias("request_id2"), get_week("id").alias("week")
    )
    log = BatchLog(spark, str(tmp_path), batch_df.schema, "week")
    for batch_id in range(2):
        log.write(batch_id, batch_df)
    assert log.read().count() == udf_call_count.value == 6


def test_backfill_adds_missing_runs_and_overwrites_only_requested_partition(
    spark, awkward, tmp_path
):
    expected = run_sql(lateness_sql.REPORT_HISTORY_BACKFILL, awkward)
    report_history_backfill(
        spark, awkward, output=tmp_path, first_run=WEEKS[0], last_run=WEEKS[2]
    )
    initial_files = read_data_files(tmp_path)
    assert_frames_equal(
        report_history_backfill(spark, awkward, output=tmp_path), expected
    )
    backfilled_files = read_data_files(tmp_path)
    assert len(initial_files) == 3 and initial_files.items() < backfilled_files.items()

    replace_options = {"first_run": WEEKS[1], "last_run": WEEKS[1], "replace": True}
    assert_frames_equal(
        report_history_backfill(spark, awkward, output=tmp_path, **replace_options),
        expected,
    )
    changed_files = backfilled_files.keys() ^ read_data_files(tmp_path).keys()
    assert {name.split("/")[0] for name in changed_files} == {"run_date=2015-09-21"}


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward, tmp_path):
    for _ in range(2):
        quarantine_df = audits.validate_subscriptions(spark, awkward, output=tmp_path)
    combined_df = spark.read.parquet(f"{tmp_path}/clean").union(
        quarantine_df.drop("reason")
    )
    assert_frames_equal(combined_df, run_sql("FROM subscriptions", awkward))


def test_reconciliation_totals_match_source_report_and_dropped_rows(
    spark, awkward, tmp_path
):
    reconciliation_df = audits.payment_reconciliation(spark, awkward, output=tmp_path)
    delivered_count, reported_count = reconciliation_df.agg(
        F.sum("delivered_rows"), F.sum("report_payments")
    ).first()
    assert delivered_count == run_sql("FROM payments", awkward).num_rows
    assert (
        reported_count
        == weekly_matrix_by_product(spark, awkward).agg(F.sum("payments")).first()[0]
    )

    expected_by_outcome = reconciliation_df.filter(
        "outcome NOT IN ('counted', 'not_successful')"
    ).groupBy("outcome")
    dropped_by_outcome = spark.read.parquet(str(tmp_path)).groupBy("outcome")
    assert collect_sorted_rows(dropped_by_outcome.count()) == collect_sorted_rows(
        expected_by_outcome.sum("payments")
    )
