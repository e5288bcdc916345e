"""Tests that bucketing, Bloom filters and file pruning reduce work without changing results."""

from datetime import date, timedelta
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortloom.operators import bloom
from cohortloom.operators.bloom import bloom_prefilter
from cohortloom.plans import (
    billing,
    billing_sql,
    close,
    close_sql,
    matrices,
    matrices_sql,
)
from cohortloom.plans.layout import bucket_tables, index_file_spans
from cohortloom.sources import buckets
from cohortloom.sources.tables import Namespace
from tests.extracts import HOT_ID, at, append_table_file, write_extract, write_rows
from tests.support import (
    Stopped,
    assert_frames_equal,
    collect_sorted_rows,
    run_sql,
    corrupt_parquet_files,
    get_plan_nodes_above_scan,
    inject_failure,
)

TODAY = at("2015-10-28")


@pytest.fixture
def as_if_large(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1_000)


@pytest.fixture(scope="module")
def bucketed(spark, awkward) -> Namespace:
    """Bucket the edge-case dataset, rerunning the job after an injected failure."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        inject_failure(patch, buckets, "write_buckets", call=2)
        bucket_tables(spark, awkward, into="laid_out", buckets=3)
    row_counts = bucket_tables(spark, awkward, into="laid_out", buckets=8)
    assert (
        row_counts.filter(
            "table_name = 'payments' AND rows_apart > row_count / 2"
        ).count()
        == 1
    )
    return Namespace("laid_out")


@pytest.mark.parametrize("attribution", ["none", "declared"])
def test_regular_keys_join_without_shuffle_and_hot_key_stays_salted(
    spark, bucketed, as_if_large, attribution
):
    matrix = matrices.payment_matrix(spark, bucketed, attribution=attribution)
    for table in ("payments", "subscriptions"):
        plan_nodes = get_plan_nodes_above_scan(matrix, f"{table}_bucketed")
        join_indices = [
            i
            for i in range(plan_nodes.index("Union"))
            if plan_nodes[i] == "SortMergeJoin"
        ]
        assert "Exchange" not in plan_nodes[: max(join_indices)]
    assert (
        spark.table("laid_out.payments_bucketed")
        .filter(f"request_id2 = {HOT_ID}")
        .isEmpty()
    )
    assert "_salt" in matrix._jdf.queryExecution().executedPlan().toString()


def test_jobs_on_bucketed_tables_match_reference_sql(
    spark, awkward, bucketed, as_if_large
):
    for job, reference_sql in (
        (matrices.daily_matrix_by_source, matrices_sql.DAILY_MATRIX_BY_SOURCE),
        (close.collated_close_run, close_sql.COLLATED_CLOSE_RUN),
        (billing.double_charges, billing_sql.DOUBLE_CHARGES),
    ):
        assert_frames_equal(job(spark, bucketed), run_sql(reference_sql, awkward))


def test_bucketing_refuses_to_overwrite_unrelated_or_source_schema(
    spark, awkward, bucketed
):
    for source, target_schema in ((awkward, "default"), (bucketed, bucketed.name)):
        with pytest.raises(ValueError, match="not an earlier layout"):
            bucket_tables(spark, source, into=target_schema)


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large, kind
):
    df = spark.range(200_000).select(F.nullif("id", F.lit(7)).cast(kind).alias("key"))
    keys_df = df.filter("key IS NULL OR CAST(key AS BIGINT) % 10 = 0")
    filtered_df = bloom_prefilter(
        df, "key", keys_df.union(keys_df).toDF("other"), "other"
    )
    assert (
        keys_df.dropna().exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < 20_000 + 0.01 * 180_000
    )
    assert "Exchange" not in get_plan_nodes_above_scan(filtered_df, "Range")
    assert bloom_prefilter(df, "key", df.limit(0)).isEmpty()


def test_bloom_filter_is_skipped_for_too_many_keys_or_mismatched_types(
    spark, as_if_large, monkeypatch
):
    df = spark.range(5_000)
    assert bloom_prefilter(df, "id", df.select(F.col("id").cast("int"))) is df
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 8)
    assert bloom_prefilter(df, "id", df) is df


@pytest.mark.parametrize("attribution", ["declared", "tracked"])
def test_allowlists_filter_large_tables_before_shuffle(
    spark, awkward, as_if_large, attribution
):
    allowlists = {"products": ["Moon_Tips"], "sources": ["ADLORVIX", "ñet"]}
    matrix = matrices.payment_matrix(
        spark, awkward, attribution=attribution, **allowlists
    )
    plan_nodes = get_plan_nodes_above_scan(matrix, "payments.parquet")
    assert plan_nodes[: plan_nodes.index("Exchange")].count("BroadcastHashJoin") == 2
    unfiltered_sql = matrices_sql.WEEKLY_MATRIX_BY_CHANNEL
    unfiltered_sql = (
        matrices_sql.WEEKLY_MATRIX_BY_SOURCE
        if attribution == "declared"
        else unfiltered_sql
    )
    reference_sql = f"FROM ({unfiltered_sql}) WHERE product = 'moon_tips' AND source IN ('adlorvix', 'ñet')"
    assert_frames_equal(matrix, run_sql(reference_sql, awkward))


def test_visits_without_signup_are_dropped_before_shuffle(spark, awkward, as_if_large):
    matrix = matrices.weekly_matrix_by_channel(spark, awkward)
    plan_nodes = get_plan_nodes_above_scan(matrix, "entrances.parquet")
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Exchange")
    assert_frames_equal(matrix, run_sql(matrices_sql.WEEKLY_MATRIX_BY_CHANNEL, awkward))


@pytest.fixture
def weekly_files(tmp_path) -> str:
    """Write five weekly files per fact table under a path with special characters.

    Every file also contains null and outlier dates.
    """
    data = write_extract(tmp_path / "100% of the data")
    for week in range(5):
        week_start = at("2015-09-07") + timedelta(weeks=week)
        timestamps = [week_start, None, at("1970-01-01"), at("2037-05-05")]
        append_table_file(
            data,
            "subscriptions",
            [(week, "quiz", ts, 1, week_start) for ts in timestamps],
        )
        append_table_file(
            data,
            "payments",
            [
                (10 * week + i, week, ts, 2, week_start)
                for i, ts in enumerate(timestamps)
            ],
        )
    return data


def test_prunes_files_outside_date_bounds(spark, weekly_files, tmp_path):
    index_path = f"{tmp_path}/spans"
    start_date = date(2015, 9, 28)
    refresh_index = partial(
        index_file_spans, spark, weekly_files, file_spans=index_path
    )
    date_bounds = {"subscribed_from": start_date, "paid_from": start_date}
    run_payment_matrix = partial(
        matrices.payment_matrix, spark, weekly_files, **date_bounds
    )
    index_rows = collect_sorted_rows(
        refresh_index().filter("table_name = 'payments'"), "week", "row_count", "files"
    )
    regular_weeks = [
        (date(2015, 9, 7) + timedelta(weeks=week), 1, 1) for week in range(5)
    ]
    assert index_rows == [
        (date(1969, 12, 29), 5, 5),
        *regular_weeks,
        (date(2037, 5, 4), 5, 5),
        (None, 5, 5),
    ]

    payments_dir = tmp_path / "100% of the data/payments.parquet"
    assert corrupt_parquet_files(payments_dir.parent, "[ps][au]*", "part-00[12]") == 4
    # Make the index stale by overwriting one indexed file and adding a new one.
    write_rows(
        payments_dir / "part-003.parquet",
        "payments",
        [(98, 3, at("2015-10-06"), 2, TODAY)],
    )
    append_table_file(weekly_files, "payments", [(99, 3, at("2015-10-13"), 2, TODAY)])
    expected = [
        (start_date, 1),
        (start_date, 2),
        (start_date, 3),
        (date(2015, 10, 5), 1),
    ]
    assert (
        collect_sorted_rows(
            run_payment_matrix(file_spans=index_path), "cohort", "weeks"
        )
        == expected
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        run_payment_matrix().collect()
    assert refresh_index().agg(F.sum("row_count")).first()[0] == 40 - 4 + 2
    assert (
        collect_sorted_rows(
            run_payment_matrix(file_spans=index_path), "cohort", "weeks"
        )
        == expected
    )
