"""End-to-end tests for the cohort matrix, using a dataset small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortloom.functions.periods import current_week_start, last_complete_week
from cohortloom.operators.charges import get_successes_with_period
from cohortloom.operators.matrix import build_cohort_matrix
from cohortloom.operators.members import get_cohort_members
from cohortloom.plans import matrices
from cohortloom.plans.sizes import cohort_sizes_tracked
from cohortloom.sources.tables import Tables
from tests.extracts import at, write_extract, write_rows
from tests.support import assert_frames_equal, collect_sorted_rows

COHORT = date(2015, 9, 21)
MEASURES = (
    "weeks",
    "originalSubscribers",
    "subscribers",
    "payments",
    "payers",
    "possiblePayments",
)


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    """Write a small extract with seven subscriptions.

    Subscription 1 pays twice in its first week, 2 has two sources, 3 never pays, and 4 to 7
    must be excluded. Arrival times and payouts are omitted because the reports do not need them.
    """
    return write_extract(
        tmp_path_factory.mktemp("example"),
        subscriptions=[
            (1, "Alpha", at("2015-09-21 00:00:00"), 1),
            (2, "alpha", at("2015-09-27 23:59:59"), 0),
            (3, "alpha", at("2015-09-23 12:00:00"), 1),
            (4, "alpha", at("2015-09-22 12:00:00"), -1),
            (5, "alpha", at("2015-09-22 12:00:00"), None),
            (6, "###TEMP###", at("2015-09-22 12:00:00"), 1),
            (7, "alpha", at("2015-10-27 12:00:00"), 1),
        ],
        payments=[
            (10, 1, at("2015-09-21 01:00"), 2),
            (11, 1, at("2015-09-24 01:00"), 2),
            (12, 2, at("2015-09-28 00:00"), 2),
            (13, 2, at("2015-10-05 09:00"), 1),
            (14, 1, at("2015-10-13 09:00"), 2),
            (15, 1, at("2015-10-27 09:00"), 2),
            (16, 4, at("2015-09-22 13:00"), 2),
            (17, 5, at("2015-09-22 13:00"), 2),
            (18, 6, at("2015-09-22 13:00"), 2),
            (19, 7, at("2015-10-27 13:00"), 2),
        ],
        signup_transactions=[
            (1, 100, "NetA"),
            (1, 100, "neta"),
            (2, 100, "neta"),
            (2, 200, "NetB"),
            (3, 200, "netb"),
        ],
        entrances=[(100, 1), (200, 2)],
        traffic_rates=[(1, "AdOne", 1), (2, "AdTwo", None)],
    )


def test_weekly_matrix_by_product(spark, example):
    matrix_df = matrices.weekly_matrix_by_product(spark, example)
    series_key = ("unknown", "alpha", "source", COHORT)
    assert collect_sorted_rows(
        matrix_df, "A_W", "product", "source", "cohort", "payWeek", *MEASURES
    ) == [
        (*series_key, date(2015, 9, 21), 1, 3, 3, 2, 2, 3),
        (*series_key, date(2015, 9, 28), 2, 3, 0, 1, 0, 6),
        (*series_key, date(2015, 10, 12), 4, 3, 0, 1, 0, 12),
    ]


@pytest.mark.parametrize(
    ("job", "first", "second"),
    [
        (matrices.weekly_matrix_by_source, ("unknown", "neta"), ("unknown", "netb")),
        (
            matrices.weekly_matrix_by_channel,
            ("Affiliate", "adone"),
            ("Webmaster", "adtwo"),
        ),
    ],
)
def test_member_is_attributed_to_each_of_its_sources(
    spark, example, job, first, second
):
    assert collect_sorted_rows(job(spark, example), "A_W", "source", *MEASURES) == [
        (*first, 1, 2, 2, 2, 2, 2),
        (*first, 2, 2, 0, 1, 0, 4),
        (*first, 4, 2, 0, 1, 0, 8),
        (*second, 2, 2, 0, 1, 0, 4),
    ]


def test_daily_matrix_includes_current_week_and_prorates_possible_payments(
    spark, example
):
    matrix_df = matrices.daily_matrix_by_source(
        spark, example, products=["ALPHA"], sources=["NETA"]
    )
    assert collect_sorted_rows(matrix_df, "cohort", "weeks", "possiblePayments") == [
        (COHORT, 1, 1.0),
        (COHORT, 4, 10 / 7),
        (COHORT, 23, 29 / 7),
        (COHORT, 37, 43 / 7),
        (date(2015, 9, 27), 2, 8 / 7),
    ]


@pytest.mark.parametrize(
    ("options", "cells"),
    [
        ({"as_of": date(2015, 9, 30), "products": ["beta"]}, []),
        ({"as_of": date(2015, 9, 27)}, [(1, 1, 1)]),
        ({"subscribed_from": date(2015, 9, 23)}, [(2, 2, 1)]),
        ({"paid_from": date(2015, 9, 22)}, [(2, 3, 1), (4, 3, 1)]),
        ({"paid_from": date(2015, 9, 28)}, [(2, 3, 1), (4, 3, 1)]),
        ({"attribution": "tracked", "sources": ["AdTwo"]}, [(2, 2, 1)]),
    ],
)
def test_options_filter_matrix_cells(spark, example, options, cells):
    matrix_df = matrices.payment_matrix(spark, example, **options)
    assert (
        collect_sorted_rows(matrix_df, "weeks", "originalSubscribers", "payments")
        == cells
    )


def test_source_filter_requires_attribution(spark, example):
    with pytest.raises(ValueError, match="attribution"):
        matrices.payment_matrix(spark, example, sources=["neta"])


@pytest.mark.parametrize(
    ("options", "size", "payments"),
    [
        ({"attribution": "declared"}, 12, [2, 1, 1]),
        ({"attribution": "declared", "legacy": True}, 12, [4, 2, 2]),
        ({"legacy": True}, 13, [2, 1, 1]),
    ],
)
def test_cohort_sizes_with_duplicate_keys_are_summed(
    spark, example, tmp_path, options, size, payments
):
    sizes = [
        ("Alpha", COHORT, "NetA", 5),
        ("alpha", COHORT, "neta", 7),
        ("alpha", COHORT, None, 1),
    ]
    write_rows(tmp_path / "sizes.parquet", "stored_cohort_sizes", sizes)
    matrix_df = matrices.payment_matrix(
        spark, example, size_table=str(tmp_path), **options
    )
    cells = collect_sorted_rows(matrix_df, "weeks", "originalSubscribers", "payments")
    assert cells == [
        (age, size, payment_count) for age, payment_count in zip((1, 2, 4), payments)
    ]


def test_precomputed_size_table_produces_same_matrix(spark, awkward, tmp_path):
    cohort_sizes_tracked(spark, awkward, output=tmp_path)
    assert_frames_equal(
        matrices.payment_matrix(
            spark, awkward, attribution="tracked", size_table=str(tmp_path)
        ),
        matrices.weekly_matrix_by_channel(spark, awkward),
    )


def test_weeks_start_on_monday_without_calendar(spark, example):
    tables = Tables(spark, example)

    def build_matrix(calendar_df):
        members_df = get_cohort_members(tables.subscriptions, calendar_df)
        return build_cohort_matrix(
            members_df, get_successes_with_period(tables.payments, calendar_df)
        )

    assert_frames_equal(build_matrix(None), build_matrix(tables.calendar))
    new_year_df = tables.subscriptions.withColumn(
        "substartdate", F.lit(date(2016, 1, 1))
    )
    assert set(collect_sorted_rows(get_cohort_members(new_year_df), "cohort")) == {
        (date(2015, 12, 28),)
    }


@pytest.mark.parametrize(
    "as_of", [date(2015, 10, 26), date(2015, 10, 28), date(2015, 11, 1)]
)
def test_week_boundaries_are_constant_within_a_week(as_of):
    assert current_week_start(as_of) == date(2015, 10, 26)
    assert last_complete_week(as_of) == date(2015, 10, 19)
