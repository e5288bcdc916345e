"""Example-based and property-based tests for building the cohort report from the matrix."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.functions.periods import Grain
from cohortloom.operators.fill import detect_gaps, fill_gaps
from cohortloom.operators.matrix import MATRIX_COLUMNS, add_matrix_measures
from cohortloom.operators.report import cohort_report, report_schema
from cohortloom.operators.running import compute_milestone_rates
from tests.support import collect_sorted_rows

AS_OF = date(2015, 10, 28)
COHORT = date(2015, 9, 21)
HORIZON_AGE = 5

# Payment counts by age for six series with cohort size 10: a is typical, b starts late, c and d
# have payments before their cohort date, e extends past the horizon, and f sorts last.
SERIES = {
    "a": {1: 5, 2: 3, 4: 2},
    "b": {3: 4, 5: 1},
    "c": {0: 1, 1: 6, 2: 2},
    "d": {0: 1, 3: 2},
    "e": {5: 2, 7: 1},
    "f": {1: 7},
}

# Columns: series, age, row type, cumulative payments, then the paid/possible milestones in default
# mode and in legacy mode. `=` means same as default mode; `-` means the row is absent.
EXPECTED = """
a 1 paid  5 5,0,0,0/10,0,0,0     =
a 2 paid  8 5,8,0,0/10,20,0,0    =
a 3 same  8 5,8,8,0/10,20,30,0   =
a 4 paid 10 5,8,8,10/10,20,30,40 =
a 5 old  10 5,8,8,10/10,20,30,40 =
b 3 paid  4 0,0,4,0/10,20,30,0   4,0,0,0/30,0,0,0
b 4 same  4 0,0,4,4/10,20,30,40  4,0,0,4/30,0,0,40
b 5 paid  5 0,0,4,4/10,20,30,40  4,0,0,4/30,0,0,40
c 0 paid  1 0,0,0,0/0,0,0,0      1,0,0,0/0,0,0,0
c 1 paid  7 7,0,0,0/10,0,0,0     7,7,0,0/10,10,0,0
c 2 paid  9 7,9,0,0/10,20,0,0    =
c 3 old   9 7,9,9,0/10,20,30,0   =
c 4 old   9 7,9,9,9/10,20,30,40  =
c 5 old   9 7,9,9,9/10,20,30,40  =
d 0 paid  1 0,0,0,0/0,0,0,0      1,0,0,0/0,0,0,0
d 1 same  1 1,0,0,0/10,0,0,0     =
d 2 same  1 1,1,0,0/10,20,0,0    =
d 3 paid  3 1,1,3,0/10,20,30,0   1,1,3,0/0,20,30,0
d 4 old   3 1,1,3,3/10,20,30,40  1,1,3,3/0,20,30,40
d 5 old   3 1,1,3,3/10,20,30,40  1,1,3,3/0,20,30,40
e 5 paid  2 0,0,0,0/10,20,30,40  2,0,0,0/50,0,0,0
e 6 same  2 0,0,0,0/10,20,30,40  2,0,0,0/50,0,0,0
e 7 paid  3 0,0,0,0/10,20,30,40  2,0,0,0/50,0,0,0
e 8 old   3 -                    2,0,0,0/50,0,0,0
f 1 paid  7 7,0,0,0/10,0,0,0     =
f 2 old   7 7,7,0,0/10,20,0,0    -
f 3 old   7 7,7,7,0/10,20,30,0   -
f 4 old   7 7,7,7,7/10,20,30,40  -
f 5 old   7 7,7,7,7/10,20,30,40  -
"""

MILESTONE_COLUMNS = [
    f"{measure}RT{age}"
    for measure in ("payments", "possiblePayments")
    for age in range(1, 5)
]


def build_matrix(spark, series: dict, size: int = 10, grain: Grain = Grain.WEEK):
    cells = [
        (
            "quiz",
            source,
            COHORT,
            COHORT + timedelta(days=(age - 1) * grain.days),
            size,
            payments,
        )
        for source, payments_by_age in series.items()
        for age, payments in payments_by_age.items()
    ]
    columns = [
        "product",
        "source",
        "cohort",
        "payWeek",
        "originalSubscribers",
        "payments",
    ]
    return add_matrix_measures(spark.createDataFrame(cells, columns), grain)


@pytest.mark.parametrize("legacy", [False, True])
def test_report_matches_worked_example(spark, legacy):
    expected = []
    for source, age, row_type, running_total, default_spec, legacy_spec in map(
        str.split, EXPECTED.strip().splitlines()
    ):
        milestone_spec = legacy_spec if legacy and legacy_spec != "=" else default_spec
        if milestone_spec != "-":
            note = None if row_type == "paid" else f"backfill {row_type} cohort"
            milestones = map(int, milestone_spec.replace("/", ",").split(","))
            expected.append((source, int(age), note, int(running_total), *milestones))

    report = cohort_report(build_matrix(spark, SERIES), AS_OF, legacy=legacy)
    assert (
        collect_sorted_rows(
            report, "source", "weeks", "notes", "paymentsRT", *MILESTONE_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize("grain", Grain)
@pytest.mark.parametrize("legacy", [False, True])
def test_report_matches_declared_schema(spark, grain, legacy):
    report = cohort_report(
        build_matrix(spark, SERIES, grain=grain), AS_OF, grain=grain, legacy=legacy
    )
    assert report.dtypes == list(report_schema(grain).items())


def test_revenue_is_exact_and_uses_configured_price(spark):
    matrix = build_matrix(spark, {"a": {4: 3, 5: 4}})
    revenue_columns = ("revenue", "rps", "revenueRT", "rpsRT")
    assert collect_sorted_rows(cohort_report(matrix, AS_OF), *revenue_columns)[0] == (
        7.2,
        0.72,
        7.2,
        0.72,
    )
    assert collect_sorted_rows(
        cohort_report(matrix, AS_OF, price=Decimal(5)), *revenue_columns
    )[1] == (20, 2, 35, 3.5)


def test_rates_are_null_for_empty_cohort(spark):
    matrix = build_matrix(spark, {"a": {1: 2}}, size=0)
    assert set(collect_sorted_rows(cohort_report(matrix, AS_OF), "rps", "rpsRT")) == {
        (None, None)
    }
    assert collect_sorted_rows(
        compute_milestone_rates(matrix, AS_OF), "paymentPercent1"
    ) == [(None,)]


@pytest.mark.parametrize(("legacy", "third_milestone"), [(False, 8), (True, 0)])
def test_milestones_without_gap_filling(spark, legacy, third_milestone):
    report = cohort_report(
        build_matrix(spark, {"a": SERIES["a"]}), AS_OF, fill=False, legacy=legacy
    )
    assert collect_sorted_rows(report, "weeks", "paymentsRT3") == [
        (1, 0),
        (2, 0),
        (4, third_milestone),
    ]


def test_fills_only_interior_gaps_without_horizon(spark):
    filled_df = fill_gaps(detect_gaps(build_matrix(spark, {"a": {1: 1, 3: 1}}), None))
    assert collect_sorted_rows(filled_df, "weeks", "payments") == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]


@pytest.mark.parametrize(("legacy", "possible"), [(False, 8), (True, 14)])
def test_possible_payments_for_gap_filled_day(spark, legacy, possible):
    matrix = build_matrix(spark, {"a": {1: 1, 3: 1}}, size=7, grain=Grain.DAY)
    report = cohort_report(matrix, AS_OF, grain=Grain.DAY, legacy=legacy)
    assert collect_sorted_rows(report, "weeks", "possiblePayments")[:3] == [
        (1, 7),
        (2, possible),
        (3, 9),
    ]


def test_custom_milestone_ages(spark):
    report = cohort_report(build_matrix(spark, {"a": SERIES["a"]}), AS_OF, ages=(2, 5))
    assert "paymentsRT1" not in report.columns
    assert collect_sorted_rows(report, "weeks", "paymentsRT5", "possiblePaymentsRT5")[
        -1
    ] == (5, 10, 50)


def test_blank_sources_are_relabelled_without_merging_or_reordering(spark):
    sources = ["", "\0\x0b", "\t", " \r\n", "net", "unknown", "\xa0"]
    series = {source: {HORIZON_AGE: i + 1} for i, source in enumerate(sources)}
    report = cohort_report(build_matrix(spark, series), AS_OF, ordered=True).collect()
    assert [row.source for row in report] == [
        *["unknown"] * 4,
        "net",
        "unknown",
        "\xa0",
    ]
    assert [row.paymentsRT for row in report] == [1, 2, 3, 4, 5, 6, 7]


SERIES_STRATEGY = st.dictionaries(
    st.integers(-3, 9), st.integers(1, 10**12), min_size=1
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(SERIES_STRATEGY, min_size=12, max_size=12))
def test_report_invariants_hold_for_generated_series(spark, generated_series):
    series = {
        f"net{i:02}": payments_by_age
        for i, payments_by_age in enumerate(generated_series)
    }
    matrix = build_matrix(spark, series)
    report = cohort_report(matrix, AS_OF, ordered=True).collect()

    cells = [row[: len(MATRIX_COLUMNS)] for row in report if row.notes is None]
    assert cells == collect_sorted_rows(matrix)
    for source, group in groupby(report, lambda row: row.source):
        rows, payments_by_age = list(group), series[source]
        assert [row.weeks for row in rows] == list(
            range(min(payments_by_age), max(*payments_by_age, HORIZON_AGE) + 1)
        )
        assert [row.paymentsRT for row in rows] == list(
            accumulate(row.payments for row in rows)
        )
        assert rows[-1].paymentsRT == sum(payments_by_age.values())
        for age in range(1, 5):
            milestone_total = sum(
                payments
                for payment_age, payments in payments_by_age.items()
                if payment_age <= age
            )
            assert all(
                row[f"paymentsRT{age}"] == milestone_total * (row.weeks >= age)
                for row in rows
            )
