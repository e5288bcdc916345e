"""Small edge-case tests for each analysis, with hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest

from cohortloom.jobs import JOBS
from tests.extracts import at, write_extract
from tests.support import collect_sorted_rows


class Case(NamedTuple):
    """Input tables and expected output rows for a job. Dates are given as MM-DD in 2015."""

    tables: dict
    columns: str
    rows: list[tuple]
    where: str = "true"
    options: dict = {}


def extract(
    starts: dict = {}, paid: dict = {}, failed: dict = {}, sources: dict = {}
) -> dict:
    """Build single-product input tables from each id's start, charges and declared sources."""
    attempts = [
        (request_id, at(f"2015-{time}"), status)
        for status, times_by_id in ((2, paid), (1, failed))
        for request_id, times in times_by_id.items()
        for time in times.split(", ")
    ]
    return {
        "subscriptions": [
            (n, "Quiz", at(f"2015-{start}"), 1) for n, start in starts.items()
        ],
        # Duplicate every attempt to simulate redelivery.
        "payments": [
            (payment_id, *attempt) for payment_id, attempt in enumerate(attempts)
        ]
        * 2,
        "signup_transactions": [
            (n, n, name) for n, names in sources.items() for name in names
        ],
    }


# Ids 1 to 3 are attributed to deals 1 to 3; id 4 has no deal.
PURCHASE_TABLES = extract(
    dict.fromkeys([1, 2, 3, 4], "09-07"),
    {1: "09-07, 09-21", 2: "09-07, 10-05", 4: "09-01"},
    sources=dict.fromkeys([1, 2, 3], "x"),
) | {
    "entrances": [(1, 1), (2, 2), (3, 3), (9, 1)],
    "traffic_rates": [
        (1, "a", 1, Decimal("4.80")),
        (2, "b", 1, Decimal("4.81")),
        (3, "c", None, None),
        (4, "d", 0, None),
    ],
}

# Id 1 has two deals from the same source and pays before its start, id 2 has one deal, and id 3
# references a deleted deal. Id 4 has an unknown visit, and id 5 has no sign-up transaction.
TRACKED = extract(
    dict.fromkeys([1, 2, 3, 4, 5], "10-05"), {1: "10-03, 10-18", 2: "10-18"}
) | {
    "signup_transactions": [
        (1, 1, "A"),
        (1, 2, "b"),
        (2, 2, "a"),
        (3, 3, None),
        (4, 9, "c"),
    ],
    "entrances": [(1, 1), (2, 2), (3, 7)],
    "traffic_rates": [(1, "a", 1), (2, "A", None)],
    "stored_cohort_sizes": [
        ("QUIZ", date(2015, 10, 5), "a", 5),
        ("quiz", date(2015, 10, 5), None, None),
        ("quiz ", date(2015, 10, 5), "a", 1),
    ],
}

# Ids 1 and 2 started on 14 September, but id 2's sign-up and one payment arrived on 22 October.
LATE_ARRIVING_TABLES = {
    "subscriptions": [
        (1, "quiz", at("2015-09-14"), 1, at("2015-09-14 23:59")),
        (2, "quiz", at("2015-09-14"), 1, at("2015-10-22")),
        (3, "quiz", at("2015-09-21"), 1, at("2015-10-21 23:59")),
    ],
    "payments": [
        (1, 1, at("2015-09-15"), 2, at("2015-10-22")),
        *[(2, 2, at("2015-09-15"), 2, at("2015-09-14"))] * 2,
        (3, 3, at("2015-09-21"), 2, at("2015-09-21")),
    ],
    "signup_transactions": [(n, 1, "x") for n in (1, 2, 3)],
    "entrances": [(1, 1)],
    "traffic_rates": [(1, "y", 1)],
}

CASES = {
    "report_warning_log": Case(
        TRACKED,
        "report warning payWeek weeks filledTo missingPeriods",
        [
            ("channel", "first_period_filled", "10-05", 1, None, None),
            ("channel", "gap", "09-28", 0, "10-05", 1),
            ("channel", "pre_cohort", "09-28", 0, None, None),
            ("channel", "stalled", "10-12", 2, "10-19", 1),
            ("daily", "first_period_filled", "10-05", 1, None, None),
            ("daily", "gap", "10-03", -1, "10-17", 14),
            ("daily", "pre_cohort", "10-03", -1, None, None),
            ("daily", "stalled", "10-18", 14, "10-19", 1),
        ],
        "source = 'a'",
    ),
    "cohort_size_overcount": Case(
        TRACKED,
        "members unattributed multi_source summed_size overcount",
        [(5, 2, 1, 4, -1)],
    ),
    "stored_size_drift": Case(
        TRACKED,
        "product stored_rows stored_size members verdict",
        [("quiz", 2, 5, 5, "agrees"), ("quiz ", 1, 1, 0, "orphan")],
    ),
    "mixed_channel_cells": Case(
        TRACKED,
        "payWeek payments affiliatePayments webmasterPayments",
        [("09-28", 1, 1, 1), ("10-12", 2, 1, 2)],
    ),
    "unreported_cohorts": Case(
        TRACKED,
        "source members reason first_paid_week",
        [
            ("a", 2, "no_first_week", "09-28"),
            ("b", 1, "no_first_week", "09-28"),
            ("c", 1, "never_paid", None),
        ],
    ),
    "attribution_coverage": Case(
        TRACKED,
        "members with_transaction with_declared_source with_visit with_deal with_tracked_source",
        [(5, 4, 3, 3, 2, 2)],
    ),
    "source_mismatch": Case(
        TRACKED,
        "declared_source tracked_source signups agrees share",
        [("a", "a", 2, True, 2 / 3), ("b", "a", 1, False, 1 / 3)],
    ),
    "catalog_sizes_run": Case(
        LATE_ARRIVING_TABLES,
        "size_table cohort originalSubscribers payments possiblePayments",
        [
            ("daily", "09-14", 1, 2, 8 / 7),
            ("daily", "09-21", 1, 1, 1),
            ("declared", "09-14", 1, 2, 1),
            ("declared", "09-21", 1, 1, 1),
            ("tracked", "09-14", 1, 2, 1),
            ("tracked", "09-21", 1, 1, 1),
        ],
    ),
    "report_restatements": Case(
        LATE_ARRIVING_TABLES,
        "cohort members_before members_after payments_before payments_after rps_before rps_after",
        [("09-14", 1, 2, 0, 2, 0, 2.4)],
    ),
    "late_arrival_profile": Case(
        LATE_ARRIVING_TABLES,
        "days_late row_count cumulative_share",
        [(-1, 1, 1 / 3), (0, 1, 2 / 3), (37, 1, 1)],
        "table_name = 'payments'",
    ),
    "legacy_report_differences": Case(
        extract({1: "10-05"}, {1: "10-12"}),
        "payWeek figure legacy corrected",
        [
            ("10-12", "paymentsRT1", 1, 0),
            ("10-12", "paymentsRT2", 0, 1),
            ("10-12", "possiblePaymentsRT1", 2, 1),
            ("10-12", "possiblePaymentsRT2", 0, 2),
            ("10-19", "row", 0, 1),
        ],
    ),
    "multiply_counted_subscriptions": Case(
        extract(paid={1: "10-06, 10-13, 10-27", 2: "10-06"})
        | {
            "subscriptions": [
                (request_id, product, at(f"2015-10-{day}"), 1)
                for request_id, product, day in [
                    (1, "a", "05"),
                    (1, "b", "05"),
                    (1, "a", "12"),
                ]
                + [(2, "a", "05"), (2, "A", "06"), (2, "a", "26")]
            ]
        },
        "request_id2 cohorts payments excess_payments excess_revenue",
        [(1, 3, 2, 4, 9.6)],
    ),
    "payment_curve_by_age": Case(
        extract(
            {1: "10-12", 2: "10-19"},
            {1: "10-05, 10-19, 10-26", 2: "10-20"},
            sources={1: "x", 2: "x"},
        ),
        "age members payments payment_rate cumulative_rps",
        [(1, 2, 1, 0.5, 2.4), (2, 1, 1, 1, 4.8)],
    ),
    "cohort_quality_alerts": Case(
        extract(
            {n: ("08-03", "09-28", "10-05")[n // 10] for n in range(29)},
            dict.fromkeys(range(5), "08-04") | {10: "09-28"},
            sources=dict.fromkeys(range(29), "x"),
        ),
        "cohort members first_week_payers baseline_rate alert",
        [
            ("08-03", 10, 5, None, False),
            ("09-28", 10, 1, 0.5, True),
            ("10-05", 9, 0, 0.1, False),
        ],
    ),
    "subscription_value_table": Case(
        extract(
            {1: "10-12", 2: "10-26"}, {1: "10-05, 10-06, 10-25, 10-26"}, {1: "10-13"}
        ),
        "request_id2 attempts payments paid_weeks revenue first_paid_at last_paid_at",
        [(1, 4, 3, 2, 7.2, "10-05", "10-25"), (2, 0, 0, 0, 0, None, None)],
    ),
    "double_charges": Case(
        extract(paid={1: "06-01, 06-02, 06-02 23:59:59.999999", 2: "06-01, 06-01"}),
        "id previous_id gap_seconds",
        [(2, 1, 86_399), (4, 3, 0)],
    ),
    "retry_recovery": Case(
        extract(
            paid={1: "06-05", 2: "06-03 00:00:00.000001"},
            failed={1: "06-01, 06-03, 06-06", 2: "06-01"},
        ),
        "try_number attempts successes success_rate revenue",
        [(1, 4, 1, 0.25, 2.4), (2, 1, 0, 0, 0), (3, 1, 1, 1, 2.4)],
    ),
    "charge_success_trend": Case(
        extract({1: "06-01"}, {1: "10-20, 10-29"}, {1: "10-21"}),
        "pay_day attempts success_rate trailing_rate",
        [("10-26", 0, None, 0.5), ("10-27", 0, None, 0), ("10-28", 0, None, None)],
        "pay_day >= '2015-10-26'",
    ),
    "payer_survival_curve": Case(
        extract(
            dict.fromkeys([1, 2, 3, 4], "09-14"),
            {1: "09-14", 2: "09-27 23:59", 3: "09-28, 10-26", 4: "09-13"},
        ),
        "lifetime at_risk churned censored survival",
        [(1, 3, 1, 0, 2 / 3), (2, 2, 1, 0, 1 / 3), (3, 1, 0, 1, 1 / 3)],
    ),
    "retention_triangle": Case(
        extract(
            {1: "10-05", 2: "10-11 23:59", 3: "10-26"},
            {1: "10-05, 10-06, 10-25, 10-26"},
        ),
        "cohort members week_1 week_2 week_3 week_4",
        [("10-05", 2, 0.5, 0, 0.5, None)],
    ),
    "weekly_payer_movements": Case(
        extract({1: "06-01", 2: "06-01"}, {1: "09-28, 10-05", 2: "09-28, 10-19"}),
        "payWeek active first_time retained returned lapsed",
        [
            ("09-28", 2, 2, 0, 0, 0),
            ("10-05", 1, 0, 1, 0, 1),
            ("10-12", 0, 0, 0, 0, 1),
            ("10-19", 1, 0, 0, 1, 0),
        ],
    ),
    "payment_streaks": Case(
        extract(paid={1: "06-07 23:59, 06-08, 06-09, 06-22, 10-26"}),
        "first_week last_week weeks payments pause_before",
        [("06-01", "06-08", 2, 3, None), ("06-22", "06-22", 1, 1, 1)],
    ),
    "time_to_first_payment": Case(
        extract(
            dict.fromkeys([1, 2, 3], "06-02"),
            {1: "06-02", 2: "06-01, 06-02 00:01:00.9", 3: "06-01"},
        ),
        "members converted p50_seconds p90_seconds",
        [(3, 2, 0, 60)],
    ),
    "source_payback": Case(
        PURCHASE_TABLES,
        "source cost revenue payback_age",
        [("a", 4.8, 4.8, 3), ("b", 4.81, 4.8, None), ("c", 0, 0, 1)],
    ),
    "channel_comparison": Case(
        PURCHASE_TABLES,
        "A_W members paying_members payments payment_rate rps",
        [
            ("Affiliate", 2, 2, 3, 3 / 8, 3.6),
            ("Webmaster", 1, 0, 0, 0, 0),
            ("unknown", 1, 1, 1, 0.25, 2.4),
        ],
    ),
    "deal_conversion_funnel": Case(
        PURCHASE_TABLES,
        "deal_id visits signups paying revenue_per_visit",
        [(1, 2, 1, 1, 2.4), (2, 1, 1, 1, 4.8), (3, 1, 1, 0, 0), (4, 0, 0, 0, None)],
    ),
    "source_quality_ranking": Case(
        extract(
            {1: "09-28", 2: "09-28", 3: "09-28", 4: "10-05"},
            {1: "10-25", 2: "09-01", 4: "10-05"},
            sources={1: "zéb", 2: "Z", 3: "a", 4: "c"},
        ),
        "place source members payment_rate",
        [(1, "z", 2, 0.25), (2, "b", 1, 0.25), (3, "é", 1, 0.25), (4, "a", 1, 0)],
        options={"min_members": 1},
    ),
    "source_mix_shift": Case(
        extract(
            {1: "06-01", 2: "06-01", 3: "06-08", 4: "06-08", 5: "06-22"},
            {1: "06-01", 2: "06-01, 06-08, 06-29", 3: "06-08, 06-15, 06-22"},
            sources={1: "a", 2: "b", 3: "a", 4: "c", 5: "b"},
        ),
        "cohort source_members payment_rate previous_rate same_mix_rate",
        [
            ("06-01", 2, 3 / 8, None, None),
            ("06-08", 2, 3 / 8, 3 / 8, 5 / 8),
            ("06-22", 1, 0, None, None),
        ],
    ),
    "revenue_rollup": Case(
        extract(
            dict.fromkeys([1, 2, 3], "06-01"),
            {1: "06-01, 06-08", 2: "06-08", 3: "06-01"},
            sources={1: "ab", 2: "b"},
        ),
        "source payments paying_ids revenue",
        [("a", 2, 1, 4.8), ("b", 3, 2, 7.2), (None, 3, 2, 7.2)],
        "product IS NULL AND payWeek IS NULL",
    ),
    "split_source_revenue": Case(
        extract(
            dict.fromkeys([1, 2, 3], "06-01"),
            {1: "05-01, 06-08"},
            sources={1: "ab", 2: "b"},
        ),
        "source members revenue rps",
        [("a", 0.5, 2.4, 4.8), ("b", 1.5, 2.4, 1.6), (None, 1, 0, 0)],
    ),
    "revenue_concentration": Case(
        extract(
            dict.fromkeys([1, 2, 3], "06-01"), {1: "06-01, 06-08, 06-15", 2: "06-01"}
        ),
        "subscribers payments top_tenth_share gini",
        [(3, 4, 0.75, 0.5)],
    ),
    # The older cohorts paid nothing at age 1, so that factor's denominator is 0. The next factor is 3.
    "cohort_revenue_projection": Case(
        extract(
            {1: "10-05", 2: "10-12", 3: "10-19"},
            {1: "10-12, 10-19, 10-20", 3: "10-19, 10-20"},
        ),
        "cohort age payments projected_payments projected_rps",
        [("10-05", 3, 3, 3, 7.2), ("10-12", 2, 0, 0, 0), ("10-19", 1, 2, 6, 14.4)],
    ),
    "milestone_payment_rates": Case(
        extract(
            dict.fromkeys([1, 2, 3], "10-12"),
            {1: "10-05, 10-12, 10-13, 10-26", 3: "11-02"},
            sources={1: "a", 2: "a", 3: "b"},
        ),
        "source paymentPercent1 paymentPercent2 paymentPercent3 paymentPercent4",
        [("a", 1.5, 0.75, 0, 0), ("b", 0, 0, 0, 0.25)],
    ),
    # Of the three transitions from the paid state, two stay in paid and one goes to failing.
    "payer_state_projection": Case(
        extract(
            {1: "10-05", 2: "10-12"},
            {1: "10-05, 10-12, 10-19", 2: "10-12"},
            {2: "10-19"},
        ),
        "weeks_ahead paid failing silent",
        [(0, 1, 1, 0), (1, 2 / 3, 4 / 3, 0), (2, 4 / 9, 14 / 9, 0)],
        "weeks_ahead < 3",
    ),
}


def plain(value):
    if isinstance(value, date):
        return f"{value:%m-%d}"
    return round(float(value), 9) if isinstance(value, float | Decimal) else value


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory) -> dict:
    def run_case(name: str) -> list[tuple]:
        case = CASES[name]
        result = JOBS[name](
            spark, write_extract(base_dir / name, **case.tables), **case.options
        )
        return collect_sorted_rows(result.filter(case.where), *case.columns.split())

    base_dir = tmp_path_factory.mktemp("by_hand")
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(outcomes, name):
    actual = outcomes[name].result()
    expected = CASES[name].rows
    assert [list(map(plain, row)) for row in actual] == [
        list(map(plain, row)) for row in expected
    ]
