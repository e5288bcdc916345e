"""Reference SQL for the reports, which joins the matrix cells to a date spine per series."""

from cohortloom.plans import matrices_sql
from cohortloom.plans.inputs_sql import HORIZON

AGES = (1, 2, 3, 4)

# The last period of a series, in default and legacy mode.
SERIES_END = "greatest(last_paid, {horizon})"
LEGACY_SERIES_END = """CASE
    WHEN row_number() OVER (ORDER BY product DESC, source DESC, cohort DESC) = 1 THEN last_paid
    WHEN last_paid > {horizon} THEN last_paid + {step}
    ELSE {horizon} END"""

# Predicates for the rows that update each milestone in legacy mode.
LEGACY_MILESTONE_CONDITIONS = {
    1: "is_first OR weeks = 1",
    2: "NOT is_first AND (weeks = 2 OR (weeks = 1 AND notes IS NULL))",
    3: "NOT is_first AND weeks = 3",
    4: "NOT is_first AND weeks = 4",
}


def _milestone_columns_sql(daily: bool, legacy: bool) -> str:
    def forward_fill_sql(column: str, condition: str) -> str:
        return f"coalesce(arg_max({column}, weeks) FILTER ({condition}) OVER so_far, 0)"

    if legacy:
        payments = {
            k: forward_fill_sql("running", LEGACY_MILESTONE_CONDITIONS[k]) for k in AGES
        }
        possible_payments = {
            k: forward_fill_sql("possiblePayments", LEGACY_MILESTONE_CONDITIONS[k])
            for k in AGES
        }
        possible_from_cells = forward_fill_sql(
            "possiblePayments", "is_first OR (weeks = 1 AND notes IS NULL)"
        )
        possible_payments[1] = (
            f"if(cell_age < 1, {possible_payments[1]}, {possible_from_cells})"
        )
    else:
        cumulative_template = "if(weeks >= {0}, sum(if(weeks <= {0}, payments, 0)) OVER so_far, 0)::BIGINT"
        payments = {k: cumulative_template.format(k) for k in AGES}
        billing_periods = {k: f"({k} + 6) / 7" if daily else k for k in AGES}
        possible_payments = {
            k: f"if(weeks >= {k}, originalSubscribers * {billing_periods[k]}, 0)"
            for k in AGES
        }
    return ", ".join(
        [f"{payments[k]} AS paymentsRT{k}" for k in AGES]
        + [f"{possible_payments[k]} AS possiblePaymentsRT{k}" for k in AGES]
    )


def report(
    matrix_sql: str,
    daily: bool = False,
    fill: bool = True,
    legacy: bool = False,
    horizon: str = HORIZON,
) -> str:
    """Build the report query over the cells returned by `matrix_sql`."""
    step_days = 1 if daily else 7
    series_end = (LEGACY_SERIES_END if legacy else SERIES_END).format(
        horizon=horizon, step=step_days
    )
    billing_periods = "(age + 6) / 7" if daily and not legacy else "age"
    return rf"""
WITH matrix AS ({matrix_sql}),
spans AS (
    SELECT product, source, cohort, min(payWeek) AS first_paid, max(payWeek) AS last_paid
    FROM matrix GROUP BY ALL
),
spine AS (
    SELECT *, unnest(generate_series(first_paid, series_end, INTERVAL {step_days} DAY))::DATE AS period
    FROM (SELECT *, {series_end} AS series_end FROM spans)
),
joined AS (
    SELECT matrix.*, period, period = payWeek AS is_cell, period = first_paid AS is_first,
        period < last_paid AS is_inside, (period - spine.cohort) // {step_days} + 1 AS age
    FROM spine ASOF JOIN matrix ON spine.product = matrix.product AND spine.source = matrix.source
        AND spine.cohort = matrix.cohort AND period >= payWeek
),
filled AS (
    SELECT * EXCLUDE (period, is_cell, is_inside, age) REPLACE (
            period AS payWeek, age AS weeks, if(is_cell, subscribers, 0) AS subscribers,
            if(is_cell, payments, 0) AS payments, if(is_cell, payers, 0) AS payers,
            if(is_cell, possiblePayments, originalSubscribers * {billing_periods}) AS possiblePayments),
        joined.weeks AS cell_age,
        CASE WHEN is_cell THEN NULL WHEN is_inside THEN 'backfill same cohort'
            ELSE 'backfill old cohort' END AS notes
    FROM joined WHERE is_cell OR {fill}
),
summed AS (
    SELECT *, (sum(payments) OVER (PARTITION BY product, source, cohort ORDER BY payWeek))::BIGINT
        AS running
    FROM filled
)
SELECT * EXCLUDE (is_first, cell_age, notes, running) REPLACE (
        if(regexp_full_match(summed.source, '[ \t\n\r\x00\x0b]*'), 'unknown', summed.source)
        AS source),
    (2.4 * payments)::DOUBLE AS revenue, revenue / nullif(originalSubscribers, 0) AS rps,
    running AS paymentsRT, possiblePayments AS possiblePaymentsRT, {_milestone_columns_sql(daily, legacy)},
    (2.4 * running)::DOUBLE AS revenueRT, revenueRT / nullif(originalSubscribers, 0) AS rpsRT, notes
FROM summed
WINDOW so_far AS (PARTITION BY product, summed.source, cohort ORDER BY payWeek)"""


WEEKLY_REPORT_EXPORT = report(matrices_sql.WEEKLY_MATRIX_BY_PRODUCT)
WEEKLY_REPORT_BY_SOURCE = report(matrices_sql.WEEKLY_MATRIX_BY_SOURCE)
WEEKLY_REPORT_BY_CHANNEL = report(matrices_sql.WEEKLY_MATRIX_BY_CHANNEL)
WEEKLY_REPORT_SINCE = report(f"""FROM ({matrices_sql.WEEKLY_MATRIX_BY_PRODUCT})
    WHERE cohort >= DATE '2015-01-19' AND payWeek >= DATE '2015-01-26'""")
WEEKLY_REPORT_LEGACY = report(matrices_sql.WEEKLY_MATRIX_BY_PRODUCT, legacy=True)
DAILY_REPORT_BY_SOURCE = report(matrices_sql.DAILY_MATRIX_BY_SOURCE, daily=True)
DAILY_REPORT_UNFILLED = report(
    matrices_sql.matrix(matrices_sql.DAILY_MEMBERS, daily=True), daily=True, fill=False
)
DAILY_REPORT_LEGACY = report(
    matrices_sql.DAILY_MATRIX_BY_SOURCE, daily=True, legacy=True
)
