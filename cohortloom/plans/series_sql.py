"""Reference SQL for the series and cell diagnostics."""

from cohortloom.plans.inputs_sql import COMMON_CTES, HORIZON, OPEN_WEEK
from cohortloom.plans.matrices_sql import (
    DAILY_MEMBERS,
    WEEKLY_MATRIX_BY_CHANNEL,
    WEEKLY_MATRIX_BY_SOURCE,
    matrix,
)
from cohortloom.plans.reports_sql import WEEKLY_REPORT_EXPORT, WEEKLY_REPORT_LEGACY

_CELLS_CTE = f"WITH cells AS ({WEEKLY_MATRIX_BY_SOURCE})"

_RATE_COLUMNS = ", ".join(
    f"""if(cohort + {7 * (k - 1)} > {HORIZON} AND cohort + {7 * (k - 1)} > max(payWeek), 0,
    sum(if(weeks <= {k}, payments, 0)) / (originalSubscribers * {k})) AS paymentPercent{k}"""
    for k in (1, 2, 3, 4)
)

MILESTONE_PAYMENT_RATES = f"""{_CELLS_CTE}
SELECT product, source, cohort, originalSubscribers, {_RATE_COLUMNS}
FROM cells GROUP BY product, source, cohort, originalSubscribers"""

PRE_COHORT_SERIES = f"""{_CELLS_CTE}
SELECT product, source, cohort, min(payWeek) AS payWeek, min(weeks) AS weeks,
    (sum(payments) FILTER (cells.weeks < 1))::BIGINT AS earlyPayments
FROM cells GROUP BY ALL HAVING min(cells.weeks) < 1"""

FIRST_PERIOD_ANOMALIES = f"""{_CELLS_CTE}
SELECT product, source, cohort, sum(payers)::BIGINT AS payments, NOT bool_or(weeks = 1) AS filler,
    (sum(cells.payments) FILTER (weeks <= 1))::BIGINT AS paymentsRT
FROM cells GROUP BY product, source, cohort
HAVING min(weeks) < 1 AND (max(weeks) >= 1 OR cohort <= {HORIZON})"""

STALLED_SERIES = f"""{_CELLS_CTE},
followed AS (
    SELECT product, source, cohort, payWeek AS lastPaidWeek,
        lead(payWeek) OVER (PARTITION BY product, source, cohort ORDER BY payWeek) AS resumed
    FROM cells
)
SELECT * EXCLUDE (resumed), coalesce(resumed - 7, {HORIZON}) AS filledTo,
    (filledTo - lastPaidWeek) // 7 AS missingWeeks,
    if(resumed IS NULL, 'backfill old cohort', 'backfill same cohort') AS notes
FROM followed WHERE filledTo > lastPaidWeek"""

MIXED_CHANNEL_CELLS = f"""{COMMON_CTES}
SELECT product, source, cohort, payWeek, count(DISTINCT id) AS payments,
    count(DISTINCT id) FILTER (A_W = 'Affiliate') AS affiliatePayments,
    count(DISTINCT id) FILTER (A_W = 'Webmaster') AS webmasterPayments
FROM deal_members JOIN reported USING (request_id2) WHERE cohort <> {OPEN_WEEK}
GROUP BY ALL HAVING count(DISTINCT A_W) = 2"""

UNREPORTED_COHORTS = f"""{COMMON_CTES}
SELECT product, source, cohort, count(DISTINCT request_id2) AS members,
    if(count(id) = 0, 'never_paid', 'no_first_week') AS reason, min(payWeek) AS first_paid_week
FROM source_members LEFT JOIN reported USING (request_id2) WHERE cohort <> {OPEN_WEEK}
GROUP BY product, source, cohort HAVING count(*) FILTER (payWeek = cohort) = 0"""

LEGACY_REPORT_DIFFERENCES = f"""
WITH reports AS (
    SELECT true AS is_legacy, 1 AS "row", * FROM ({WEEKLY_REPORT_LEGACY})
    UNION ALL
    SELECT false, 1, * FROM ({WEEKLY_REPORT_EXPORT})
),
figures AS (UNPIVOT reports ON COLUMNS('^row$|RT[1-4]$') INTO NAME figure VALUE amount)
SELECT product, cohort, payWeek, figure, sum(if(is_legacy, amount, 0))::BIGINT AS legacy,
    sum(if(is_legacy, 0, amount))::BIGINT AS corrected
FROM figures GROUP BY product, cohort, payWeek, figure
HAVING legacy <> corrected AND (count(*) = 2 OR figure = 'row')"""


def _warnings_sql(report_name: str, matrix_sql: str, step_days: int) -> str:
    return f"""FROM (
WITH paid AS ({matrix_sql}),
spans AS (
    SELECT product, source, cohort, min(payWeek) AS first_paid,
        greatest(max(payWeek), {HORIZON}) AS covered_to, bool_or(payWeek = cohort) AS paid_at_once
    FROM paid GROUP BY ALL
),
runs AS (
    SELECT *, lead(payWeek) OVER (PARTITION BY product, source, cohort ORDER BY payWeek) AS resumed
    FROM paid
),
found AS (
    SELECT if(resumed IS NULL, 'stalled', 'gap') AS warning, product, source, cohort, payWeek,
        coalesce(resumed - {step_days}, {HORIZON}) AS filledTo
    FROM runs WHERE filledTo > payWeek
    UNION ALL
    SELECT 'pre_cohort', product, source, cohort, first_paid, NULL
    FROM spans WHERE first_paid < cohort
    UNION ALL
    SELECT if(paid_at_once, 'first_period_paid', 'first_period_filled'), product, source, cohort,
        cohort, NULL
    FROM spans WHERE first_paid < cohort AND cohort <= covered_to
)
SELECT '{report_name}' AS report, * EXCLUDE (filledTo), (payWeek - cohort) // {step_days} + 1 AS weeks,
    filledTo, (filledTo - payWeek) // {step_days} AS missingPeriods
FROM found)"""


REPORT_WARNING_LOG = f"""{_warnings_sql("daily", matrix(DAILY_MEMBERS, daily=True), 1)}
UNION ALL {_warnings_sql("channel", WEEKLY_MATRIX_BY_CHANNEL, 7)}"""
