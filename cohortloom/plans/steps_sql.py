"""SQL equivalents of the weekly report's intermediate steps."""

from cohortloom.operators.matrix import MATRIX_COLUMNS
from cohortloom.plans.inputs_sql import AGE, COMMON_CTES, HORIZON, OPEN_WEEK
from cohortloom.plans.matrices_sql import (
    PRODUCT_MEMBERS,
    WEEKLY_MATRIX_BY_PRODUCT,
    matrix,
)
from cohortloom.plans.reports_sql import WEEKLY_REPORT_EXPORT

SCAN_TABLE = "SELECT request_id2, product, substartdate, status FROM subscriptions"
SCAN_QUERY = matrix(PRODUCT_MEMBERS, extra=", paying AS payingMembers")

COUNTED_SUBSCRIPTIONS = """
SELECT request_id2, lower(product) AS product, substartdate, status FROM subscriptions
WHERE status <> -1 AND request_id2 IS NOT NULL AND lower(product) <> '###temp###'"""

COUNTED_PAYMENTS = f"""{COMMON_CTES}
SELECT id, request_id2, payment_date, payWeek FROM reported WHERE request_id2 IS NOT NULL"""

WEEKLY_MEMBERS = f"{COMMON_CTES} FROM members"
MEMBERS_BY_SOURCE = f"{COMMON_CTES} FROM source_members"

MEMBERS_BY_CHANNEL = f"""{COMMON_CTES}
SELECT request_id2, product, cohort, source, min(A_W) AS A_W FROM deal_members GROUP BY ALL"""

MEMBER_PAYMENTS = f"""{COMMON_CTES}
SELECT request_id2, product, cohort, payWeek, {AGE} AS age, count(*) AS payments
FROM members JOIN reported USING (request_id2) WHERE cohort <> {OPEN_WEEK} GROUP BY ALL"""

SERIES_GAPS = f"""
SELECT product, source, cohort, payWeek, lag(payWeek) OVER along IS NULL AS starts_series,
    greatest(0, (lead(payWeek - 7, 1, {HORIZON}) OVER along - payWeek) // 7) AS missing_weeks
FROM ({WEEKLY_MATRIX_BY_PRODUCT})
WINDOW along AS (PARTITION BY product, cohort ORDER BY payWeek)"""

FILLED_MATRIX = (
    f"SELECT {', '.join(MATRIX_COLUMNS)}, notes FROM ({WEEKLY_REPORT_EXPORT})"
)
