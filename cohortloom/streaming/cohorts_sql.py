"""Reference SQL for the streaming cohort tables once all input has been processed."""

from cohortloom.plans.inputs_sql import (
    AGE,
    AGE_AT_HORIZON,
    COMMON_CTES,
    HORIZON,
    OPEN_WEEK,
)
from cohortloom.plans.matrices_sql import WEEKLY_MATRIX_BY_PRODUCT
from cohortloom.plans.sizes_sql import COHORT_SIZES_BY_PRODUCT

STREAM_COHORT_SIZES = COHORT_SIZES_BY_PRODUCT
STREAM_WEEKLY_MATRIX = WEEKLY_MATRIX_BY_PRODUCT

_LATEST_WEEK_SUBQUERY = """(
    SELECT max(year_week_start) FROM calendar_days WHERE cal_date IN (
        SELECT recorded_at::DATE FROM subscriptions UNION SELECT recorded_at::DATE FROM payments)
)"""

STREAM_MATRIX_WITH_LATE_SIGNUPS = f"""
SELECT *, {_LATEST_WEEK_SUBQUERY} AS open_week
FROM ({WEEKLY_MATRIX_BY_PRODUCT.replace(OPEN_WEEK, f"coalesce({_LATEST_WEEK_SUBQUERY}, 'infinity')")})"""

_MILESTONE_COLUMNS = ", ".join(
    f"if({AGE_AT_HORIZON} < {k}, 0, count(*) FILTER ({AGE} <= {k})) AS paymentsRT{k}"
    for k in (1, 2, 3, 4)
)

STREAM_COHORT_MILESTONES = f"""{COMMON_CTES}
SELECT product, source, cohort, count(DISTINCT request_id2) AS originalSubscribers,
    count(id) AS paymentsRT, {_MILESTONE_COLUMNS},
    (2.4 * paymentsRT)::DOUBLE / originalSubscribers AS rpsRT
FROM source_members LEFT JOIN closed USING (request_id2) WHERE cohort <= {HORIZON}
GROUP BY product, source, cohort HAVING count(id) > 0"""
