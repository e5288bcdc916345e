"""Reference SQL for the incremental matrix merge: recompute both snapshots and compare them."""

from cohortloom.plans.inputs_sql import COMMON_CTES, HORIZON, OPEN_WEEK


def _matrix_snapshot_sql(arrived_before: str, open_week: str) -> str:
    return f"""
    WITH known AS (FROM member_rows WHERE recorded_at < TIMESTAMP '{arrived_before}')
    SELECT product, cohort, payWeek, size, count(DISTINCT id) AS payments
    FROM known JOIN successes USING (request_id2)
    JOIN (SELECT product, cohort, count(DISTINCT request_id2) AS size FROM known GROUP BY ALL)
        USING (product, cohort)
    WHERE paid_recorded_at < TIMESTAMP '{arrived_before}' AND {open_week} NOT IN (cohort, payWeek)
    GROUP BY ALL"""


INCREMENTAL_MATRIX_MERGE = f"""{COMMON_CTES}
SELECT product, cohort, payWeek, later.size AS originalSubscribers, later.payments, CASE
    WHEN earlier.size IS NULL THEN 'inserted'
    WHEN earlier.size = later.size AND earlier.payments = later.payments THEN 'unchanged'
    ELSE 'updated' END AS merge_action
FROM ({_matrix_snapshot_sql("infinity", OPEN_WEEK)}) later
LEFT JOIN ({_matrix_snapshot_sql("2015-10-22", HORIZON)}) earlier USING (product, cohort, payWeek)"""
