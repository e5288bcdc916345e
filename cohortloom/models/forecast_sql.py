"""Reference SQL for the actual payer counts in the forecast weeks."""

from cohortloom.plans.inputs_sql import COMMON_CTES, HORIZON

ACTUAL_PAYERS = f"""{COMMON_CTES},
paid AS (SELECT product, request_id2, payWeek FROM subscribers JOIN closed USING (request_id2)),
wanted AS (
    SELECT product,
        unnest(generate_series(DATE '2015-09-28', {HORIZON}, INTERVAL 7 DAY))::DATE AS payWeek
    FROM (SELECT DISTINCT product FROM paid WHERE payWeek < DATE '2015-09-28')
)
SELECT product, payWeek, count(DISTINCT request_id2) AS actual
FROM wanted LEFT JOIN paid USING (product, payWeek) GROUP BY ALL"""
