"""Reference SQL for the exact values used to validate the estimates and samples."""

from cohortloom.plans.inputs_sql import COMMON_CTES, HORIZON, OPEN_WEEK

EXACT_PAYER_MATRIX = f"""{COMMON_CTES}
SELECT product, source, cohort, payWeek, count(DISTINCT request_id2) AS payers, count(*) AS payments
FROM source_members JOIN reported USING (request_id2) WHERE cohort <> {OPEN_WEEK} GROUP BY ALL"""

EXACT_ROLLING_PAYERS = f"""{COMMON_CTES},
paid AS (
    SELECT DISTINCT product, request_id2, payWeek AS paid_in
    FROM subscribers JOIN closed USING (request_id2)
)
SELECT product, payWeek, count(DISTINCT request_id2) FILTER (paid_in = payWeek) AS payers_1w,
    count(DISTINCT request_id2) FILTER (payWeek - paid_in < 4 * 7) AS payers_4w,
    count(DISTINCT request_id2) FILTER (payWeek - paid_in < 13 * 7) AS payers_13w
FROM (SELECT DISTINCT product, paid_in AS payWeek FROM paid) JOIN paid USING (product)
WHERE paid_in <= payWeek GROUP BY product, payWeek"""

ALL_PAYMENT_GAPS = f"""{COMMON_CTES}
SELECT product, (epoch_us(payment_date) - lag(epoch_us(payment_date))
    OVER (PARTITION BY request_id2, product ORDER BY payment_date)) // 1000000 AS gap
FROM subscribers JOIN closed USING (request_id2) QUALIFY gap IS NOT NULL"""

ROWS_PER_SUBSCRIPTION_AND_WEEK = """
SELECT year_week_start AS payWeek, request_id2,
    (sum(count(*)) OVER (PARTITION BY year_week_start))::BIGINT AS week_rows, count(*) AS own_rows
FROM payments JOIN calendar_days ON cal_date = payment_date::DATE
WHERE request_id2 IS NOT NULL GROUP BY year_week_start, request_id2"""

SAMPLED_POPULATION = f"""{COMMON_CTES}
SELECT product, cohort, request_id2, count(*) OVER (PARTITION BY product, cohort) AS members,
    count(id) AS payments
FROM members LEFT JOIN closed USING (request_id2)
WHERE cohort <= {HORIZON} GROUP BY product, cohort, request_id2"""
