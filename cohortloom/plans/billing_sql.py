"""Reference SQL for the billing analyses, using plain windows partitioned by subscription."""

from cohortloom.plans.inputs_sql import COMMON_CTES

DOUBLE_CHARGES = """
SELECT id, request_id2, payment_date, lag(id) OVER along AS previous_id,
    (epoch_us(payment_date) - lag(epoch_us(payment_date)) OVER along) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT * FROM payments)
WHERE status = 2 AND request_id2 IS NOT NULL AND payment_date IS NOT NULL
WINDOW along AS (PARTITION BY request_id2 ORDER BY payment_date, id)
QUALIFY gap_seconds < 86400"""

RETRY_RECOVERY = """
WITH marked AS (
    SELECT *, (lag(status) OVER along IS DISTINCT FROM 2
        AND payment_date <= lag(payment_date) OVER along + INTERVAL 48 HOUR) IS NOT TRUE AS is_first
    FROM (SELECT DISTINCT * FROM payments)
    WHERE request_id2 IS NOT NULL AND payment_date IS NOT NULL
    WINDOW along AS (PARTITION BY request_id2 ORDER BY payment_date, id)
),
chains AS (
    SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY request_id2 ORDER BY payment_date, id)
        AS charge
    FROM marked
),
tries AS (
    SELECT status, row_number() OVER (PARTITION BY request_id2, charge ORDER BY payment_date, id)
        AS try_number
    FROM chains
)
SELECT try_number, count(*) AS attempts, count(*) FILTER (status = 2) AS successes,
    successes / attempts AS success_rate, (2.4 * successes)::DOUBLE AS revenue
FROM tries GROUP BY try_number"""

CHARGE_SUCCESS_TREND = f"""{COMMON_CTES},
daily AS (
    SELECT product, payment_date::DATE AS tried_on, count(*) AS tried,
        count(*) FILTER (status = 2) AS paid
    FROM subscribers JOIN attempts USING (request_id2)
    WHERE payWeek IS NOT NULL AND payment_date::DATE <= DATE '2015-10-28' GROUP BY ALL
),
spine AS (
    SELECT product,
        unnest(generate_series(min(tried_on), DATE '2015-10-28', INTERVAL 1 DAY))::DATE AS pay_day
    FROM daily GROUP BY product
)
SELECT spine.product, pay_day,
    coalesce(max(tried) FILTER (tried_on = pay_day), 0) AS attempts,
    coalesce(max(paid) FILTER (tried_on = pay_day), 0) AS successes,
    max(paid / tried) FILTER (tried_on = pay_day) AS success_rate,
    sum(paid) / sum(tried) AS trailing_rate
FROM spine LEFT JOIN daily ON daily.product = spine.product AND pay_day - tried_on BETWEEN 0 AND 6
GROUP BY spine.product, pay_day"""
