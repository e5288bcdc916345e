"""Reference SQL for the streaming subscription tables after all input has been processed."""

from cohortloom.plans.inputs_sql import COMMON_CTES

STREAM_FIRST_WEEK_CONVERSION = f"""{COMMON_CTES}
SELECT signups.request_id2, product, substartdate, count(DISTINCT id) AS payments,
    min(payment_date) AS first_paid_at
FROM signups LEFT JOIN successes ON successes.request_id2 = signups.request_id2
    AND payment_date >= substartdate AND payment_date < substartdate + INTERVAL 168 HOUR
WHERE substartdate IS NOT NULL GROUP BY ALL"""

STREAM_LAPSE_ALERTS = """
SELECT request_id2, payment_date AS last_paid_at, payment_date + INTERVAL 336 HOUR AS lapsed_at,
    lead(payment_date) OVER (PARTITION BY request_id2 ORDER BY payment_date) AS resumed_at
FROM (
    SELECT DISTINCT request_id2, payment_date FROM payments
    WHERE status = 2 AND request_id2 IS NOT NULL AND payment_date < TIMESTAMP '2015-10-29'
)
QUALIFY coalesce(resumed_at, TIMESTAMP '2015-10-29') > lapsed_at"""
