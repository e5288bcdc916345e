"""Reference SQL for the streaming charge tables once all input has been processed."""

STREAM_PAYMENT_LANDING = """
SELECT DISTINCT id, request_id2, payment_date, status, recorded_at, payment_date::DATE AS pay_day
FROM payments WHERE request_id2 IS NOT NULL AND payment_date IS NOT NULL AND status IS NOT NULL"""

STREAM_HOURLY_CHARGE_HEALTH = """
SELECT date_trunc('hour', payment_date) AS hour_start, count(DISTINCT id) AS attempts,
    count(DISTINCT id) FILTER (status = 2) AS successes, successes / attempts AS success_rate,
    (2.4 * successes)::DOUBLE AS revenue, attempts >= 10 AND 10 * successes < attempts AS alarm
FROM payments WHERE payment_date IS NOT NULL GROUP BY hour_start"""
