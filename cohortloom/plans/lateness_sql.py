"""Reference SQL for the late-data jobs. Each query recomputes every snapshot from scratch."""

from cohortloom.plans.inputs_sql import COMMON_CTES, OPEN_WEEK

REPORT_RESTATEMENTS = f"""{COMMON_CTES},
versions AS (
    SELECT product, cohort,
        count(DISTINCT request_id2) FILTER (recorded_at < DATE '2015-10-22') AS members_before,
        count(DISTINCT request_id2) AS members_after,
        count(DISTINCT id) FILTER (greatest(recorded_at, paid_recorded_at) < DATE '2015-10-22')
            AS payments_before,
        count(DISTINCT id) AS payments_after
    FROM member_rows
    LEFT JOIN (FROM successes WHERE payWeek <= DATE '2015-10-12') USING (request_id2)
    WHERE cohort <= DATE '2015-10-12' GROUP BY ALL
)
SELECT *, (2.4 * payments_before)::DOUBLE / nullif(members_before, 0) AS rps_before,
    (2.4 * payments_after)::DOUBLE / members_after AS rps_after
FROM versions WHERE members_before <> members_after OR payments_before <> payments_after"""

REPORT_HISTORY_BACKFILL = f"""{COMMON_CTES},
runs AS (
    SELECT unnest(generate_series(DATE '2014-12-08', {OPEN_WEEK}, INTERVAL 7 DAY))::DATE AS run_date
)
SELECT run_date, product, cohort, count(DISTINCT request_id2) AS originalSubscribers,
    count(DISTINCT id) FILTER (paid_recorded_at < run_date AND payWeek < run_date) AS paymentsRT,
    (2.4 * paymentsRT)::DOUBLE / originalSubscribers AS rpsRT
FROM member_rows LEFT JOIN successes USING (request_id2)
JOIN runs ON recorded_at < run_date AND cohort < run_date
GROUP BY run_date, product, cohort"""

LATE_ARRIVAL_PROFILE = """
WITH delays AS (
    SELECT 'subscriptions' AS table_name, recorded_at::DATE - substartdate::DATE AS days_late
    FROM (SELECT DISTINCT * FROM subscriptions)
    UNION ALL
    SELECT 'payments', recorded_at::DATE - payment_date::DATE FROM (SELECT DISTINCT * FROM payments)
)
SELECT DISTINCT table_name, days_late,
    count(*) OVER (PARTITION BY table_name, days_late) AS row_count,
    cume_dist() OVER (PARTITION BY table_name ORDER BY days_late) AS cumulative_share
FROM delays WHERE days_late IS NOT NULL"""
