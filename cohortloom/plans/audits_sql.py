"""Reference SQL for the data quality audits."""

from cohortloom.plans.inputs_sql import COMMON_CTES, OPEN_WEEK

VALIDATE_SUBSCRIPTIONS = """
SELECT request_id2, product, substartdate, status, recorded_at, CASE
    WHEN request_id2 IS NULL THEN 'no_id'
    WHEN status IS NULL THEN 'no_status'
    WHEN status = -1 THEN 'invalid_status'
    WHEN product IS NULL THEN 'no_product'
    WHEN lower(product) = '###temp###' THEN 'placeholder'
    WHEN substartdate IS NULL THEN 'no_start'
    WHEN cal_date IS NULL THEN 'outside_calendar' END AS reason
FROM subscriptions LEFT JOIN calendar_days ON cal_date = substartdate::DATE
WHERE reason IS NOT NULL"""

PAYMENT_RECONCILIATION = f"""{COMMON_CTES},
outcomes AS (
    SELECT id, request_id2, recorded_at::DATE AS arrival_day, CASE
        WHEN status IS DISTINCT FROM 2 THEN 'not_successful'
        WHEN payWeek IS NULL THEN 'no_week'
        WHEN payWeek = {OPEN_WEEK} THEN 'open_week'
        WHEN (request_id2 IN (SELECT request_id2 FROM subscriptions)) IS NOT TRUE
            THEN 'no_subscription'
        WHEN request_id2 NOT IN (SELECT request_id2 FROM members) THEN 'no_member'
        WHEN request_id2 NOT IN (SELECT request_id2 FROM members WHERE cohort <> {OPEN_WEEK})
            THEN 'open_cohort'
        ELSE 'counted' END AS outcome,
        (SELECT count(*) FROM payments WHERE payments.id = attempts.id) AS deliveries,
        (SELECT count(*) FROM members
            WHERE members.request_id2 = attempts.request_id2 AND cohort <> {OPEN_WEEK}) AS pairs
    FROM attempts
)
SELECT arrival_day, outcome, count(*) AS payments, sum(deliveries)::BIGINT AS delivered_rows,
    sum(if(outcome = 'counted', pairs, 0))::BIGINT AS report_payments
FROM outcomes GROUP BY ALL"""

ATTRIBUTION_COVERAGE = f"""{COMMON_CTES}
SELECT product, cohort, count(DISTINCT m.request_id2) AS members,
    count(DISTINCT step.request_id2) AS with_transaction,
    count(DISTINCT m.request_id2) FILTER (step.source IS NOT NULL) AS with_declared_source,
    count(DISTINCT m.request_id2) FILTER (visit.id IS NOT NULL) AS with_visit,
    count(DISTINCT m.request_id2) FILTER (deal.id IS NOT NULL) AS with_deal,
    count(DISTINCT m.request_id2) FILTER (deal.source IS NOT NULL) AS with_tracked_source
FROM members m
LEFT JOIN signup_transactions step ON step.request_id2 = m.request_id2
LEFT JOIN entrances visit ON visit.id = vid
LEFT JOIN traffic_rates deal ON deal.id = trafficrateid
GROUP BY ALL"""

SOURCE_MISMATCH = """
WITH pairs AS (
    SELECT lower(step.source) AS declared_source, lower(deal.source) AS tracked_source,
        count(DISTINCT request_id2) AS signups
    FROM signup_transactions step
    JOIN entrances visit ON visit.id = vid
    JOIN traffic_rates deal ON deal.id = trafficrateid
    WHERE request_id2 IS NOT NULL AND step.source IS NOT NULL AND deal.source IS NOT NULL
    GROUP BY ALL
)
SELECT *, declared_source = tracked_source AS agrees,
    signups / sum(signups) OVER (PARTITION BY tracked_source) AS share
FROM pairs"""

MULTIPLY_COUNTED_SUBSCRIPTIONS = f"""{COMMON_CTES}
SELECT request_id2, count(DISTINCT (product, cohort)) AS cohorts, count(DISTINCT id) AS payments,
    count(*) - count(DISTINCT id) AS excess_payments,
    (2.4 * excess_payments)::DOUBLE AS excess_revenue
FROM members JOIN reported USING (request_id2) WHERE cohort <> {OPEN_WEEK}
GROUP BY request_id2 HAVING cohorts > 1"""
