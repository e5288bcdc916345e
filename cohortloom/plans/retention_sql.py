"""Reference SQL for the retention analyses."""

from cohortloom.plans.inputs_sql import AGE, AGE_AT_HORIZON, COMMON_CTES, HORIZON

_RETENTION_RATE_COLUMNS = ", ".join(
    f"""if({AGE_AT_HORIZON} >= {k}, count(DISTINCT request_id2) FILTER ({AGE} = {k})
    / count(DISTINCT request_id2), NULL) AS week_{k}""" for k in range(1, 13)
)

RETENTION_TRIANGLE = f"""{COMMON_CTES}
SELECT product, cohort, count(DISTINCT request_id2) AS members, {_RETENTION_RATE_COLUMNS}
FROM members LEFT JOIN closed USING (request_id2)
WHERE cohort <= {HORIZON} GROUP BY product, cohort"""

WEEKLY_PAYER_MOVEMENTS = f"""{COMMON_CTES},
payers AS (
    SELECT product, request_id2, min(payWeek) AS first_week, list(DISTINCT payWeek) AS paid
    FROM subscribers JOIN closed USING (request_id2) GROUP BY ALL
),
weeks AS (
    SELECT *, unnest(generate_series(first_week, {HORIZON}, INTERVAL 7 DAY))::DATE AS payWeek
    FROM payers
),
flags AS (
    SELECT product, payWeek, payWeek = first_week AS is_first, list_contains(paid, payWeek) AS pays,
        list_contains(paid, payWeek - 7) AS paid_before
    FROM weeks
)
SELECT product, payWeek, count(*) FILTER (pays) AS active, count(*) FILTER (is_first) AS first_time,
    count(*) FILTER (pays AND paid_before) AS retained,
    count(*) FILTER (pays AND NOT paid_before AND NOT is_first) AS returned,
    count(*) FILTER (paid_before AND NOT pays) AS lapsed
FROM flags GROUP BY ALL"""

PAYER_SURVIVAL_CURVE = f"""{COMMON_CTES},
lives AS (
    SELECT request_id2, product, cohort, max({AGE}) AS lifetime,
        max(payWeek) <= DATE '2015-09-21' AS ended
    FROM members JOIN closed USING (request_id2) WHERE payWeek >= cohort GROUP BY ALL
),
steps AS (
    SELECT product, lifetime,
        (SELECT count(*) FROM lives longer
            WHERE longer.product = lives.product AND longer.lifetime >= lives.lifetime) AS at_risk,
        count(*) FILTER (ended) AS churned, count(*) FILTER (NOT ended) AS censored
    FROM lives GROUP BY product, lifetime
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY product ORDER BY lifetime) AS survival
FROM steps"""

TIME_TO_FIRST_PAYMENT = f"""{COMMON_CTES},
starts AS (
    SELECT request_id2, product, cohort, min(substartdate) AS started FROM member_rows GROUP BY ALL
),
waits AS (
    SELECT request_id2, product, cohort,
        min((epoch_us(payment_date) - epoch_us(started)) // 1000000)
            FILTER (payment_date >= started) AS wait
    FROM starts LEFT JOIN successes USING (request_id2) GROUP BY ALL
),
sorted AS (
    SELECT product, cohort, count(*) AS members, count(wait) AS converted,
        list(wait ORDER BY wait NULLS LAST) AS waits
    FROM waits GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[(converted + 1) // 2] AS p50_seconds,
    waits[(9 * converted + 9) // 10] AS p90_seconds
FROM sorted"""

PAYMENT_STREAKS = f"""{COMMON_CTES},
weeks AS (SELECT DISTINCT request_id2, payWeek FROM closed WHERE request_id2 IS NOT NULL),
openings AS (
    SELECT request_id2, payWeek AS first_week FROM weeks
    EXCEPT SELECT request_id2, payWeek + 7 FROM weeks
),
streaks AS (
    SELECT closed.request_id2, first_week, max(payWeek) AS last_week,
        count(DISTINCT payWeek) AS weeks, count(*) AS payments
    FROM closed ASOF JOIN openings
        ON closed.request_id2 = openings.request_id2 AND payWeek >= first_week
    GROUP BY ALL
)
SELECT *, (first_week - lag(last_week) OVER (PARTITION BY request_id2 ORDER BY first_week)) // 7 - 1
    AS pause_before
FROM streaks"""
