"""SQL equivalents of the traffic analyses."""

from cohortloom.plans.inputs_sql import AGE, AGE_AT_HORIZON, COMMON_CTES, HORIZON

PAYMENT_CURVE_BY_AGE = f"""{COMMON_CTES},
lived AS (SELECT *, unnest(generate_series(1, {AGE_AT_HORIZON})) AS age FROM source_members),
pooled AS (
    SELECT product, source, age, count(DISTINCT (request_id2, cohort)) AS members,
        count(*) FILTER ({AGE} = age) AS payments, count(*) FILTER ({AGE} <= age) AS to_date
    FROM lived LEFT JOIN closed USING (request_id2) GROUP BY ALL
)
SELECT * EXCLUDE (to_date), payments / members AS payment_rate,
    (2.4 * to_date)::DOUBLE / members AS cumulative_rps
FROM pooled"""

SOURCE_QUALITY_RANKING = f"""{COMMON_CTES},
pooled AS (
    SELECT product, source, count(DISTINCT (request_id2, cohort)) AS members,
        count(*) FILTER ({AGE} <= 4) AS payments
    FROM source_members LEFT JOIN closed USING (request_id2)
    WHERE cohort <= DATE '2015-09-28' GROUP BY ALL
)
SELECT product,
    (row_number() OVER (PARTITION BY product ORDER BY payments / members DESC, members DESC, source)
    )::INTEGER AS place,
    source, members, payments, payments / (4 * members) AS payment_rate
FROM pooled WHERE members >= 20 QUALIFY place <= 5"""

SOURCED_TRIALS = f"""{COMMON_CTES}
SELECT request_id2, product, source, cohort, count(*) FILTER ({AGE} <= 4) AS payments
FROM source_members LEFT JOIN closed USING (request_id2)
WHERE cohort <= DATE '2015-09-28' GROUP BY ALL"""

SOURCE_MIX_SHIFT = f"""
WITH rates AS (
    SELECT product, source, cohort, count(*) AS size, avg(payments) / 4 AS rate
    FROM ({SOURCED_TRIALS}) GROUP BY ALL
),
present AS (
    SELECT product, cohort, sum(size)::BIGINT AS source_members,
        sum(size * rate) / sum(size) AS payment_rate
    FROM rates GROUP BY ALL
),
earlier AS (
    SELECT old.product, old.cohort + 7 AS cohort,
        sum(old.size * old.rate) / sum(old.size) AS previous_rate,
        sum(old.size * coalesce(new.rate, old.rate)) / sum(old.size) AS same_mix_rate
    FROM rates old LEFT JOIN rates new
        ON (new.product, new.source, new.cohort) = (old.product, old.source, old.cohort + 7)
    GROUP BY ALL
)
FROM present LEFT JOIN earlier USING (product, cohort)"""

CHANNEL_COMPARISON = f"""{COMMON_CTES},
pooled AS (
    SELECT product, cohort, coalesce(A_W, 'unknown') AS A_W, count(DISTINCT request_id2) AS members,
        count(DISTINCT request_id2) FILTER ({AGE} <= 4) AS paying_members,
        count(DISTINCT id) FILTER ({AGE} <= 4) AS payments
    FROM members LEFT JOIN reached USING (request_id2) LEFT JOIN closed USING (request_id2)
    WHERE cohort <= DATE '2015-09-28' GROUP BY ALL
)
SELECT *, payments / (4 * members) AS payment_rate, (2.4 * payments)::DOUBLE / members AS rps
FROM pooled"""

SOURCE_PAYBACK = f"""{COMMON_CTES},
costs AS (
    SELECT product, source, cohort, count(DISTINCT request_id2) AS members,
        sum(coalesce(payout, 0))::DECIMAL(18, 2) AS cost
    FROM deal_members WHERE cohort <= {HORIZON} GROUP BY ALL
),
earnings AS (
    SELECT product, source, cohort, {AGE} AS paid_at, 2.4 * count(DISTINCT id) AS earned
    FROM deal_members JOIN closed USING (request_id2) GROUP BY ALL
),
by_age AS (
    SELECT product, source, cohort, members, cost, age,
        coalesce(sum(earned) FILTER (paid_at <= age), 0) AS to_date
    FROM (SELECT *, unnest(generate_series(1, {AGE_AT_HORIZON})) AS age FROM costs)
    LEFT JOIN earnings USING (product, source, cohort) GROUP BY ALL
)
SELECT product, source, cohort, members, cost, max(to_date)::DECIMAL(18, 2) AS revenue,
    min(age) FILTER (to_date >= cost) AS payback_age
FROM by_age GROUP BY ALL"""

DEAL_CONVERSION_FUNNEL = f"""{COMMON_CTES},
bought AS (SELECT trafficrateid AS deal_id, count(*) AS visits FROM entrances GROUP BY ALL),
funnel AS (
    SELECT deal.id AS deal_id, lower(deal.source) AS source, coalesce(bought.visits, 0) AS visits,
        count(DISTINCT reached.request_id2) AS signups,
        count(DISTINCT subscribers.request_id2) AS subscribed,
        count(DISTINCT successes.request_id2) AS paying,
        (2.4 * count(DISTINCT successes.id))::DOUBLE AS revenue
    FROM traffic_rates deal
    LEFT JOIN bought ON bought.deal_id = deal.id
    LEFT JOIN reached ON reached.deal_id = deal.id
    LEFT JOIN subscribers ON subscribers.request_id2 = reached.request_id2
    LEFT JOIN successes ON successes.request_id2 = subscribers.request_id2
    GROUP BY ALL
)
SELECT *, revenue / nullif(visits, 0) AS revenue_per_visit FROM funnel"""

COHORT_QUALITY_ALERTS = f"""{COMMON_CTES},
cohorts AS (
    SELECT source, cohort, count(DISTINCT (request_id2, product)) AS members,
        count(DISTINCT (request_id2, product)) FILTER (payWeek = cohort) AS first_week_payers
    FROM source_members LEFT JOIN closed USING (request_id2)
    WHERE cohort <= {HORIZON} GROUP BY source, cohort
),
compared AS (
    SELECT *, (
        SELECT sum(earlier.first_week_payers) / sum(earlier.members) FROM cohorts earlier
        WHERE earlier.source = cohorts.source AND cohorts.cohort - earlier.cohort BETWEEN 7 AND 56
    ) AS baseline_rate
    FROM cohorts
)
SELECT *, (members >= 10 AND first_week_payers < members * baseline_rate
    - 2.326 * sqrt(members * baseline_rate * (1 - baseline_rate))) IS TRUE AS alert
FROM compared"""
