"""Reference SQL for the revenue analyses."""

from cohortloom.plans.inputs_sql import AGE, AGE_AT_HORIZON, COMMON_CTES, HORIZON

REVENUE_ROLLUP = f"""{COMMON_CTES}
SELECT product, source, payWeek, count(DISTINCT id) AS payments,
    count(DISTINCT request_id2) AS paying_ids, (2.4 * count(DISTINCT id))::DOUBLE AS revenue
FROM source_members JOIN closed USING (request_id2)
GROUP BY CUBE (product, source, payWeek) HAVING count(*) > 0"""

SPLIT_SOURCE_REVENUE = f"""{COMMON_CTES},
weighted AS (
    SELECT product, source, cohort,
        1 / count(*) OVER (PARTITION BY m.request_id2, product, cohort) AS weight,
        (SELECT count(*) FROM closed WHERE closed.request_id2 = m.request_id2) AS paid
    FROM members m LEFT JOIN declared ON declared.request_id2 = m.request_id2
    WHERE cohort <= {HORIZON}
)
SELECT product, source, cohort, sum(weight) AS members, sum(weight * 2.4 * paid) AS revenue,
    sum(weight * 2.4 * paid) / sum(weight) AS rps
FROM weighted GROUP BY ALL"""

COHORT_REVENUE_PROJECTION = f"""{COMMON_CTES},
totals AS (
    SELECT product, cohort, age, count(DISTINCT request_id2) AS members,
        count(*) FILTER ({AGE} <= age) AS payments
    FROM (SELECT *, unnest(generate_series(1, least({AGE_AT_HORIZON}, 26))) AS age FROM members)
    LEFT JOIN closed USING (request_id2) GROUP BY ALL
),
factors AS (
    SELECT this.product, this.age,
        coalesce(sum(next.payments) / nullif(sum(this.payments), 0), 1) AS factor
    FROM totals this JOIN totals next
        ON next.product = this.product AND next.cohort = this.cohort AND next.age = this.age + 1
    GROUP BY ALL
),
projected AS (
    SELECT totals.product, cohort, members, totals.age, payments,
        payments * coalesce(product(factor), 1) AS projected_payments
    FROM totals LEFT JOIN factors ON factors.product = totals.product AND factors.age >= totals.age
    WHERE totals.age = least({AGE_AT_HORIZON}, 26)
    GROUP BY totals.product, cohort, members, totals.age, payments
)
SELECT *, 2.4 * projected_payments / members AS projected_rps FROM projected"""

SUBSCRIPTION_VALUE_TABLE = f"""{COMMON_CTES}
SELECT request_id2, product, cohort, count(id) AS attempts,
    count(*) FILTER (status = 2) AS payments,
    count(DISTINCT payWeek) FILTER (status = 2) AS paid_weeks,
    (2.4 * count(*) FILTER (status = 2))::DOUBLE AS revenue,
    min(payment_date) FILTER (status = 2) AS first_paid_at,
    max(payment_date) FILTER (status = 2) AS last_paid_at
FROM members LEFT JOIN (FROM attempts WHERE payWeek <= {HORIZON}) USING (request_id2)
GROUP BY ALL"""

REVENUE_CONCENTRATION = f"""{COMMON_CTES},
ranked AS (
    SELECT product, count(id) AS paid, count(*) OVER (PARTITION BY product) AS n,
        row_number() OVER (PARTITION BY product ORDER BY count(id) DESC) AS place
    FROM subscribers LEFT JOIN closed USING (request_id2) GROUP BY request_id2, product
)
SELECT product, n AS subscribers, sum(paid)::BIGINT AS payments,
    sum(paid) FILTER (place <= (n + 99) // 100) / nullif(sum(paid), 0) AS top_percent_share,
    sum(paid) FILTER (place <= (n + 9) // 10) / nullif(sum(paid), 0) AS top_tenth_share,
    sum(paid * (n + 1 - 2 * place)) / nullif(n * sum(paid), 0) AS gini
FROM ranked GROUP BY product, n"""
