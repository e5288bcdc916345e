-- The weekly matrix by product with one more column, the members who paid in each cell.
-- Spark SQL. It is the default input of report_from_query and a template for queries of one's own.
WITH reported_days AS (
    SELECT cal_date, year_week_start AS week
    FROM calendar_days
    WHERE year_week_start <> trunc(:as_of, 'week')
),

members AS (
    SELECT DISTINCT request_id2, lower(product) AS product, week AS cohort
    FROM subscriptions
    JOIN reported_days ON cal_date = CAST(substartdate AS DATE)
    WHERE status <> -1 AND request_id2 IS NOT NULL AND lower(product) <> '###temp###'
),

-- Counting before the join leaves a few rows per subscription, however often it was charged.
paid_weeks AS (
    SELECT request_id2, week AS payWeek, count(DISTINCT id) AS payments
    FROM payments
    JOIN reported_days ON cal_date = CAST(payment_date AS DATE)
    WHERE status = 2
    GROUP BY request_id2, week
),

sizes AS (
    SELECT product, cohort, count(*) AS size
    FROM members
    GROUP BY product, cohort
),

cells AS (
    SELECT
        product,
        cohort,
        payWeek,
        datediff(payWeek, cohort) DIV 7 + 1 AS age,
        sum(payments) AS payments,
        count(*) AS payingMembers
    FROM members
    JOIN paid_weeks USING (request_id2)
    GROUP BY product, cohort, payWeek
)

SELECT
    'unknown' AS A_W,
    product,
    'source' AS source,
    cohort,
    payWeek,
    size AS originalSubscribers,
    if(age = 1, size, 0) AS subscribers,
    payments,
    if(age = 1, payments, 0) AS payers,
    age AS weeks,
    size * age AS possiblePayments,
    payingMembers
FROM cells
JOIN sizes USING (product, cohort)
