"""The definitions that the SQL statements of all jobs share.

The statements are written for DuckDB and for reading, not for speed: they join raw rows and count
distinct ids, where the jobs aggregate first. They hold at the jobs' default options.
"""

OPEN_WEEK = "DATE '2015-10-26'"
HORIZON = "DATE '2015-10-19'"

COMMON_CTES = f"""
WITH RECURSIVE
signups AS (
    SELECT request_id2, lower(product) AS product, substartdate, recorded_at
    FROM subscriptions
    WHERE status <> -1 AND request_id2 IS NOT NULL AND lower(product) <> '###temp###'
),
member_rows AS (
    SELECT signups.*, year_week_start AS cohort
    FROM signups JOIN calendar_days ON cal_date = substartdate::DATE
),
members AS (SELECT DISTINCT request_id2, product, cohort FROM member_rows),
subscribers AS (SELECT DISTINCT request_id2, product FROM signups),
declared AS (
    SELECT DISTINCT request_id2, lower(source) AS source
    FROM signup_transactions WHERE source IS NOT NULL
),
source_members AS (SELECT * FROM members JOIN declared USING (request_id2)),
daily_members AS (
    SELECT DISTINCT request_id2, product, source, substartdate::DATE AS cohort
    FROM signups JOIN declared USING (request_id2) WHERE substartdate IS NOT NULL
),
reached AS (
    SELECT DISTINCT request_id2, deal.id AS deal_id, lower(deal.source) AS source, payout,
        if(affiliate = 1, 'Affiliate', 'Webmaster') AS A_W
    FROM signup_transactions
    JOIN entrances visit ON visit.id = vid
    JOIN traffic_rates deal ON deal.id = trafficrateid
),
deal_members AS (SELECT * FROM members JOIN reached USING (request_id2) WHERE source IS NOT NULL),
attempts AS (
    SELECT DISTINCT payments.*, year_week_start AS payWeek
    FROM payments LEFT JOIN calendar_days ON cal_date = payment_date::DATE
),
successes AS (
    SELECT id, request_id2, payment_date, recorded_at AS paid_recorded_at, payWeek
    FROM attempts WHERE status = 2
),
reported AS (SELECT * FROM successes WHERE payWeek <> {OPEN_WEEK}),
closed AS (SELECT * FROM successes WHERE payWeek <= {HORIZON})"""

# A cohort's age in weeks: in a row's pay week, and in the last complete week.
AGE = "((payWeek - cohort) // 7 + 1)"
AGE_AT_HORIZON = f"(({HORIZON} - cohort) // 7 + 1)"
