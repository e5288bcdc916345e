"""Reference SQL for the rows that the predictive models score and their actual outcomes."""

from cohortloom.plans.inputs_sql import AGE, COMMON_CTES

EARLY_VALUE_OUTCOMES = f"""{COMMON_CTES}
SELECT request_id2, product, cohort,
    count(DISTINCT payWeek) FILTER ({AGE} BETWEEN 5 AND 12) AS paid_weeks
FROM members LEFT JOIN closed USING (request_id2) WHERE cohort <= DATE '2015-08-03' GROUP BY ALL"""

LAPSE_OUTCOMES = f"""{COMMON_CTES}
SELECT request_id2, product,
    NOT bool_or(payment_date::DATE - DATE '2015-09-28' BETWEEN 0 AND 27) AS lapsed
FROM subscribers JOIN successes USING (request_id2) GROUP BY ALL
HAVING bool_or(DATE '2015-09-28' - payment_date::DATE BETWEEN 1 AND 28)"""

CHARGE_OUTCOMES = """
SELECT DISTINCT id, status IS NOT DISTINCT FROM 2 AS succeeded
FROM payments
WHERE request_id2 IS NOT NULL AND payment_date::DATE BETWEEN '2015-09-28' AND '2015-10-25'"""
