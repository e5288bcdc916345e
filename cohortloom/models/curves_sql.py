"""Reference SQL for the parts of the curve models that can be computed exactly."""

from cohortloom.plans.inputs_sql import AGE, COMMON_CTES, HORIZON

MEMBER_WEEKS = f"""{COMMON_CTES},
member_weeks AS (
    SELECT *, unnest(generate_series(cohort, {HORIZON}, INTERVAL 7 DAY))::DATE AS payWeek
    FROM members
)"""

PAYERS_PER_COHORT_AND_WEEK = f"""{MEMBER_WEEKS}
SELECT product, cohort, payWeek, count(DISTINCT request_id2) AS members,
    count(DISTINCT request_id2) FILTER (id IS NOT NULL) AS paying_members
FROM member_weeks LEFT JOIN closed USING (request_id2, payWeek) GROUP BY ALL"""

_PAYER_SHARE_COLUMNS = ", ".join(
    f"""count(DISTINCT (request_id2, cohort)) FILTER ({AGE} = {k})
    / count(DISTINCT (request_id2, cohort)) AS share_{k}""" for k in range(1, 9)
)

SOURCE_CURVES = f"""{COMMON_CTES}
SELECT product, source, {_PAYER_SHARE_COLUMNS}
FROM source_members LEFT JOIN closed USING (request_id2) WHERE cohort <= DATE '2015-08-31'
GROUP BY product, source HAVING count(DISTINCT (request_id2, cohort)) >= 10"""
