"""Reference SQL for the state projection, computed over all member-weeks."""

from cohortloom.models.curves_sql import MEMBER_WEEKS
from cohortloom.plans.inputs_sql import HORIZON

PAYER_STATE_PROJECTION = f"""{MEMBER_WEEKS},
states AS (
    SELECT product, payWeek,
        CASE WHEN bool_or(status = 2) THEN 'paid' WHEN count(id) > 0 THEN 'failing'
            ELSE 'silent' END AS state,
        lead(state) OVER (PARTITION BY request_id2, product, cohort ORDER BY payWeek) AS next_state
    FROM member_weeks LEFT JOIN attempts USING (request_id2, payWeek)
    GROUP BY request_id2, product, cohort, payWeek
),
chances AS (
    SELECT product, state, next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY product, state) AS chance
    FROM states WHERE next_state IS NOT NULL GROUP BY product, state, next_state
),
projected AS (
    SELECT product, 0 AS weeks_ahead, state, count(*)::DOUBLE AS expected
    FROM states WHERE payWeek = {HORIZON} GROUP BY product, state
    UNION ALL
    SELECT product, weeks_ahead + 1, coalesce(next_state, state),
        sum(expected * coalesce(chance, 1))
    FROM projected LEFT JOIN chances USING (product, state) WHERE weeks_ahead < 26 GROUP BY 1, 2, 3
)
SELECT product, weeks_ahead, sum(if(state = 'paid', expected, 0)) AS paid,
    sum(if(state = 'failing', expected, 0)) AS failing,
    sum(if(state = 'silent', expected, 0)) AS silent
FROM projected GROUP BY ALL"""
