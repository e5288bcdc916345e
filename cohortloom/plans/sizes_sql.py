"""SQL equivalents of the cohort size tables and their audits."""

from cohortloom.plans.inputs_sql import COMMON_CTES
from cohortloom.plans.matrices_sql import DAILY_MEMBERS, SOURCE_MEMBERS, matrix


def _sizes(members_relation: str) -> str:
    return f"""{COMMON_CTES}
SELECT product, cohort, source, count(DISTINCT request_id2) AS subscribers
FROM {members_relation} GROUP BY ALL"""


COHORT_SIZES_BY_PRODUCT = _sizes("(SELECT *, 'source' AS source FROM members)")
COHORT_SIZES_BY_SOURCE = _sizes("source_members")
COHORT_SIZES_DAILY = _sizes("daily_members")
COHORT_SIZES_TRACKED = _sizes("deal_members")

REFRESH_COHORT_SIZES = f"""
SELECT product, cohort, source, subscribers FROM stored_cohort_sizes
WHERE cohort IS NULL OR cohort < DATE '2015-09-21'
UNION ALL
FROM ({COHORT_SIZES_BY_PRODUCT}) WHERE cohort >= DATE '2015-09-21'"""


def _refreshed_matrix_sql(kind: str, sizes_sql: str, members_sql: str) -> str:
    seed_sql = sizes_sql.replace(
        "FROM subscriptions",
        "FROM (FROM subscriptions WHERE recorded_at < DATE '2015-09-28')",
    )
    refreshed_sql = f"""
SELECT product, source, cohort, subscribers AS size FROM (
    FROM ({seed_sql}) WHERE cohort < DATE '2015-09-21'
    UNION ALL FROM ({sizes_sql}) WHERE cohort >= DATE '2015-09-21')"""
    return f"SELECT '{kind}' AS size_table, * FROM ({matrix(members_sql, kind == 'daily', refreshed_sql)})"


CATALOG_SIZES_RUN = " UNION ALL ".join(
    [
        _refreshed_matrix_sql("declared", COHORT_SIZES_BY_SOURCE, SOURCE_MEMBERS),
        _refreshed_matrix_sql("daily", COHORT_SIZES_DAILY, DAILY_MEMBERS),
        _refreshed_matrix_sql("tracked", COHORT_SIZES_TRACKED, "FROM deal_members"),
    ]
)

COHORT_SIZE_OVERCOUNT = f"""{COMMON_CTES}
SELECT product, cohort, count(*) AS members, count(*) FILTER (n = 0) AS unattributed,
    count(*) FILTER (n >= 2) AS multi_source, sum(n)::BIGINT AS summed_size,
    (sum(n) - count(*))::BIGINT AS overcount
FROM (
    SELECT request_id2, product, cohort, count(source) AS n
    FROM members LEFT JOIN declared USING (request_id2) GROUP BY ALL
)
GROUP BY ALL"""

STORED_SIZE_DRIFT = f"""{COMMON_CTES},
sides AS (
    SELECT lower(product) AS product, cohort, true AS is_stored, subscribers AS figure
    FROM stored_cohort_sizes WHERE product IS NOT NULL AND cohort IS NOT NULL
    UNION ALL
    SELECT product, cohort, false, 0 FROM members
),
counted AS (
    SELECT product, cohort, count(*) FILTER (is_stored) AS stored_rows,
        coalesce(sum(figure), 0)::BIGINT AS stored_size, count(*) FILTER (NOT is_stored) AS members
    FROM sides GROUP BY ALL
)
SELECT *, CASE WHEN stored_rows = 0 THEN 'missing' WHEN members = 0 THEN 'orphan'
    WHEN stored_size <> members THEN 'differs' ELSE 'agrees' END AS verdict
FROM counted"""
