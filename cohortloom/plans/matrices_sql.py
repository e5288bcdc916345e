"""Reference SQL for the payment matrices."""

from cohortloom.plans.inputs_sql import AGE, COMMON_CTES, OPEN_WEEK

PRODUCT_MEMBERS = "SELECT *, 'source' AS source, 'unknown' AS A_W FROM members"
SOURCE_MEMBERS = "SELECT *, 'unknown' AS A_W FROM source_members"
DAILY_MEMBERS = "SELECT *, 'unknown' AS A_W FROM daily_members"
CAMPAIGN_MEMBERS = f"""{DAILY_MEMBERS}
    WHERE product = 'moon_tips' AND source IN ('adlorvix', 'banqueli', 'popzendra', 'mobrukia')"""

COUNTED_SIZES = """
    SELECT product, source, cohort, count(DISTINCT request_id2) AS size FROM chosen GROUP BY ALL"""
STORED_SIZES = """
    SELECT lower(product) AS product, lower(source) AS source, cohort,
        coalesce(sum(subscribers), 0)::BIGINT AS size, count(*) AS size_rows
    FROM stored_cohort_sizes GROUP BY ALL"""

SIZES_OVER_SOURCES = """
    SELECT lower(product) AS product, 'source' AS source, cohort,
        coalesce(sum(subscribers), 0)::BIGINT AS size
    FROM {table} GROUP BY lower(product), cohort"""


def matrix(
    members_sql: str, daily: bool = False, sizes: str = COUNTED_SIZES, extra: str = ""
) -> str:
    """Build the matrix query for `members_sql`, appending `extra` to the standard columns."""
    daily_payments_sql = (
        "SELECT id, request_id2, payment_date::DATE AS payWeek FROM successes"
    )
    return f"""{COMMON_CTES},
chosen AS ({members_sql}),
sizes AS ({sizes}),
cells AS (
    SELECT product, source, cohort, payWeek, min(A_W) AS A_W, count(DISTINCT id) AS payments,
        count(DISTINCT request_id2) AS paying, {"payWeek - cohort + 1" if daily else AGE} AS age
    FROM chosen JOIN ({daily_payments_sql if daily else "FROM reported"}) USING (request_id2)
    WHERE {"payWeek IS NOT NULL" if daily else f"cohort <> {OPEN_WEEK}"}
    GROUP BY ALL
)
SELECT A_W, product, source, cohort, payWeek, size AS originalSubscribers,
    if(age = 1, size, 0) AS subscribers, payments, if(age = 1, payments, 0) AS payers, age AS weeks,
    {"size * (age + 6) / 7" if daily else "size * age"} AS possiblePayments {extra}
FROM cells JOIN sizes USING (product, source, cohort)"""


WEEKLY_MATRIX_BY_PRODUCT = matrix(PRODUCT_MEMBERS)
WEEKLY_MATRIX_BY_SOURCE = matrix(SOURCE_MEMBERS)
WEEKLY_MATRIX_BY_CHANNEL = matrix("FROM deal_members")
DAILY_MATRIX_BY_SOURCE = matrix(CAMPAIGN_MEMBERS, daily=True)
PRODUCT_MATRIX_STORED_SIZES = matrix(
    PRODUCT_MEMBERS, sizes=SIZES_OVER_SOURCES.format(table="stored_cohort_sizes")
)
SOURCE_MATRIX_STORED_SIZES = matrix(
    SOURCE_MEMBERS, sizes=STORED_SIZES, extra=", payments * size_rows AS legacyPayments"
)
