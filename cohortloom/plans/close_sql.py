"""Reference SQL for the weekly close report."""

from cohortloom.plans.matrices_sql import PRODUCT_MEMBERS, SIZES_OVER_SOURCES, matrix
from cohortloom.plans.reports_sql import report
from cohortloom.plans.sizes_sql import REFRESH_COHORT_SIZES

REFRESHED_SIZES = SIZES_OVER_SOURCES.format(table=f"({REFRESH_COHORT_SIZES})")
WEEKLY_CLOSE_RUN = report(matrix(PRODUCT_MEMBERS, sizes=REFRESHED_SIZES))

WEEKLY_ROUTINE_ALL_SINKS = f"""
SELECT unnest(if(notes IS NULL, ['text', 'xml', 'table'], ['text'])) AS sink, *
FROM ({report(matrix(PRODUCT_MEMBERS, sizes=REFRESHED_SIZES), legacy=True)})"""

_COLLATION_KEY_TEMPLATE = "rtrim(strip_accents(lower({})), ' ')"

COLLATED_CLOSE_RUN = f"""
WITH usual AS (
    SELECT {_COLLATION_KEY_TEMPLATE.format("product")} AS loose,
        if(loose = '###temp###', loose, min(lower(product))) AS spelling
    FROM main.subscriptions GROUP BY loose),
subscriptions AS (
    SELECT raw.* REPLACE (spelling AS product)
    FROM main.subscriptions raw JOIN usual ON loose = {_COLLATION_KEY_TEMPLATE.format("product")}),
stored_cohort_sizes AS (
    SELECT raw.* REPLACE (spelling AS product)
    FROM main.stored_cohort_sizes raw JOIN usual ON loose = {_COLLATION_KEY_TEMPLATE.format("product")})
FROM ({WEEKLY_CLOSE_RUN})"""
