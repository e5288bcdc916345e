"""Reference SQL for the matrices built on the bucketed layout."""

from cohortloom.plans import matrices_sql

BUCKETED_MATRIX_RUN = f"""
SELECT 'none' AS attribution, * FROM ({matrices_sql.WEEKLY_MATRIX_BY_PRODUCT})
UNION ALL SELECT 'declared', * FROM ({matrices_sql.WEEKLY_MATRIX_BY_SOURCE})
UNION ALL SELECT 'tracked', * FROM ({matrices_sql.WEEKLY_MATRIX_BY_CHANNEL})"""
