"""Reference SQL for the additional report exports."""

from cohortloom.plans.inputs_sql import HORIZON, OPEN_WEEK
from cohortloom.plans.matrices_sql import (
    PRODUCT_MEMBERS,
    WEEKLY_MATRIX_BY_PRODUCT,
    matrix,
)
from cohortloom.plans.reports_sql import WEEKLY_REPORT_EXPORT, report

LAST_WEEKS_REPORT = report(
    WEEKLY_MATRIX_BY_PRODUCT.replace(OPEN_WEEK, HORIZON), horizon="DATE '2015-10-12'"
)
REPORT_APPEND_DELIMITED = (
    f"FROM ({LAST_WEEKS_REPORT}) UNION ALL FROM ({WEEKLY_REPORT_EXPORT})"
)
REPORT_LOAD_TABLE = report(WEEKLY_MATRIX_BY_PRODUCT, fill=False)
REPORT_EXPORT_XML = f"SELECT * EXCLUDE (notes) FROM ({REPORT_LOAD_TABLE})"
REPORT_FROM_QUERY = report(matrix(PRODUCT_MEMBERS, extra=", paying AS payingMembers"))
