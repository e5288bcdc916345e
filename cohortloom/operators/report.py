"""Build the cohort report from a cohort matrix."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import default_blank_source, normalize_key
from cohortloom.functions.periods import Grain, last_complete_week, periods_between
from cohortloom.operators.fill import (
    detect_gaps,
    fill_gaps,
    last_reported_period,
    skip_gap_fill,
)
from cohortloom.operators.legacy import (
    apply_legacy_trailing_gaps,
    add_legacy_milestones,
)
from cohortloom.operators.matrix import CELL_KEY, MATRIX_COLUMNS
from cohortloom.operators.ranges import repartition_by_weighted_range
from cohortloom.operators.running import (
    add_milestones,
    add_running_payments,
    add_running_revenue,
)
from cohortloom.settings import MILESTONE_AGES, PRICE
from cohortloom.sources.schemas import named, require_columns
from cohortloom.sources.workspace import materialize


def milestone_columns(ages: Sequence[int] = MILESTONE_AGES) -> list[str]:
    """Return the milestone column names: payments at each age, then possible payments."""
    return [
        f"{measure}RT{age}"
        for measure in ("payments", "possiblePayments")
        for age in ages
    ]


def derived_columns(ages: Sequence[int] = MILESTONE_AGES) -> list[str]:
    """Return the columns that the report appends to the matrix columns, in order."""
    return [
        "revenue",
        "rps",
        "paymentsRT",
        "possiblePaymentsRT",
        *milestone_columns(ages),
        "revenueRT",
        "rpsRT",
        "notes",
    ]


def report_schema(grain: Grain = Grain.WEEK) -> dict[str, str]:
    """Map the report's 26 columns to types. Possible payments are fractional at daily grain."""

    def get_column_type(name: str) -> str:
        if name in ("A_W", "product", "source", "notes"):
            return "string"
        if name in ("cohort", "payWeek"):
            return "date"
        if name.startswith("possible"):
            return "bigint" if grain == Grain.WEEK else "double"
        return "double" if name.startswith(("revenue", "rps")) else "bigint"

    return {name: get_column_type(name) for name in MATRIX_COLUMNS + derived_columns()}


def cohort_report(
    matrix: DataFrame,
    as_of: date,
    *,
    grain: Grain = Grain.WEEK,
    price: Decimal = PRICE,
    fill: bool = True,
    legacy: bool = False,
    ages: Sequence[int] = MILESTONE_AGES,
    ordered: bool = False,
) -> DataFrame:
    """Append revenue, running totals, milestones and notes to the columns of `matrix`.

    With `fill`, a series gets a row for every period from its first cell through the later of its
    last cell and the last complete week. `legacy` reproduces the quirks of earlier reports. Blank
    sources are relabeled 'unknown' only in the final step, so that their series are not merged.

    With `ordered`, rows are sorted by product, source, cohort and pay period. The cells are
    range-partitioned by series, and both the windows and the sort reuse that partitioning, so the
    gap-filled rows, which can far outnumber the cells, are never shuffled. Ranges are balanced by
    their row count after gap filling.
    """
    grain = Grain(grain)
    horizon = last_complete_week(as_of)
    if ordered or legacy:
        matrix = materialize(matrix)
    weight = _filled_row_count(horizon, grain) if fill else F.count("*")
    df = add_running_payments(
        repartition_by_weighted_range(matrix, weight) if ordered else matrix, ages
    )
    if fill:
        gaps_df = detect_gaps(df, horizon, grain)
        df = fill_gaps(
            apply_legacy_trailing_gaps(gaps_df, matrix, horizon) if legacy else gaps_df,
            grain,
        )
    else:
        df = skip_gap_fill(df)
    df = add_legacy_milestones(df, ages) if legacy else add_milestones(df, grain, ages)
    if ordered:
        df = df.sortWithinPartitions(*CELL_KEY)
    report_df = add_running_revenue(df, price).withColumns(
        # Possible payments are counted from the cohort's start, so they are already cumulative.
        {
            "possiblePaymentsRT": F.col("possiblePayments"),
            "source": default_blank_source(),
        }
    )
    return report_df.select(*map(named, matrix.columns), *derived_columns(ages))


def conform_matrix(query_df: DataFrame, grain: Grain = Grain.WEEK) -> DataFrame:
    """Validate a query result and conform it to the matrix schema for `cohort_report`.

    Matrix columns get their canonical names and types, and keys are normalized; other columns are
    unchanged. The query runs only once. Raises ValueError for a missing column, a column name
    reserved by the report, a cell with a null date, or a duplicate cell.
    """
    require_columns(query_df.columns, MATRIX_COLUMNS, "The query's result")
    reserved_cols = {name.lower() for name in derived_columns()}
    if conflicts := [
        name for name in query_df.columns if name.lower() in reserved_cols
    ]:
        raise ValueError(
            f"The report adds these columns itself: {', '.join(conflicts)}"
        )

    canonical_names = {name.lower(): name for name in MATRIX_COLUMNS}
    column_types = report_schema(grain)
    typed_cols = {name: F.col(name).cast(column_types[name]) for name in MATRIX_COLUMNS}
    normalized_keys = {
        name: normalize_key(typed_cols[name]) for name in ("product", "source")
    }
    renamed_df = query_df.toDF(
        *(canonical_names.get(name.lower(), name) for name in query_df.columns)
    )
    matrix = materialize(renamed_df.withColumns({**typed_cols, **normalized_keys}))

    has_null_date = F.col("cohort").isNull() | F.col("payWeek").isNull()
    invalid_row = (
        matrix.groupBy(*CELL_KEY)
        .count()
        .filter((F.col("count") > 1) | has_null_date)
        .first()
    )
    if invalid_row is not None:
        reason = "more than once" if invalid_row["count"] > 1 else "without its dates"
        raise ValueError(
            f"The query's result holds a cell {reason}: {invalid_row[: len(CELL_KEY)]}"
        )
    return matrix


def _filled_row_count(horizon: date, grain: Grain) -> Column:
    """Return an aggregate expression for a series' row count after gap filling."""
    return periods_between(F.min("payWeek"), last_reported_period(horizon), grain) + 1
