"""Gap filling for the periods in which a series had no payment.

A series is the set of cells for one product, source and cohort. It has at most one row per day,
regardless of the number of subscriptions, so its window partition stays small at any scale.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortloom.functions.measures import max_possible_payments, zero_unless
from cohortloom.functions.periods import Grain, periods_between, add_periods
from cohortloom.operators.members import SERIES_KEY
from cohortloom.settings import INTERIOR_GAP_NOTE, TRAILING_GAP_NOTE

# Temporary columns: whether a cell is the last in its series, the number of periods to add after
# it, and a row's offset in periods from the cell it was generated from (0 for the cell itself).
IS_LAST_COL = "_is_last"
MISSING_PERIODS_COL = "_missing"
OFFSET_COL = "_offset"

# The ID of a row's range partition, present only when the output is sorted.
RANGE_ID_COL = "_range"


def series_window(df: DataFrame | None = None) -> WindowSpec:
    """Return a per-series window ordered by pay period.

    If `df` is range-partitioned, the window includes the range ID to avoid another shuffle.
    """
    range_cols = [RANGE_ID_COL] if df is not None and RANGE_ID_COL in df.columns else []
    return Window.partitionBy(*range_cols, *SERIES_KEY).orderBy("payWeek")


def starts_series(df: DataFrame | None = None) -> Column:
    """Return whether a row is the first in its series."""
    return F.row_number().over(series_window(df)) == 1


def last_reported_period(horizon: date) -> Column:
    """Return an aggregate expression for a series' last period in the gap-filled report."""
    return F.greatest(F.max("payWeek"), F.lit(horizon))


def detect_gaps(
    matrix: DataFrame, horizon: date | None, grain: Grain = Grain.WEEK
) -> DataFrame:
    """Add the number of missing periods between each cell and the next.

    For the last cell of a series, count the periods through `horizon`, or 0 if it is None.
    """
    next_period = F.lead("payWeek").over(series_window(matrix))
    interior_gap = periods_between("payWeek", next_period, grain) - 1
    trailing_gap = periods_between("payWeek", F.lit(horizon).cast("date"), grain)
    missing_periods = F.greatest(F.coalesce(interior_gap, trailing_gap), F.lit(0))
    return matrix.withColumns(
        {IS_LAST_COL: next_period.isNull(), MISSING_PERIODS_COL: missing_periods}
    )


def skip_gap_fill(matrix: DataFrame) -> DataFrame:
    """Return the cells with the output schema of `fill_gaps`, without adding rows."""
    return matrix.withColumns(
        {OFFSET_COL: F.lit(0), "notes": F.lit(None).cast("string")}
    )


def gap_fill_note() -> Column:
    """Return the note for gap-filled rows, based on the output of `detect_gaps`."""
    return F.when(F.col(IS_LAST_COL), TRAILING_GAP_NOTE).otherwise(INTERIOR_GAP_NOTE)


def fill_gaps(gaps_df: DataFrame, grain: Grain = Grain.WEEK) -> DataFrame:
    """Add a row, labeled in `notes`, for each missing period found by `detect_gaps`.

    A gap-filled row has its own period, age and possible payments, and zero payments. All other
    columns, including custom ones, are forward-filled from the preceding cell.
    """
    exploded_df = gaps_df.withColumn(
        OFFSET_COL, F.explode(F.sequence(F.lit(0), F.col(MISSING_PERIODS_COL)))
    )
    offset = F.col(OFFSET_COL)
    is_original = offset == 0
    age = F.col("weeks") + offset
    possible_payments = max_possible_payments(F.col("originalSubscribers"), age, grain)
    count_cols = ("subscribers", "payments", "payers")
    filled_df = exploded_df.withColumns(
        {
            "payWeek": add_periods("payWeek", offset, grain),
            "weeks": age,
            "possiblePayments": F.when(
                is_original, F.col("possiblePayments")
            ).otherwise(possible_payments),
            "notes": F.when(~is_original, gap_fill_note()),
            **{name: zero_unless(is_original, F.col(name)) for name in count_cols},
        }
    )
    return filled_df.drop(IS_LAST_COL, MISSING_PERIODS_COL)
