"""Densify sparse time series of counts by zero-filling missing periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.measures import zero_unless
from cohortloom.functions.periods import Grain, periods_between, add_periods


def fill_missing_periods(
    counts_df: DataFrame,
    by: Sequence[str],
    period_col: str,
    end_period: date,
    grain: Grain = Grain.WEEK,
) -> DataFrame:
    """Return a row for every period from each group's first period through `end_period`.

    `counts_df` must have at most one row per group and period, and none after `end_period`. All
    other columns are treated as counts and set to 0 in the added rows.
    """
    next_period = F.lead(period_col).over(Window.partitionBy(*by).orderBy(period_col))
    gap_end = F.coalesce(F.date_sub(next_period, grain.days), F.lit(end_period))
    gaps_df = counts_df.withColumn(
        "_missing", periods_between(period_col, gap_end, grain)
    )
    exploded_df = gaps_df.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), "_missing"))
    )
    offset = F.col("_offset")
    measure_cols = [name for name in counts_df.columns if name not in (*by, period_col)]
    return exploded_df.select(
        *by,
        add_periods(period_col, offset, grain).alias(period_col),
        *(zero_unless(offset == 0, F.col(name)).alias(name) for name in measure_cols),
    )
