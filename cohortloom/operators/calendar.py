"""Assign timestamps to weekly or daily periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.periods import Grain, day_bucket, week_bucket
from cohortloom.operators.filters import drop_null_rows
from cohortloom.operators.skew import broadcast_if_small


def join_calendar(
    df: DataFrame,
    timestamp_col: str,
    week_col: str,
    calendar: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Add the calendar week of `timestamp_col` as `week_col`. Inner joins drop unlisted dates."""
    weeks = calendar.select(
        F.col("cal_date").alias("_day"), F.col("year_week_start").alias(week_col)
    )
    join_condition = day_bucket(timestamp_col) == F.col("_day")
    return df.join(broadcast_if_small(weeks), join_condition, how).drop("_day")


def assign_period(
    df: DataFrame,
    timestamp_col: str,
    period_col: str,
    calendar: DataFrame | None,
    grain: Grain = Grain.WEEK,
) -> DataFrame:
    """Add the period containing `timestamp_col` as `period_col`, dropping rows with no period.

    Weeks come from `calendar`, which also filters out-of-range dates. Without a calendar, weeks
    start on Monday.
    """
    if grain == Grain.WEEK and calendar is not None:
        return join_calendar(df, timestamp_col, period_col, calendar)
    bucket_fn = week_bucket if grain == Grain.WEEK else day_bucket
    return drop_null_rows(df, timestamp_col).withColumn(
        period_col, bucket_fn(timestamp_col)
    )
