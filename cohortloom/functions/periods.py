"""Date and period arithmetic.

Weeks are identified by their Monday. Timestamps are UTC values without a time zone and are never
converted through the session time zone, so results do not depend on that setting.
"""

from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Grain(StrEnum):
    """Time granularity of cohorts and payment periods."""

    WEEK = "week"
    DAY = "day"

    @property
    def days(self) -> int:
        return 7 if self is Grain.WEEK else 1


def current_week_start(as_of: date) -> date:
    """Return the Monday on or before `as_of`, the start of the current, incomplete week."""
    return as_of - timedelta(days=as_of.weekday())


def last_complete_week(as_of: date) -> date:
    """Return the start of the last complete week, the horizon up to which reports are filled."""
    return latest_mature_cohort(1, as_of)


def latest_mature_cohort(weeks: int, as_of: date) -> date:
    """Return the latest cohort with `weeks` complete weeks of history on `as_of`."""
    return current_week_start(as_of) - timedelta(weeks=weeks)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day`, for comparison with raw timestamps."""
    return F.lit(day).cast("timestamp_ntz")


def day_bucket(timestamp: str) -> Column:
    """Truncate a timestamp column to its date."""
    return F.col(timestamp).cast("date")


def week_bucket(timestamp: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return F.trunc(day_bucket(timestamp), "week")


def hour_bucket(timestamp: str) -> Column:
    """Truncate a timestamp column to the start of its hour."""
    hour_offset = F.make_dt_interval(F.lit(0), F.hour(timestamp))
    return day_bucket(timestamp).cast("timestamp_ntz") + hour_offset


def add_periods(
    period: Column | str, num_periods: Column, grain: Grain = Grain.WEEK
) -> Column:
    """Add `num_periods` weeks or days to `period`."""
    return F.date_add(period, (num_periods * grain.days).cast("int"))


def periods_between(
    start: Column | str, end: Column | str, grain: Grain = Grain.WEEK
) -> Column:
    """Return the whole weeks or days from `start` to `end`; negative if `end` is earlier."""
    return F.floor(F.datediff(end, start) / grain.days)


def age_in_periods(
    cohort: Column | str, period: Column | str, grain: Grain = Grain.WEEK
) -> Column:
    """Return a cohort's age in `period`: 1 in its first week or day, 0 or less before that."""
    return periods_between(cohort, period, grain) + 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from `start` to `end`."""
    return (end - start).cast("long")


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return F.make_dt_interval(F.lit(0), F.lit(hours))
