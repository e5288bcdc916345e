"""Row filters for subscriptions, payments and matrix cells."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import normalize_key
from cohortloom.functions.periods import Grain, current_week_start, start_of_day
from cohortloom.settings import INVALID_STATUS, PLACEHOLDER_PRODUCTS, SUCCESS_STATUS


def is_listed(key: str, names: Iterable[str]) -> Column:
    """Return whether a product or source is in `names`, ignoring case."""
    return normalize_key(key).isin([name.lower() for name in names])


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`.

    Unlike `dropna`, these predicates are pushed down to the scan. They also match the ones Spark
    infers for downstream joins, so all consumers of the result share a plan and reuse its shuffles.
    """
    return df.filter(reduce(and_, (F.col(column).isNotNull() for column in columns)))


def filter_valid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Drop sign-ups that are marked invalid or have a null status."""
    return subscriptions.filter(F.col("status") != INVALID_STATUS)


def exclude_placeholder_products(
    subscriptions: DataFrame, names: Iterable[str] = PLACEHOLDER_PRODUCTS
) -> DataFrame:
    """Drop sign-ups whose product is a placeholder."""
    return subscriptions.filter(~is_listed("product", names))


def filter_successful_payments(payments: DataFrame) -> DataFrame:
    """Keep only successful charge attempts."""
    return payments.filter(F.col("status") == SUCCESS_STATUS)


def filter_products(df: DataFrame, products: Iterable[str] | None) -> DataFrame:
    """Keep the listed products; None keeps all."""
    return df if products is None else df.filter(is_listed("product", products))


def filter_sources(df: DataFrame, sources: Iterable[str] | None) -> DataFrame:
    """Keep the listed traffic sources; None keeps all."""
    return df if sources is None else df.filter(is_listed("source", sources))


def filter_subscribed_since(subscriptions: DataFrame, start: date | None) -> DataFrame:
    """Keep sign-ups dated on or after `start`; None keeps all."""
    if start is None:
        return subscriptions
    return subscriptions.filter(F.col("substartdate") >= start_of_day(start))


def filter_paid_since(
    payments: DataFrame, start: date | None, grain: Grain = Grain.WEEK
) -> DataFrame:
    """Keep payments whose pay period begins on or after `start`; None keeps all.

    The filter uses the raw timestamp to allow predicate pushdown.
    """
    if start is None:
        return payments
    if grain == Grain.WEEK:
        start = current_week_start(start + timedelta(days=6))
    return payments.filter(F.col("payment_date") >= start_of_day(start))


def paid_before(payments: DataFrame, end: date) -> DataFrame:
    """Keep payments dated strictly before `end`."""
    return payments.filter(F.col("payment_date") < start_of_day(end))


def exclude_open_week(df: DataFrame, week_col: str, as_of: date) -> DataFrame:
    """Drop rows whose `week_col` is the week in progress on `as_of`. Later weeks are kept."""
    return df.filter(F.col(week_col) != current_week_start(as_of))
