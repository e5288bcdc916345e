"""Cohort membership and cohort sizes.

A member is a subscription id with one product and one cohort. An id that signed up for several
products, or in several periods, is a member of each. A subscriber is an id with one product.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import normalize_key
from cohortloom.functions.periods import Grain
from cohortloom.operators.calendar import assign_period
from cohortloom.operators.filters import (
    exclude_placeholder_products,
    filter_valid_subscriptions,
    drop_null_rows,
)
from cohortloom.operators.skew import deduplicate_by_key
from cohortloom.settings import ALL_SOURCES

SUBSCRIBER_KEY = ["request_id2", "product"]
MEMBER_KEY = ["request_id2", "product", "cohort"]
COHORT_KEY = ["product", "cohort"]
SERIES_KEY = ["product", "source", "cohort"]


def get_eligible_signups(subscriptions: DataFrame) -> DataFrame:
    """Return eligible sign-ups with normalized product names. Duplicates are not removed."""
    eligible_df = exclude_placeholder_products(
        filter_valid_subscriptions(subscriptions)
    )
    return drop_null_rows(
        eligible_df.withColumn("product", normalize_key("product")), *SUBSCRIBER_KEY
    )


def get_cohort_signups(
    subscriptions: DataFrame,
    calendar: DataFrame | None = None,
    grain: Grain = Grain.WEEK,
) -> DataFrame:
    """Return eligible sign-ups with their assigned `cohort`."""
    return assign_period(
        get_eligible_signups(subscriptions), "substartdate", "cohort", calendar, grain
    )


def get_cohort_members(
    subscriptions: DataFrame,
    calendar: DataFrame | None = None,
    grain: Grain = Grain.WEEK,
    partitions: int | None = None,
    hot: Collection = (),
) -> DataFrame:
    """Return one row per member: request_id2, product, cohort.

    See `deduplicate_by_key` for `partitions` and the `hot` ids.
    """
    signups = get_cohort_signups(subscriptions, calendar, grain)
    return deduplicate_by_key(signups, MEMBER_KEY, partitions=partitions, hot=hot)


def get_product_subscribers(subscriptions: DataFrame) -> DataFrame:
    """Return one row per subscriber, regardless of start date: request_id2, product."""
    return get_eligible_signups(subscriptions).select(*SUBSCRIBER_KEY).distinct()


def count_members(
    members: DataFrame, by: Sequence[str], output_col: str = "members"
) -> DataFrame:
    """Count the members in each group, whether or not they paid."""
    if "A_W" in members.columns and "A_W" not in by:
        # Count per channel first so that column is not pruned from the plan. The count then reuses
        # the shuffles of other consumers of `members` instead of joining the visits a second time.
        channel_counts = count_members(members, [*by, "A_W"], output_col)
        return channel_counts.groupBy(*by).agg(F.sum(output_col).alias(output_col))
    return members.groupBy(*by).agg(F.count("*").alias(output_col))


def cohort_sizes(members: DataFrame) -> DataFrame:
    """Build the cohort size table from `members`: product, cohort, source, subscribers.

    Members without source attribution are grouped under the placeholder source 'source'.
    """
    if "source" not in members.columns:
        members = members.withColumn("source", F.lit(ALL_SOURCES))
    return count_members(members, ["product", "cohort", "source"], "subscribers")


def aggregate_cohort_sizes(sizes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate a manually maintained size table to `subscribers` and `size_rows` per key.

    Keys are normalized, duplicate rows are summed and null counts are treated as 0. When summing
    across sources, a subscription listed under two sources is counted twice.
    """
    normalized_df = sizes.withColumns(
        {"product": normalize_key("product"), "source": normalize_key("source")}
    )
    return (
        drop_null_rows(normalized_df, *by)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("subscribers"), F.lit(0)).alias("subscribers"),
            F.count("*").alias("size_rows"),
        )
    )
