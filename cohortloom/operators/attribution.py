"""Attribute subscriptions to traffic sources.

The declared source is reported by the landing page at sign-up. The tracked source comes from the
deal that paid for the visit. A subscription can have several of either and gets full credit under
each.
"""

from collections.abc import Collection
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import (
    aggregate_channel,
    classify_channel,
    normalize_key,
)
from cohortloom.operators.bloom import bloom_prefilter
from cohortloom.operators.filters import drop_null_rows
from cohortloom.operators.skew import (
    broadcast_if_small,
    deduplicate_by_key,
    salted_join,
)

SUBSCRIPTION_SOURCE_KEYS = ["request_id2", "source"]


class Attribution(StrEnum):
    """How a matrix is split by traffic source."""

    NONE = "none"
    DECLARED = "declared"
    TRACKED = "tracked"


def declared_sources(
    transactions: DataFrame, partitions: int | None = None, hot_keys: Collection = ()
) -> DataFrame:
    """Return one row per subscription id and normalized declared source, including blank sources.

    See `deduplicate_by_key` for `partitions` and the handling of hot keys.
    """
    normalized = transactions.select(
        "request_id2", normalize_key("source").alias("source")
    )
    return deduplicate_by_key(
        drop_null_rows(normalized, *SUBSCRIPTION_SOURCE_KEYS),
        SUBSCRIPTION_SOURCE_KEYS,
        partitions=partitions,
        hot=hot_keys,
    )


def source_codes(transactions: DataFrame, num_buckets: int) -> DataFrame:
    """Hash each subscription's declared `sources` into `num_buckets` buckets as model features."""
    bucket = F.pmod(F.hash(normalize_key("source")), F.lit(num_buckets))
    by_subscription = drop_null_rows(transactions, "request_id2", "source").groupBy(
        "request_id2"
    )
    return by_subscription.agg(F.sort_array(F.collect_set(bucket)).alias("sources"))


def get_deals(rates: DataFrame) -> DataFrame:
    """Return one row per deal: deal_id, normalized source, channel (A_W), and payout if present."""
    return rates.select(
        F.col("id").alias("deal_id"),
        normalize_key("source").alias("source"),
        classify_channel().alias("A_W"),
        *(["payout"] if "payout" in rates.columns else []),
    )


def join_visits(
    df: DataFrame,
    entrances: DataFrame,
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Join visits on `vid`, adding `deal_id` and a `visited` flag for matched rows.

    Most visits have no sign-up, so a Bloom filter drops them before the shuffle. The join is salted
    because broken tracking can assign a large share of all sign-ups to a single visit. See
    `salted_join` for `partitions`.
    """
    visits = entrances.select(
        F.col("id").alias("vid"),
        F.col("trafficrateid").alias("deal_id"),
        F.lit(True).alias("visited"),
    )
    return salted_join(
        df, bloom_prefilter(visits, "vid", df), "vid", how, partitions=partitions
    )


def join_deals(
    df: DataFrame, entrances: DataFrame, rates: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Join each row to the deal that paid for its visit `vid`, dropping unmatched rows."""
    with_visits = join_visits(
        drop_null_rows(df, "vid"), entrances, partitions=partitions
    ).drop("visited")
    return with_visits.join(broadcast_if_small(get_deals(rates)), "deal_id")


def join_signups_to_deals(
    transactions: DataFrame,
    entrances: DataFrame,
    rates: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Join sign-up transactions that have a subscription id to their deals, keeping duplicates."""
    signups = drop_null_rows(transactions, "request_id2").select("request_id2", "vid")
    return join_deals(signups, entrances, rates, partitions)


def get_tracked_sources(
    signup_deals: DataFrame, partitions: int | None = None, hot_keys: Collection = ()
) -> DataFrame:
    """Deduplicate `join_signups_to_deals` output by subscription id and source, with the channel.

    See `deduplicate_by_key` for `partitions` and the handling of hot keys.
    """
    with_source = drop_null_rows(signup_deals, "source")
    channel = aggregate_channel().alias("A_W")
    return deduplicate_by_key(
        with_source,
        SUBSCRIPTION_SOURCE_KEYS,
        channel,
        partitions=partitions,
        hot=hot_keys,
    )
