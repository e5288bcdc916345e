"""Detection of misattributed or fraudulent traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.components import connected_components
from cohortloom.operators.filters import drop_null_rows
from cohortloom.operators.skew import salted_join
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import materialize

__all__ = ["linked_subscription_groups"]


def linked_subscription_groups(spark: SparkSession, data: Location) -> DataFrame:
    """Group sign-ups that are linked, directly or transitively, by shared visits.

    A legitimate visit leads to one sign-up. Returns one row per subscription id in a group of two
    or more, with the group's minimum id, id count and visit count.
    """
    transactions = drop_null_rows(
        Tables(spark, data).transactions.drop("source"), "request_id2", "vid"
    )
    visits = materialize(
        transactions.groupBy("vid").agg(
            F.min("request_id2").alias("node"),
            (F.min("request_id2") != F.max("request_id2")).alias("shared"),
        )
    )
    # Linking each id to its visit's minimum id yields the same components as linking all pairs.
    shared_visit_rows = salted_join(transactions, visits.filter("shared"), "vid")
    edges = shared_visit_rows.filter(F.col("request_id2") != F.col("node")).select(
        "request_id2", "node"
    )
    components = connected_components(edges.distinct())

    # All ids of a visit are in one group, so counting it under its minimum id counts it once.
    visit_counts = visits.groupBy("node").agg(F.count("*").alias("visits"))
    groups = (
        components.join(visit_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            F.count("*").alias("group_size"),
            F.sum("visits").alias("group_visits"),
        )
    )
    return salted_join(components, groups, "component").select(
        F.col("node").alias("request_id2"), "group_id", "group_size", "group_visits"
    )
