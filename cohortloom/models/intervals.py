"""Bootstrap confidence intervals for revenue per subscriber by traffic source."""

from datetime import date
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.measures import revenue_per_subscriber
from cohortloom.models.fitting import bootstrap_total_quantiles
from cohortloom.operators.members import count_members
from cohortloom.plans.traffic import get_trials_by_source
from cohortloom.settings import AS_OF, PRICE
from cohortloom.sources.tables import Location, Tables

__all__ = ["source_value_intervals"]


def source_value_intervals(
    spark: SparkSession,
    data: Location,
    *,
    as_of: date = AS_OF,
    price: Decimal = PRICE,
    confidence: float = 0.95,
    resamples: int = 2_000,
) -> DataFrame:
    """Return each declared source's four-week revenue per subscriber with a bootstrap interval.

    Sources with overlapping intervals may differ only by chance. Members with the same payment
    count are interchangeable, so each source is resampled from a histogram of payment counts, which
    has a few dozen entries regardless of the number of members. The results are deterministic.
    """
    group_keys = ["product", "source"]
    tail_prob = (1 - confidence) / 2
    trials = get_trials_by_source(Tables(spark, data), as_of)
    grouped_counts = count_members(trials, [*group_keys, "payments"]).groupBy(
        *group_keys
    )
    histograms = grouped_counts.agg(
        F.sum("members").alias("size"),
        F.sum(F.col("members") * F.col("payments")).alias("total"),
        F.sort_array(F.collect_list(F.struct("payments", "members"))).alias(
            "histogram"
        ),
    )

    @F.pandas_udf("array<long>")
    def bootstrap_bounds(values: pd.Series, counts: pd.Series) -> pd.Series:
        pairs = zip(values, counts)
        return pd.Series(
            [
                bootstrap_total_quantiles(*pair, [tail_prob, 1 - tail_prob], resamples)
                for pair in pairs
            ]
        )

    intervals = histograms.withColumn(
        "bounds", bootstrap_bounds("histogram.payments", "histogram.members")
    )
    intervals = intervals.withColumns(
        {"low": F.col("bounds")[0], "high": F.col("bounds")[1]}
    )
    totals = {"rps": "total", "rps_low": "low", "rps_high": "high"}
    rps_cols = (
        revenue_per_subscriber(total, "size", price).alias(name)
        for name, total in totals.items()
    )
    return intervals.select(*group_keys, F.col("size").alias("members"), *rps_cols)
