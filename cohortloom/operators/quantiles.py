"""Exact percentiles of groups too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.sources.workspace import materialize

BUCKET_WIDTH = 4096


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column `value_col` for each group.

    Also returns each group's row count (`rows`) and non-null count (`values`). Values are first
    counted in buckets of BUCKET_WIDTH, each with a histogram of at most that many entries. A
    cumulative count over the buckets locates the one containing the target rank, and only that
    bucket's histogram is searched.
    """
    bucket = F.floor(F.col(value_col) / BUCKET_WIDTH).alias("band")
    histogram = materialize(
        df.groupBy(*by, bucket, value_col).agg(F.count("*").alias("weight"))
    )
    buckets = histogram.groupBy(*by, "band").agg(F.sum("weight").alias("weight"))

    group_window = Window.partitionBy(*by)
    non_null_count = F.when(F.col("band").isNotNull(), F.col("weight")).otherwise(0)
    cumulative_df = buckets.select(
        *by,
        "band",
        F.sum("weight").over(group_window).alias("rows"),
        F.sum(non_null_count).over(group_window).alias("values"),
        F.sum(non_null_count).over(group_window.orderBy("band")).alias("through"),
        non_null_count.alias("in_band"),
    ).withColumn("before", F.col("through") - F.col("in_band"))

    def reaches_percentile(count: Column, percentile: int) -> Column:
        return count * 100 >= F.col("values") * percentile

    is_target_bucket = F.col("values") == 0
    for pct in percentiles.values():
        is_target_bucket |= reaches_percentile(
            F.col("through"), pct
        ) & ~reaches_percentile(F.col("before"), pct)
    candidates_df = cumulative_df.filter(is_target_bucket).join(
        histogram, [*by, "band"], "left"
    )

    rank = F.col("before") + F.sum("weight").over(
        Window.partitionBy(*by, "band").orderBy(value_col)
    )
    return (
        candidates_df.withColumn("rank", rank)
        .groupBy(*by, "rows", "values")
        .agg(
            *(
                F.min(
                    F.when(reaches_percentile(F.col("rank"), pct), F.col(value_col))
                ).alias(name)
                for name, pct in percentiles.items()
            )
        )
    )
