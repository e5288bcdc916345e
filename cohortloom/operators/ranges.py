"""Weighted range partitioning of series, balanced by output row count.

Spark's built-in range partitioning balances the input cells. However, gap filling can expand a
two-cell series with an outlier date into over 16,000 daily rows, and such series sort together.
"""

from bisect import bisect_left
from itertools import accumulate
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.fill import RANGE_ID_COL
from cohortloom.operators.members import SERIES_KEY

# Number of series sampled to choose range bounds. The highest-weight series are always included.
SAMPLED_SERIES = 20_000

# Range count and range size grow together; a second range is added at this many rows.
FIRST_RANGE_ROWS = 1_000


def repartition_by_weighted_range(matrix: DataFrame, weight: Column) -> DataFrame:
    """Range-partition a materialized `matrix` and add the partition ID as `RANGE_ID_COL`.

    Each range holds complete, consecutive series. `weight` is an aggregate expression for the cost
    of a series, and each range gets an equal share of the total cost, to within one series.
    """
    sample = _priority_sample(matrix.groupBy(*SERIES_KEY).agg(weight.alias("weight")))
    cum_weights = list(accumulate(weight for _, weight in sample))
    num_ranges = (
        1 + isqrt(int(cum_weights[-1]) // FIRST_RANGE_ROWS) if cum_weights else 1
    )
    bound_indices = {
        bisect_left(cum_weights, cum_weights[-1] * i / num_ranges)
        for i in range(1, num_ranges)
    }
    bounds = [sample[index][0] for index in sorted(bound_indices - {len(sample) - 1})]
    return matrix.withColumn(RANGE_ID_COL, _range_partition_id(bounds)).repartitionById(
        len(bounds) + 1, RANGE_ID_COL
    )


def _priority_sample(series_weights: DataFrame) -> list[tuple[tuple, float]]:
    """Return a priority sample of series keys, sorted, with their adjusted weights.

    See Duffield, Lund and Thorup (2007).
    """
    uniform_hash = (F.pmod(F.xxhash64(*SERIES_KEY), F.lit(1 << 53)) + 1) / (1 << 53)
    ranked_df = series_weights.withColumn(
        "priority", F.col("weight") / uniform_hash
    ).orderBy(F.desc("priority"))
    rows = ranked_df.limit(SAMPLED_SERIES).orderBy(*SERIES_KEY).collect()
    threshold = min(row.priority for row in rows) if len(rows) == SAMPLED_SERIES else 0
    return [(row[: len(SERIES_KEY)], max(row.weight, threshold)) for row in rows]


def _range_partition_id(bounds: list[tuple]) -> Column:
    """Count the sorted `bounds` that are less than a row's series key, using binary search."""

    def to_key_struct(values) -> Column:
        fields = zip(values, ("string", "string", "date"), SERIES_KEY)
        return F.struct(
            *(value.cast(dtype).alias(name) for value, dtype, name in fields)
        )

    row_key = to_key_struct(map(F.col, SERIES_KEY))
    bounds_array = F.array(
        [to_key_struct(map(F.lit, bound)) for bound in bounds] or [row_key]
    )
    steps = F.array(
        *(F.lit(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1))
    )

    def advance_search(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, acc + step - 1) < row_key, acc + step
        ).otherwise(acc)

    return F.aggregate(steps, F.lit(0), advance_search)
