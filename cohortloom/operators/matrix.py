"""The cohort matrix: one cell per product, source, cohort and pay period that has a payment."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.labels import aggregate_channel
from cohortloom.functions.measures import max_possible_payments, zero_unless
from cohortloom.functions.periods import Grain, age_in_periods
from cohortloom.operators.charges import count_payments
from cohortloom.operators.members import (
    SERIES_KEY,
    count_members,
    aggregate_cohort_sizes,
)
from cohortloom.operators.skew import SALT, partition_for_join
from cohortloom.settings import ALL_SOURCES, UNKNOWN

CELL_KEY = [*SERIES_KEY, "payWeek"]

# The matrix columns, in the order that exports and dashboards expect.
MATRIX_COLUMNS = [
    "A_W",
    "product",
    "source",
    "cohort",
    "payWeek",
    "originalSubscribers",
    "subscribers",
    "payments",
    "payers",
    "weeks",
    "possiblePayments",
]


class PartitioningSpec(NamedTuple):
    """Partitioning options for `partition_members_and_payments`. They do not affect results."""

    hot_members: Mapping
    hot_payers: Mapping
    partitions: int | None = None


def get_series_key(df: DataFrame) -> list[str]:
    """Return the series key columns present in `df`. Unattributed data has no source column."""
    return [name for name in SERIES_KEY if name in df.columns]


def partition_members_and_payments(
    members: DataFrame,
    successful_payments: DataFrame,
    hot_members: Mapping,
    hot_payers: Mapping,
    partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return members and per-period payment counts, ready for a join that shuffles payments once.

    Payments are repartitioned into `partitions` by subscription and salt; see `partition_for_join`.
    A hot payer has one row per period and salt.
    """
    charges = successful_payments.select("request_id2", "payWeek", "id")
    members, charges, (_, *salt_cols) = partition_for_join(
        members, charges, "request_id2", hot_members, hot_payers, partitions
    )
    return members, count_payments(charges, *salt_cols, "payWeek")


def join_payments(
    members: DataFrame, payment_counts: DataFrame, grain: Grain = Grain.WEEK
) -> DataFrame:
    """Join members to their per-period payment counts and add the cohort's `age` in each period."""
    age = age_in_periods("cohort", "payWeek", grain)
    join_keys = (
        ["request_id2", SALT] if SALT in payment_counts.columns else ["request_id2"]
    )
    return members.join(payment_counts, join_keys).withColumn("age", age)


def aggregate_cell_payments(members: DataFrame, payment_counts: DataFrame) -> DataFrame:
    """Sum `payments` per cell, with a single channel label per cell if members have channels."""
    return merge_partial_cells(join_payments(members, payment_counts))


def merge_partial_cells(df: DataFrame) -> DataFrame:
    """Aggregate partial `payments` counts into one row per cell."""
    channel_aggs = [aggregate_channel().alias("A_W")] if "A_W" in df.columns else []
    by_cell = df.groupBy(*get_series_key(df), "payWeek")
    return by_cell.agg(F.sum("payments").alias("payments"), *channel_aggs)


def count_payers_by_age(
    members: DataFrame, payment_counts: DataFrame, by: Sequence[str], weeks: int
) -> DataFrame:
    """Count each group's `members` and, as `payers_k`, those who paid at age k (1 to `weeks`)."""
    early_payments = join_payments(members, payment_counts).filter(
        F.col("age").between(1, weeks)
    )
    age_conditions = {
        f"payers_{age}": F.col("age") == age for age in range(1, weeks + 1)
    }
    payers = early_payments.groupBy(*by).agg(
        *(F.count_if(cond).alias(name) for name, cond in age_conditions.items())
    )
    return (
        count_members(members, by)
        .join(payers, list(by), "left")
        .fillna(0, list(age_conditions))
    )


def join_member_counts(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Add `originalSubscribers` by counting the members of each series."""
    join_keys = get_series_key(cells)
    return cells.join(
        count_members(members, join_keys, "originalSubscribers"), join_keys
    )


def join_cohort_sizes(cells: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `originalSubscribers` from a size table, dropping cells with no matching cohort.

    The table is first aggregated by normalized key (across sources if the cells have none), so
    duplicate size rows cannot fan out the join. `size_rows` holds the original row count per key.
    """
    join_keys = get_series_key(cells)
    size_totals = aggregate_cohort_sizes(sizes, join_keys).withColumnRenamed(
        "subscribers", "originalSubscribers"
    )
    return cells.join(size_totals, join_keys)


def add_default_dimensions(cells: DataFrame) -> DataFrame:
    """Add default channel and source columns if missing, so all matrices share one schema."""
    defaults = {"A_W": UNKNOWN, "source": ALL_SOURCES}
    missing_cols = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in cells.columns
    }
    return cells.withColumns(missing_cols)


def add_matrix_measures(cells: DataFrame, grain: Grain = Grain.WEEK) -> DataFrame:
    """Derive the remaining matrix columns for cells with `payments` and `originalSubscribers`.

    `subscribers` and `payers` equal the cohort size and payments in the cohort's first period and
    are 0 elsewhere, so dashboards can sum them. `weeks` is the age, in days at daily grain. Extra
    columns are placed last.
    """
    cohort_size = F.col("originalSubscribers")
    age = age_in_periods("cohort", "payWeek", grain)
    is_first_period = F.col("cohort") == F.col("payWeek")
    measures_df = add_default_dimensions(cells).withColumns(
        {
            "subscribers": zero_unless(is_first_period, cohort_size),
            "payers": zero_unless(is_first_period, F.col("payments")),
            "weeks": age,
            "possiblePayments": max_possible_payments(cohort_size, age, grain),
        }
    )
    extra_cols = [name for name in cells.columns if name not in MATRIX_COLUMNS]
    return measures_df.select(*MATRIX_COLUMNS, *extra_cols)


def build_cohort_matrix(
    members: DataFrame,
    successful_payments: DataFrame,
    grain: Grain = Grain.WEEK,
    sizes: DataFrame | None = None,
    legacy: bool = False,
    hot: tuple[Mapping, Mapping] = ({}, {}),
    partitions: int | None = None,
) -> DataFrame:
    """Build the cohort matrix from `members` and the output of `get_successes_with_period`.

    See `build_matrix_from_cells` for `sizes` and `legacy`, and `partition_members_and_payments` for
    `hot` and `partitions`.
    """
    cells = aggregate_cell_payments(
        *partition_members_and_payments(members, successful_payments, *hot, partitions)
    )
    return build_matrix_from_cells(cells, members, grain, sizes, legacy)


def build_matrix_from_cells(
    cells: DataFrame,
    members: DataFrame,
    grain: Grain = Grain.WEEK,
    sizes: DataFrame | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Build the cohort matrix from `cells` with aggregated payments.

    Cohort sizes are counted from `members` unless a `sizes` table is given. With `legacy`, cells
    that have a source count their payments once per matching size row, as legacy reports did.
    """
    if sizes is None:
        return add_matrix_measures(join_member_counts(cells, members), grain)
    cells_with_sizes = join_cohort_sizes(cells, sizes)
    if legacy and "source" in cells.columns:
        cells_with_sizes = cells_with_sizes.withColumn(
            "payments", F.col("payments") * F.col("size_rows")
        )
    return add_matrix_measures(cells_with_sizes.drop("size_rows"), grain)
