"""Sparse payment matrices, weekly or daily, by product, declared source or tracked source."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.periods import Grain
from cohortloom.operators.attribution import Attribution
from cohortloom.operators.matrix import (
    build_cohort_matrix,
    join_cohort_sizes,
    add_matrix_measures,
    build_matrix_from_cells,
)
from cohortloom.plans.inputs import (
    load_cells_and_members,
    normalize_size_table_names,
    load_matrix_inputs,
    load_members,
    build_weekly_cells,
)
from cohortloom.settings import AS_OF, DAILY_PRODUCTS, DAILY_SOURCES
from cohortloom.sources.database import Database
from cohortloom.sources.size_tables import open_size_table
from cohortloom.sources.tables import Location, Tables

__all__ = [
    "payment_matrix",
    "weekly_matrix_by_product",
    "weekly_matrix_by_source",
    "weekly_matrix_by_channel",
    "daily_matrix_by_source",
    "product_matrix_stored_sizes",
    "source_matrix_stored_sizes",
]


def payment_matrix(
    spark: SparkSession,
    data: Location,
    *,
    as_of: date = AS_OF,
    grain: Grain = Grain.WEEK,
    attribution: Attribution = Attribution.NONE,
    products: Sequence[str] | None = None,
    sources: Sequence[str] | None = None,
    subscribed_from: date | None = None,
    paid_from: date | None = None,
    size_table: str | None = None,
    size_database: Database | None = None,
    collation: str | None = None,
    file_spans: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Compute successful and possible payments per product, source, cohort and pay period.

    Weekly matrices exclude the week that is open on `as_of`, both as a cohort and as a pay week,
    because its data is incomplete; daily matrices exclude no period. `products` and `sources` are
    allow-lists; `subscribed_from` and `paid_from` are inclusive lower bounds. Cohort sizes are
    computed from the input unless `size_table` is given: a Parquet folder, `catalog:NAME`, or
    `database:NAME` in `size_database`, which defaults to the input database.

    Names are compared in lower case, and also under a Spark `collation` if one is given; equal
    names are then normalized to their minimum spelling. For `file_spans`, see `index_file_spans`.
    """
    grain = Grain(grain)
    attribution = Attribution(attribution)
    member_filters = {
        "products": products,
        "sources": sources,
        "subscribed_from": subscribed_from,
    }
    tables = Tables(spark, data, collation=collation, file_spans=file_spans)
    sizes = None
    cells, members = load_cells_and_members(
        tables, attribution, as_of, grain, paid_from, **member_filters
    )
    if size_table:
        stored_sizes = open_size_table(spark, size_table, size_database or data).read()
        sizes = normalize_size_table_names(tables, stored_sizes, attribution)
    return build_matrix_from_cells(cells, members, grain, sizes, legacy)


def weekly_matrix_by_product(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the weekly matrix by product, across all traffic."""
    return payment_matrix(spark, data, as_of=as_of)


def weekly_matrix_by_source(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the weekly matrix by source declared at sign-up, excluding members without one."""
    return payment_matrix(spark, data, as_of=as_of, attribution=Attribution.DECLARED)


def weekly_matrix_by_channel(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the weekly matrix by tracked source, labelling each cell Affiliate or Webmaster."""
    return payment_matrix(spark, data, as_of=as_of, attribution=Attribution.TRACKED)


def daily_matrix_by_source(
    spark: SparkSession,
    data: Location,
    *,
    products: Sequence[str] | None = DAILY_PRODUCTS,
    sources: Sequence[str] | None = DAILY_SOURCES,
) -> DataFrame:
    """Build the daily matrix for selected products and declared sources, to monitor a campaign."""
    return payment_matrix(
        spark,
        data,
        grain=Grain.DAY,
        attribution=Attribution.DECLARED,
        products=products,
        sources=sources,
    )


def product_matrix_stored_sizes(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the weekly matrix by product, using manually maintained sizes summed over sources."""
    tables = Tables(spark, data)
    members, successes, partitioning = load_matrix_inputs(
        tables, Attribution.NONE, as_of
    )
    hot_ids = partitioning.hot_members, partitioning.hot_payers
    return build_cohort_matrix(
        members,
        successes,
        sizes=tables.stored_sizes,
        hot=hot_ids,
        partitions=partitioning.partitions,
    )


def source_matrix_stored_sizes(
    spark: SparkSession, data: Location, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the weekly matrix by source, using the manually maintained size table as is.

    `legacyPayments` reproduces the fan-out of a naive join to that table, which counts the
    payments once per matching size row.
    """
    tables = Tables(spark, data)
    cells = build_weekly_cells(
        tables, load_members(tables, Attribution.DECLARED), as_of
    )
    cells_with_sizes = join_cohort_sizes(cells, tables.stored_sizes)
    with_legacy_payments = cells_with_sizes.withColumn(
        "legacyPayments", F.col("payments") * F.col("size_rows")
    )
    return add_matrix_measures(with_legacy_payments.drop("size_rows"))
