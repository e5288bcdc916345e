"""Jobs that build, refresh and audit the cohort size tables."""

from datetime import date, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.periods import Grain, current_week_start
from cohortloom.operators.attribution import Attribution, declared_sources
from cohortloom.operators.members import (
    COHORT_KEY,
    cohort_sizes,
    count_members,
    aggregate_cohort_sizes,
)
from cohortloom.plans.inputs import load_members
from cohortloom.plans.matrices import payment_matrix
from cohortloom.settings import AS_OF
from cohortloom.sources.database import Database
from cohortloom.sources.files import save_table
from cohortloom.sources.size_tables import IN_CATALOG, IN_DATABASE, open_size_table
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import resolve_output_folder

__all__ = [
    "refresh_cohort_sizes",
    "catalog_sizes_run",
    "cohort_sizes_by_product",
    "cohort_sizes_by_source",
    "cohort_sizes_daily",
    "cohort_sizes_tracked",
    "cohort_size_overcount",
    "stored_size_drift",
]

# Default earliest cohort to recompute in a refresh.
REFRESH_START = date(2015, 9, 21)


def refresh_cohort_sizes(
    spark: SparkSession,
    data: Location,
    *,
    size_table: str | None = None,
    size_database: Database | None = None,
    start: date = REFRESH_START,
    grain: Grain = Grain.WEEK,
    attribution: Attribution = Attribution.NONE,
    first_known_before: date | None = None,
    collation: str | None = None,
    file_spans: str | None = None,
) -> DataFrame:
    """Incrementally refresh the persisted size table from the week or day of `start` onward.

    Late-arriving sign-ups keep changing recent cohorts, while older cohorts stay as published and
    are not rewritten. Cohorts with no remaining members are deleted. The refresh is idempotent and
    safe to rerun after an interruption. See `payment_matrix` for supported table locations, and
    for `collation` and `file_spans`. Earlier cohorts keep their spellings under any collation.

    A new weekly, unattributed table is seeded from the manually maintained stored_cohort_sizes. Any
    other new table gets a full load, limited to sign-ups recorded before `first_known_before` if set.
    """
    grain, attribution = Grain(grain), Attribution(attribution)
    required_cols = ["recorded_at"] if first_known_before else []
    tables = Tables(spark, data, required_cols, collation, file_spans)

    def compute_sizes(**filters) -> DataFrame:
        return cohort_sizes(load_members(tables, attribution, grain=grain, **filters))

    # Align to the week start, since a mid-week start would count only part of that cohort.
    first_cohort = current_week_start(start) if grain == Grain.WEEK else start
    refreshed_df = compute_sizes(subscribed_from=first_cohort)
    table = open_size_table(spark, size_table, size_database or data)
    if table.is_new():
        use_stored_sizes = (grain, attribution) == (Grain.WEEK, Attribution.NONE)
        seed_df = (
            tables.stored_sizes
            if use_stored_sizes
            else compute_sizes(known_before=first_known_before)
        )
        table.replace_from(date.min, seed_df)
    table.replace_from(first_cohort, refreshed_df)
    return table.read()


def catalog_sizes_run(
    spark: SparkSession,
    data: Location,
    *,
    declared_table: str | None = None,
    daily_table: str | None = None,
    tracked_table: str | None = None,
    size_database: Database | None = None,
    start: date = REFRESH_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Refresh the three per-source size tables from `start` and build their payment matrices.

    The tables live in `size_database` if given, otherwise in the session catalog. Omitted table
    names are generated for the run. A new table is seeded as of the end of the week of `start`.
    Earlier cohorts keep those sizes, so their late sign-ups add to payments but not to cohort size.
    """
    table_specs = {
        "declared": (declared_table, Grain.WEEK, Attribution.DECLARED),
        "daily": (daily_table, Grain.DAY, Attribution.DECLARED),
        "tracked": (tracked_table, Grain.WEEK, Attribution.TRACKED),
    }
    week_end = current_week_start(start) + timedelta(weeks=1)
    matrices = []
    for kind, (name, grain, attribution) in table_specs.items():
        location_prefix = IN_CATALOG if size_database is None else IN_DATABASE
        options = {
            "size_table": location_prefix + (name or f"{kind}_sizes_{uuid4().hex}"),
            "size_database": size_database,
            "grain": grain,
            "attribution": attribution,
        }
        refresh_cohort_sizes(
            spark, data, start=start, first_known_before=week_end, **options
        )
        matrix_df = payment_matrix(spark, data, as_of=as_of, **options)
        matrices.append(matrix_df.select(F.lit(kind).alias("size_table"), "*"))
    return reduce(DataFrame.union, matrices)


def cohort_sizes_by_product(
    spark: SparkSession, data: Location, *, output: str | None = None
) -> DataFrame:
    """Write the weekly size table across all traffic, overwriting `output`."""
    return _write_sizes(load_members(Tables(spark, data)), output)


def cohort_sizes_by_source(
    spark: SparkSession, data: Location, *, output: str | None = None
) -> DataFrame:
    """Write the weekly size table per declared source, overwriting `output`."""
    return _write_sizes(load_members(Tables(spark, data), Attribution.DECLARED), output)


def cohort_sizes_daily(
    spark: SparkSession, data: Location, *, output: str | None = None
) -> DataFrame:
    """Write the daily size table per declared source, overwriting `output`."""
    members_df = load_members(
        Tables(spark, data), Attribution.DECLARED, grain=Grain.DAY
    )
    return _write_sizes(members_df, output)


def cohort_sizes_tracked(
    spark: SparkSession, data: Location, *, output: str | None = None
) -> DataFrame:
    """Write the weekly size table per tracked source, overwriting `output`."""
    return _write_sizes(load_members(Tables(spark, data), Attribution.TRACKED), output)


def cohort_size_overcount(spark: SparkSession, data: Location) -> DataFrame:
    """Compare each cohort's size summed over declared sources with its actual size.

    Members with multiple sources inflate the sum, and unattributed members reduce it.
    """
    tables = Tables(spark, data)
    source_counts_df = count_members(
        declared_sources(tables.transactions), ["request_id2"], "sources"
    )
    members_df = load_members(tables).join(source_counts_df, "request_id2", "left")
    source_count = F.coalesce("sources", F.lit(0))
    return members_df.groupBy(*COHORT_KEY).agg(
        F.count("*").alias("members"),
        F.count_if(source_count == 0).alias("unattributed"),
        F.count_if(source_count > 1).alias("multi_source"),
        F.sum(source_count).alias("summed_size"),
        F.sum(source_count - 1).alias("overcount"),
    )


def stored_size_drift(spark: SparkSession, data: Location) -> DataFrame:
    """Reconcile manually maintained sizes with actual counts to show how far back to refresh."""
    tables = Tables(spark, data)
    stored_df = aggregate_cohort_sizes(tables.stored_sizes, COHORT_KEY).select(
        *COHORT_KEY,
        F.col("size_rows").alias("stored_rows"),
        F.col("subscribers").alias("stored_size"),
    )
    joined_df = stored_df.join(
        count_members(load_members(tables), COHORT_KEY), COHORT_KEY, "full"
    ).fillna(0)
    verdict = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("members") == 0, "orphan")
        .when(F.col("stored_size") != F.col("members"), "differs")
        .otherwise("agrees")
    )
    return joined_df.withColumn("verdict", verdict)


def _write_sizes(members_df: DataFrame, output: str | None) -> DataFrame:
    folder = resolve_output_folder(members_df.sparkSession, output, "cohort-sizes")
    return save_table(cohort_sizes(members_df), folder)
