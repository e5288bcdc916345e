"""Build the cohort report and export it as delimited text."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.periods import Grain
from cohortloom.operators.attribution import Attribution
from cohortloom.operators.filters import filter_products, filter_sources
from cohortloom.operators.report import conform_matrix, cohort_report
from cohortloom.plans.matrices import payment_matrix
from cohortloom.settings import AS_OF, DAILY_PRODUCTS, DAILY_SOURCES, PRICE
from cohortloom.sources.database import Database
from cohortloom.sources.delimited import (
    DELIMITER,
    append_delimited,
    read_delimited,
    write_delimited,
)
from cohortloom.sources.schemas import require_columns
from cohortloom.sources.spellings import NameNormalizer
from cohortloom.sources.statements import as_subquery
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import materialize, resolve_output_folder

__all__ = [
    "export_report",
    "weekly_report_export",
    "weekly_report_by_source",
    "weekly_report_by_channel",
    "weekly_report_since",
    "weekly_report_legacy",
    "daily_report_by_source",
    "daily_report_unfilled",
    "daily_report_legacy",
]

# Reserved `query_file` values: the weekly matrix with and without the `payingMembers` column.
BUNDLED_QUERY = "bundled"
WEEKLY_MATRIX_QUERY = "weekly_matrix"

# Default start dates for the report on recent campaigns.
CAMPAIGNS_SUBSCRIBED_FROM = date(2015, 1, 19)
CAMPAIGNS_PAID_FROM = date(2015, 1, 26)


def build_report(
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
    query_file: str | None = None,
    price: Decimal = PRICE,
    fill: bool = True,
    legacy: bool = False,
) -> DataFrame:
    """Build the cohort report for any sink, sorted by product, source, cohort and pay period.

    See `payment_matrix` for the options that select the cells and `cohort_report` for `price`,
    `fill` and `legacy`. If `query_file` is set, the cells and cohort sizes come from that query
    instead, and the allow-lists and date filters are applied to its result. The collation is
    applied too, because a database may return different spellings of a name within one series.
    """
    if query_file is None:
        matrix = payment_matrix(
            spark,
            data,
            as_of=as_of,
            grain=grain,
            attribution=attribution,
            products=products,
            sources=sources,
            subscribed_from=subscribed_from,
            paid_from=paid_from,
            size_table=size_table,
            size_database=size_database,
            collation=collation,
            file_spans=file_spans,
            legacy=legacy,
        )
    else:
        result = run_query(spark, data, query_file, as_of)
        if collation:
            result, products = _normalize_names(
                materialize(result), "product", collation, products
            )
            result, sources = _normalize_names(result, "source", collation, sources)
        matrix = conform_matrix(result, Grain(grain))
        matrix = filter_sources(filter_products(matrix, products), sources)
        for period_column, start_date in (
            ("cohort", subscribed_from),
            ("payWeek", paid_from),
        ):
            matrix = (
                matrix
                if start_date is None
                else matrix.filter(F.col(period_column) >= start_date)
            )
    return cohort_report(
        matrix, as_of, grain=grain, price=price, fill=fill, legacy=legacy, ordered=True
    )


def read_query_text(query_file: str) -> str:
    """Return the SQL text of a bundled query or a local file."""
    if query_file == BUNDLED_QUERY:
        return (files("cohortloom.plans") / "matrix_with_paying_members.sql").read_text(
            "utf-8"
        )
    if query_file == WEEKLY_MATRIX_QUERY:
        return f"SELECT * EXCEPT (payingMembers) FROM {as_subquery(read_query_text(BUNDLED_QUERY))}"
    return Path(query_file).read_text("utf-8")


def run_query(
    spark: SparkSession, data: Location, query_file: str, as_of: date
) -> DataFrame:
    """Run the SQL from `read_query_text`. Bundled queries use Spark SQL regardless of the input."""
    tables = Tables(spark, data)
    is_bundled = query_file in (BUNDLED_QUERY, WEEKLY_MATRIX_QUERY)
    return (tables.spark_query if is_bundled else tables.query)(
        read_query_text(query_file), as_of=as_of
    )


def export_report(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    delimiter: str = DELIMITER,
    append: bool = False,
    load_id: str | None = None,
    **report_options,
) -> DataFrame:
    """Build the cohort report from the raw tables and export it as delimited text.

    The report shows actual versus possible payments and revenue per subscriber for each cohort and
    period. Accepts the options of `build_report`. The export overwrites `output` unless `append`
    is set; passing a `load_id` makes the append idempotent.

    The other jobs in this module are presets of this one and accept all of its options.
    """
    report = build_report(spark, data, **report_options)
    return export_text(
        report,
        resolve_output_folder(spark, output, "report"),
        delimiter,
        append,
        load_id,
    )


def export_text(
    report: DataFrame,
    folder: str,
    delimiter: str,
    append: bool,
    load_id: str | None = None,
) -> DataFrame:
    """Write `report` as delimited text and read it back. A `load_id` makes appends idempotent."""
    if append:
        append_delimited(report, folder, delimiter, load_id)
    else:
        write_delimited(report, folder, delimiter)
    return read_delimited(report.sparkSession, folder, report.schema, delimiter)


def weekly_report_export(spark: SparkSession, data: Location, **options) -> DataFrame:
    """Export the main report: weekly, by product, across all traffic sources."""
    return export_report(spark, data, **options)


def weekly_report_by_source(
    spark: SparkSession, data: Location, **options
) -> DataFrame:
    """Export the weekly report by the source declared at sign-up."""
    return export_report(spark, data, **{"attribution": Attribution.DECLARED} | options)


def weekly_report_by_channel(
    spark: SparkSession, data: Location, **options
) -> DataFrame:
    """Export the weekly report by tracked source, including its channel label."""
    return export_report(spark, data, **{"attribution": Attribution.TRACKED} | options)


def weekly_report_since(spark: SparkSession, data: Location, **options) -> DataFrame:
    """Export the weekly report for recent campaigns; totals also exclude earlier payments."""
    preset = {
        "subscribed_from": CAMPAIGNS_SUBSCRIBED_FROM,
        "paid_from": CAMPAIGNS_PAID_FROM,
    }
    return export_report(spark, data, **preset | options)


def weekly_report_legacy(spark: SparkSession, data: Location, **options) -> DataFrame:
    """Export the weekly report in legacy mode to reproduce previously published figures."""
    return export_report(spark, data, **{"legacy": True} | options)


def daily_report_by_source(spark: SparkSession, data: Location, **options) -> DataFrame:
    """Export the daily report for the monitored campaign, with milestones at days 1 to 4."""
    preset = {
        "grain": Grain.DAY,
        "attribution": Attribution.DECLARED,
        "products": DAILY_PRODUCTS,
        "sources": DAILY_SOURCES,
    }
    return export_report(spark, data, **preset | options)


def daily_report_unfilled(spark: SparkSession, data: Location, **options) -> DataFrame:
    """Export the daily report for all products and sources, omitting days without payments."""
    preset = {"products": None, "sources": None, "fill": False}
    return daily_report_by_source(spark, data, **preset | options)


def daily_report_legacy(spark: SparkSession, data: Location, **options) -> DataFrame:
    """Export the daily report in legacy mode to reproduce previously published figures."""
    return daily_report_by_source(spark, data, **{"legacy": True} | options)


def _normalize_names(
    df: DataFrame, column: str, collation: str, allow_list: Sequence[str] | None
) -> tuple[DataFrame, Sequence[str] | None]:
    """Normalize `column` and `allow_list` so names equal under `collation` share one spelling."""
    require_columns(df.columns, [column], "The query's result")
    normalizer = NameNormalizer(df, column, collation)
    return normalizer.respell(df), allow_list and normalizer.spelled(allow_list)
