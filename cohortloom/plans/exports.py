"""Additional report sources and sinks: custom queries, appended text, XML and tables."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.plans.reports import BUNDLED_QUERY, build_report, export_report
from cohortloom.settings import AS_OF
from cohortloom.sources.catalog import create_unique_table
from cohortloom.sources.database import Database
from cohortloom.sources.delimited import DELIMITER
from cohortloom.sources.markup import read_xml, write_xml
from cohortloom.sources.tables import Location
from cohortloom.sources.targets import write_table
from cohortloom.sources.workspace import resolve_output_folder

__all__ = [
    "report_append_delimited",
    "report_export_xml",
    "report_load_table",
    "report_from_query",
]


def report_append_delimited(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    delimiter: str = DELIMITER,
    **report_options,
) -> DataFrame:
    """Overwrite an export with last week's report, then append this week's for comparison.

    To accumulate successive runs in one export, use `export_report` with `append`.
    """
    folder = resolve_output_folder(spark, output, "report-runs")
    options = {"output": folder, "delimiter": delimiter, **report_options}
    export_report(spark, data, as_of=as_of - timedelta(weeks=1), **options)
    return export_report(spark, data, as_of=as_of, append=True, **options)


def report_export_xml(
    spark: SparkSession, data: Location, *, output: str | None = None, **report_options
) -> DataFrame:
    """Export the report's paid rows as XML, overwriting the export in `output`."""
    report = _build_report_for_paid_rows(spark, data, report_options)
    return export_xml(report, resolve_output_folder(spark, output, "report-xml"))


def report_load_table(
    spark: SparkSession,
    data: Location,
    *,
    target: str | None = None,
    target_database: Database | None = None,
    load_id: str | None = None,
    **report_options,
) -> DataFrame:
    """Insert the report's paid rows into the existing table `target`, matching columns by name.

    The table is in `target_database` if given, otherwise in the session catalog. Without a
    `target`, the rows go to a new catalog table. Passing a `load_id` makes the insert idempotent.
    """
    report = _build_report_for_paid_rows(spark, data, report_options)
    return load_table(report, target, target_database, load_id)


def report_from_query(spark: SparkSession, data: Location, **options) -> DataFrame:
    """Build a report from the result of any matrix query and export it as delimited text.

    The query must return the eleven matrix columns, in any order, with one row per cell. Extra
    columns are preserved and copied into gap-fill rows. See `Tables.query` for where it runs. The
    default query is the weekly matrix with the number of paying members in each cell.
    """
    return export_report(spark, data, **{"query_file": BUNDLED_QUERY} | options)


def export_xml(report: DataFrame, folder: str) -> DataFrame:
    """Write the paid rows of `report` as XML and read the export back."""
    paid_rows = _drop_gap_fill_rows(report).drop("notes")
    write_xml(paid_rows, folder)
    return read_xml(report.sparkSession, folder, paid_rows.schema)


def load_table(
    report: DataFrame,
    target: str | None,
    database: Database | None,
    load_id: str | None = None,
) -> DataFrame:
    """Insert the paid rows of `report` into a table and read the table back."""
    if target is None:
        if database is not None:
            raise ValueError(
                "Loading into a database needs the name of the target table."
            )
        target = create_unique_table(
            report.sparkSession, "cohort_report", report.schema
        )
    return write_table(_drop_gap_fill_rows(report), target, database, load_id)


def union_sink_outputs(sink_outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the contents of several sinks, labelling each row with its `sink` name."""
    labelled = (
        df.select(F.lit(sink).alias("sink"), "*") for sink, df in sink_outputs.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def _build_report_for_paid_rows(
    spark: SparkSession, data: Location, options: dict
) -> DataFrame:
    """Build the report, skipping gap filling unless `legacy`, where fill rows can set milestones."""
    return build_report(
        spark, data, **options | ({} if options.get("legacy") else {"fill": False})
    )


def _drop_gap_fill_rows(report: DataFrame) -> DataFrame:
    return report.filter(F.col("notes").isNull())
