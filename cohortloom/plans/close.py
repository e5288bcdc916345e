"""The weekly close: all end-of-week processing, run as a single job."""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.periods import last_complete_week
from cohortloom.operators.attribution import Attribution
from cohortloom.operators.checks import find_filled_gaps, find_pre_cohort_payments
from cohortloom.operators.matrix import build_matrix_from_cells
from cohortloom.operators.report import cohort_report
from cohortloom.plans.exports import union_sink_outputs, export_xml, load_table
from cohortloom.plans.inputs import load_cells_and_members, normalize_size_table_names
from cohortloom.plans.reports import build_report, export_text
from cohortloom.plans.sizes import REFRESH_START, refresh_cohort_sizes
from cohortloom.settings import AS_OF, PRICE
from cohortloom.sources.database import Database
from cohortloom.sources.delimited import DELIMITER, read_delimited, write_delimited
from cohortloom.sources.files import save_table
from cohortloom.sources.loads import get_or_compute_load, resumed_load
from cohortloom.sources.spellings import LOOSE_COLLATION
from cohortloom.sources.tables import Location, Tables
from cohortloom.sources.workspace import resolve_output_folder

__all__ = ["weekly_close_run", "collated_close_run", "weekly_routine_all_sinks"]

# Report options that also apply to the cohort size refresh.
SIZE_OPTIONS = (
    "size_table",
    "size_database",
    "grain",
    "attribution",
    "collation",
    "file_spans",
)


def weekly_close_run(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    size_table: str | None = None,
    size_database: Database | None = None,
    as_of: date = AS_OF,
    start: date = REFRESH_START,
    attribution: Attribution = Attribution.NONE,
    products: Sequence[str] | None = None,
    sources: Sequence[str] | None = None,
    collation: str | None = None,
    file_spans: str | None = None,
    price: Decimal = PRICE,
    fill: bool = True,
    legacy: bool = False,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Refresh the size table from `start`, build the weekly report from it, and write warnings.

    Writes `matrix`, the delimited `report`, `warnings/pre_cohort_series` and
    `warnings/stalled_series` under `output`, plus `cohort_sizes` unless `size_table` is given.
    Every stage overwrites its own output and the refresh is idempotent, so a run that fails at any
    point can simply be rerun. See `payment_matrix` for the options that select the cells.
    """
    # Opening the inputs validates their schemas, so a bad extract fails before anything is written.
    tables = Tables(spark, data, collation=collation)
    attribution = Attribution(attribution)
    filters = {"products": products, "sources": sources}
    cells, members = load_cells_and_members(tables, attribution, as_of, **filters)

    folder = resolve_output_folder(spark, output, "weekly-close")
    refreshed_sizes = refresh_cohort_sizes(
        spark,
        data,
        start=start,
        size_table=size_table or f"{folder}/cohort_sizes",
        size_database=size_database,
        attribution=attribution,
        collation=collation,
        file_spans=file_spans,
    )
    sizes = normalize_size_table_names(tables, refreshed_sizes, attribution)
    matrix = build_matrix_from_cells(cells, members, sizes=sizes, legacy=legacy)
    matrix = save_table(matrix, f"{folder}/matrix")

    report = cohort_report(
        matrix, as_of, price=price, fill=fill, legacy=legacy, ordered=True
    )
    write_delimited(report, f"{folder}/report", delimiter)

    filled_gaps = find_filled_gaps(matrix, last_complete_week(as_of))
    save_table(find_pre_cohort_payments(matrix), f"{folder}/warnings/pre_cohort_series")
    save_table(filled_gaps, f"{folder}/warnings/stalled_series")
    return read_delimited(spark, f"{folder}/report", report.schema, delimiter)


def collated_close_run(
    spark: SparkSession, data: Location, **close_options
) -> DataFrame:
    """Run the weekly close with a collation that ignores case, accents and trailing spaces.

    Many databases compare strings this way, so this reproduces figures published from one. Names
    that compare equal are merged into one member, one series and one size (the sum of their stored
    rows). The collation also applies to the placeholder and the allow-lists. The report shows the
    minimum lowercase spelling.
    """
    return weekly_close_run(
        spark, data, **{"collation": LOOSE_COLLATION} | close_options
    )


def weekly_routine_all_sinks(
    spark: SparkSession,
    data: Location,
    *,
    output: str | None = None,
    start: date = REFRESH_START,
    to_text: bool = True,
    to_xml: bool = True,
    to_table: bool = True,
    delimiter: str = DELIMITER,
    append: bool = False,
    target: str | None = None,
    target_database: Database | None = None,
    load_id: str | None = None,
    **report_options,
) -> DataFrame:
    """Refresh cohort sizes, compute the report once, and write it to the text, XML and table sinks.

    This job produced the figures published so far, so `legacy` is enabled by default. Writes
    `report` and `xml` under `output`, plus `cohort_sizes` unless `size_table` is given; see
    `report_load_table` for `target`. The XML and table sinks receive only the paid rows. Returns
    the contents of each enabled `sink` after the run.

    Rerunning with the same options resumes an interrupted run: the saved report is reused and no
    sink receives duplicate rows. With a `load_id`, rerunning a completed run is also idempotent.
    """
    if not (to_text or to_xml or to_table):
        raise ValueError("Turn on at least one of to_text, to_xml and to_table.")
    folder = resolve_output_folder(spark, output, "weekly-routine")
    options = {"legacy": True, "size_table": f"{folder}/cohort_sizes"} | report_options
    size_options = {name: options[name] for name in SIZE_OPTIONS if name in options}

    def compute_report() -> DataFrame:
        refresh_cohort_sizes(spark, data, start=start, **size_options)
        report = build_report(spark, data, **options)
        return report.withColumn("_line", F.monotonically_increasing_id())

    run_params, sinks = [start, options], {}
    with (
        nullcontext(load_id) if load_id else resumed_load(spark, folder, run_params)
    ) as active_load_id:
        saved_report = get_or_compute_load(
            spark, folder, active_load_id, run_params, compute_report
        )
        report = saved_report.orderBy("_line").drop("_line")
        if to_text:
            sinks["text"] = export_text(
                report, f"{folder}/report", delimiter, append, active_load_id
            )
        if to_xml:
            sinks["xml"] = export_xml(report, f"{folder}/xml")
        if to_table:
            sinks["table"] = load_table(
                saved_report.drop("_line"), target, target_database, active_load_id
            )
    return union_sink_outputs(sinks)
