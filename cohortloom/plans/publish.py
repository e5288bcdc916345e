"""Publish the report for a user-supplied query as an idempotent load."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.periods import Grain
from cohortloom.operators.report import conform_matrix, cohort_report
from cohortloom.plans.exports import union_sink_outputs, load_table
from cohortloom.plans.reports import (
    WEEKLY_MATRIX_QUERY,
    export_text,
    read_query_text,
    run_query,
)
from cohortloom.settings import AS_OF, PRICE
from cohortloom.sources.database import Database
from cohortloom.sources.delimited import DELIMITER
from cohortloom.sources.loads import get_or_compute_load, is_published
from cohortloom.sources.tables import Location
from cohortloom.sources.workspace import resolve_output_folder

__all__ = ["publish_load"]


def publish_load(
    spark: SparkSession,
    data: Location,
    *,
    load_id: str | None = None,
    as_of: date = AS_OF,
    query_file: str = WEEKLY_MATRIX_QUERY,
    output: str | None = None,
    target: str | None = None,
    target_database: Database | None = None,
    grain: Grain = Grain.WEEK,
    price: Decimal = PRICE,
    fill: bool = True,
    legacy: bool = False,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Run a matrix query once and append its report exactly once to a text export and a table.

    The first query result is saved as a snapshot with the export in `output`. Both sinks and all
    retries read that snapshot, so they stay consistent even if the source changes or is
    unavailable. An interrupted load is safe to rerun: each sink receives only its missing data,
    and rerunning a completed load writes nothing.

    Every row is tagged with `load_id`, which defaults to the as-of date. The export receives paid
    and gap-filled rows. The table (see `report_load_table`) receives only paid rows and must also
    have a `load_id` column. Returns the contents of each `sink` after the load, including earlier
    loads.
    """
    load_id, grain = load_id or as_of.isoformat(), Grain(grain)
    output_dir = resolve_output_folder(spark, output, "published-report")
    options = {"grain": grain, "price": price, "fill": fill, "legacy": legacy}

    def fetch_matrix() -> DataFrame:
        matrix = conform_matrix(run_query(spark, data, query_file, as_of), grain)
        if "load_id" in map(str.lower, matrix.columns):
            raise ValueError("A load adds the column load_id itself.")
        return matrix

    snapshot_df = get_or_compute_load(
        spark,
        output_dir,
        load_id,
        [read_query_text(query_file), as_of, options],
        fetch_matrix,
    )

    def build_load_report(ordered: bool) -> DataFrame:
        report_df = cohort_report(snapshot_df, as_of, ordered=ordered, **options)
        return report_df.select(F.lit(load_id).alias("load_id"), "*")

    export_df = build_load_report(ordered=not is_published(spark, output_dir, load_id))
    text_output = export_text(
        export_df, output_dir, delimiter, append=True, load_id=load_id
    )
    table_output = load_table(
        build_load_report(ordered=False), target, target_database, load_id
    )
    return union_sink_outputs({"text": text_output, "table": table_output})
