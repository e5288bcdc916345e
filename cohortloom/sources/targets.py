"""Load rows into an existing catalog or database table."""

from uuid import uuid4

from pyspark.sql import DataFrame

from cohortloom.sources.catalog import FILE_PROVIDERS, insert_by_name, describe_table
from cohortloom.sources.database import Database
from cohortloom.sources.database_loads import load_rows
from cohortloom.sources.loads import publish_files
from cohortloom.sources.schemas import require_columns


def write_table(
    rows: DataFrame,
    table: str,
    database: Database | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Append `rows` to `table` by column name and return the updated table.

    Existing rows are preserved. Nothing is inserted if the table lacks a column of `rows`; columns
    that exist only in the table are left null. With a `load_id` the load is idempotent across
    interruptions and retries; a catalog table must then use a plain file format.
    """
    spark = rows.sparkSession
    if database is not None:
        load_rows(rows, database, table, load_id)
        return database.scan_table(spark, table)

    require_columns(spark.table(table).columns, rows.columns, f"Table {table}")
    if load_id is None:
        insert_by_name(rows, table)
    else:
        _publish(rows, table, load_id)
    return spark.table(table)


def _publish(rows: DataFrame, table: str, load_id: str) -> None:
    """Stage `rows` with the format and partitioning of `table`, then move the files into it."""
    spark = rows.sparkSession
    details = describe_table(spark, table)
    if details.provider not in FILE_PROVIDERS:
        raise ValueError(
            f"A load id needs a table of plain files; {table} is {details.provider}."
        )

    def write_staging_files(folder: str) -> None:
        staging_table = f"`{details.schema}`.staged_{uuid4().hex}"
        like_clause = f"LIKE `{details.schema}`.`{details.name}`"
        spark.sql(
            f"CREATE TABLE {staging_table} {like_clause} LOCATION :folder",
            {"folder": folder},
        )
        try:
            insert_by_name(rows, staging_table)
        finally:
            spark.sql(f"DROP TABLE {staging_table}")

    publish_files(spark, details.folder, load_id, write_staging_files)
    if details.partitioning:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
