"""Helpers for tables in the session catalog."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.sources.files import empty_dataframe
from cohortloom.sources.schemas import named
from cohortloom.sources.workspace import resolve_output_folder

# File-based providers, for which a table's data is simply all the files in its location.
FILE_PROVIDERS = ("avro", "csv", "hive", "json", "orc", "parquet")


class TableDetails(NamedTuple):
    """Table metadata: `schema`, unqualified `name`, provider, location and partition columns."""

    schema: str
    name: str
    provider: str
    folder: str
    partitioning: list[str]


def describe_table(spark: SparkSession, table_name: str) -> TableDetails:
    """Return a table's catalog metadata."""
    describe_df = spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": table_name})
    details = {row[0]: row[1] for row in describe_df.collect()}
    return TableDetails(
        details.get("Database", ""),
        details.get("Table", table_name),
        details.get("Provider", "a view").lower(),
        details.get("Location", ""),
        [
            column.name
            for column in spark.catalog.listColumns(table_name)
            if column.isPartition
        ],
    )


def create_unique_table(spark: SparkSession, prefix: str, schema: StructType) -> str:
    """Create an empty Parquet table in the shared folder and return its generated name."""
    table_name = f"{prefix}_{uuid4().hex}"
    folder = resolve_output_folder(spark, None, prefix)
    empty_dataframe(spark, schema).write.saveAsTable(
        table_name, format="parquet", path=folder
    )
    return table_name


def insert_by_name(df: DataFrame, table_name: str) -> None:
    """Append `df` to a table by column name, filling columns missing from `df` with nulls."""
    source_cols = {name.lower() for name in df.columns}
    target_cols = df.sparkSession.table(table_name).columns
    aligned_cols = (
        named(name) if name.lower() in source_cols else F.lit(None)
        for name in target_cols
    )
    df.select(*aligned_cols).write.insertInto(table_name)
