"""Storage backends for cohort sizes: a Parquet folder, a catalog table, or a database table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortloom.sources.catalog import describe_table
from cohortloom.sources.database import Database
from cohortloom.sources.database_loads import load_rows
from cohortloom.sources.partitioned import PartitionedTable
from cohortloom.sources.schemas import INPUT_SCHEMAS, conform_to_schema, to_ddl
from cohortloom.sources.workspace import resolve_output_folder

SIZE_SCHEMA = INPUT_SCHEMAS["stored_cohort_sizes"]
IN_CATALOG, IN_DATABASE = "catalog:", "database:"


class FolderSizeTable:
    """A Parquet folder. One that is refreshed is partitioned by cohort."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def read(self) -> DataFrame:
        """Read the stored cohort sizes."""
        if PartitionedTable.is_kept_in(self._spark, self._folder):
            return self._table().read()
        return conform_to_schema(
            self._spark.read.parquet(self._folder), SIZE_SCHEMA, "The size table"
        )

    def is_new(self) -> bool:
        """Return whether the table has never been populated."""
        table = self._table()
        return table.progress is None and not table.partitions()

    def replace_from(self, first_cohort: date, sizes_df: DataFrame) -> None:
        """Idempotently overwrite the cohorts from `first_cohort` onward with `sizes_df`."""
        table = self._table()
        stale_cohorts = {
            cohort for cohort in table.partitions() if cohort >= first_cohort
        }
        table.commit(
            sizes_df,
            {"refreshed_from": first_cohort.isoformat()},
            replacing=stale_cohorts,
        )

    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self._spark, self._folder, to_ddl(SIZE_SCHEMA), "cohort"
        )


class CatalogSizeTable:
    """A table of the session's catalog. One that is refreshed is Parquet, partitioned by cohort."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name = spark, name

    def read(self) -> DataFrame:
        return conform_to_schema(
            self._spark.table(self._name), SIZE_SCHEMA, f"Table {self._name}"
        )

    def is_new(self) -> bool:
        return not self._spark.catalog.tableExists(self._name) or self._files().is_new()

    def replace_from(self, first_cohort: date, sizes_df: DataFrame) -> None:
        catalog = self._spark.catalog
        if not catalog.tableExists(self._name):
            sizes_df.limit(0).write.saveAsTable(
                self._name, format="parquet", partitionBy="cohort"
            )
        self._files().replace_from(first_cohort, sizes_df)
        catalog.recoverPartitions(self._name)

    def _files(self) -> FolderSizeTable:
        details = describe_table(self._spark, self._name)
        if (details.provider, details.partitioning) != ("parquet", ["cohort"]):
            raise ValueError(
                f"{self._name} is not a Parquet table partitioned by cohort."
            )
        return FolderSizeTable(self._spark, details.folder)


class DatabaseSizeTable:
    """Cohort sizes in a database table, which is created if it does not exist.

    New sizes are computed and staged first, then replace the old rows in a single transaction.
    """

    def __init__(self, spark: SparkSession, database: Database, name: str):
        self._spark = spark
        self._database = database
        self._name = name

    def read(self) -> DataFrame:
        raw_df = self._database.scan_table(self._spark, self._name)
        return conform_to_schema(raw_df, SIZE_SCHEMA, f"Table {self._name}")

    def is_new(self) -> bool:
        self._database.append(
            self._spark.createDataFrame([], to_ddl(SIZE_SCHEMA)), self._name
        )
        return self._database.count_rows(self._spark, self._name) == 0

    def replace_from(self, first_cohort: date, sizes_df: DataFrame) -> None:
        load_rows(
            sizes_df, self._database, self._name, replacing=("cohort", first_cohort)
        )


def open_size_table(
    spark: SparkSession, location: str | None, database: object = None
) -> FolderSizeTable | CatalogSizeTable | DatabaseSizeTable:
    """Open the size table at `location`: a folder, `catalog:NAME`, or `database:NAME` in `database`."""
    location = resolve_output_folder(spark, location, "cohort-sizes")
    if location.startswith(IN_CATALOG):
        return CatalogSizeTable(spark, location.removeprefix(IN_CATALOG))
    if not location.startswith(IN_DATABASE):
        return FolderSizeTable(spark, location)
    if not isinstance(database, Database):
        raise ValueError(
            f"The size table {location} needs the connection of a database."
        )
    return DatabaseSizeTable(spark, database, location.removeprefix(IN_DATABASE))
