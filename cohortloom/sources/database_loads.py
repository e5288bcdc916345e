"""Atomic, exactly-once loads into a database table.

Executors insert over separate connections that commit independently, and retried tasks insert
duplicates. Rows are therefore written to a staging table, then deduplicated and inserted into the
target in a single transaction. That transaction also records the load ID in a ledger table, which
prevents the load from being applied again.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.sources.database import Database
from cohortloom.sources.loads import MOST_ID_LENGTH, validate_load_id
from cohortloom.sources.schemas import require_columns
from cohortloom.sources.statements import Connection, bind_parameters, text_literal
from cohortloom.sources.workspace import materialize

LEDGER_TABLE = "cohortloom_loads"
_LEDGER_COLUMNS = f"""
    target VARCHAR(200) NOT NULL, load_id VARCHAR({MOST_ID_LENGTH}) NOT NULL,
    row_count DECIMAL(19) NOT NULL, PRIMARY KEY (target, load_id)"""


class IncompleteLoadError(RuntimeError):
    """Raised when not all rows of a load reached the database. The target is left unchanged."""


def load_rows(
    df: DataFrame,
    database: Database,
    name: str,
    load_id: str | None = None,
    replacing: tuple[str, date] | None = None,
) -> None:
    """Atomically insert `df` into an existing table, matching columns by name.

    Nothing is computed or written if `load_id` was already applied to the table. `replacing` is a
    (date column, start date) pair: rows on or after that date are deleted in the same transaction.
    """
    table = database.table_name(name)
    with database.connect(df.sparkSession) as connection:
        table_columns = connection.quoted_columns(table)
        require_columns(table_columns, df.columns, f"Table {name}")
        ledger_entry = (
            None if load_id is None else _LedgerEntry(connection, table, load_id)
        )
        if ledger_entry and ledger_entry.exists():
            return
        with connection.staging_table() as staging_table:
            expected_count = _write_staging_table(df, database, staging_table)
            connection.index(staging_table, connection.quote("row_no"))
            with connection.transaction():
                if ledger_entry:
                    ledger_entry.insert(expected_count)
                if replacing:
                    column, start = replacing
                    delete_sql = f"DELETE FROM {table} WHERE {table_columns[column.lower()]} >= :start"
                    connection.execute(bind_parameters(delete_sql, {"start": start}))
                insert_columns = [
                    table_columns[column.lower()] for column in df.columns
                ]
                inserted_count = connection.execute(
                    _insert_from_staging_sql(
                        connection, staging_table, table, insert_columns
                    )
                )
                if inserted_count != expected_count:
                    raise IncompleteLoadError(
                        f"Only {inserted_count} of {expected_count} rows for {name} were staged."
                    )


class _LedgerEntry:
    """The ledger record for one load into one table. The ledger is created on first use."""

    def __init__(self, connection: Connection, table: str, load_id: str):
        self._connection = connection
        self._ledger = connection.work_prefix + LEDGER_TABLE
        self._target = text_literal(table.lower())
        self._id = text_literal(validate_load_id(load_id))
        if not connection.exists(self._ledger):
            connection.execute(f"CREATE TABLE {self._ledger} ({_LEDGER_COLUMNS})")

    def exists(self) -> bool:
        predicate = f"target = {self._target} AND load_id = {self._id}"
        return self._connection.count(self._ledger, predicate) > 0

    def insert(self, row_count: int) -> None:
        values = f"{self._target}, {self._id}, {row_count}"
        self._connection.execute(f"INSERT INTO {self._ledger} VALUES ({values})")


def _write_staging_table(df: DataFrame, database: Database, staging_table: str) -> int:
    """Stage `df` with a stable `row_no` and a per-attempt `try_no`, and return the row count."""
    renamed_df = df.toDF(*(f"value_{i}" for i in range(len(df.columns))))
    numbered_df = materialize(
        renamed_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    # Spark's built-in random functions return the same values when a task is retried.
    random_uuid = F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))
    database.append(
        numbered_df.withColumn("try_no", F.xxhash64(random_uuid)), staging_table
    )
    return numbered_df.count()


def _insert_from_staging_sql(
    connection: Connection, staging_table: str, table: str, columns: Sequence[str]
) -> str:
    """Build the INSERT of staged rows into `columns` of `table`, deduplicated by `row_no`."""
    values = (f"staged.{connection.quote(f'value_{i}')}" for i in range(len(columns)))
    row_no = connection.quote("row_no")
    try_no = connection.quote("try_no")
    return f"""
        INSERT INTO {table} ({", ".join(columns)})
        SELECT {", ".join(values)} FROM {staging_table} staged
        WHERE NOT EXISTS (
            SELECT 1 FROM {staging_table} again
            WHERE again.{row_no} = staged.{row_no} AND again.{try_no} < staged.{try_no})"""
