"""Run short SQL statements directly against a database over JDBC. Not used for bulk data."""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# java.sql.Types codes for exact numerics, comparable strings, and dates and timestamps.
NUMBER_TYPES = (-6, -5, 2, 3, 4, 5)
TEXT_TYPES = (-15, -9, 1, 12)
TIME_TYPES = (91, 93)

STAGING_PREFIX = "cohortloom_stage_"


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL templates. `checksum` hashes a string to an integer."""

    row_number: str = "ROW_NUMBER() OVER (ORDER BY {})"
    create_empty: str = "CREATE TABLE {table} AS {query} WHERE 1 = 0"
    checksum: str | None = None


_MYSQL = Dialect(checksum="CAST(CONV(LEFT(MD5({}), 15), 16, 10) AS UNSIGNED)")
DIALECTS = {
    "derby": Dialect(
        "ROW_NUMBER() OVER ()", "CREATE TABLE {table} AS {query} WITH NO DATA"
    ),
    "mariadb": _MYSQL,
    "mysql": _MYSQL,
    "postgresql": Dialect(checksum="hashtextextended({}, 0)"),
}


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL, falling back to standard SQL."""
    return DIALECTS.get(url.removeprefix("jdbc:").partition(":")[0].lower(), Dialect())


class Connection:
    """An open JDBC connection. The library's internal tables are created under `work_prefix`."""

    def __init__(
        self, spark: SparkSession, url: str, properties: dict, work_prefix: str
    ):
        jvm_sql = spark._jvm.org.apache.spark.sql
        scala_properties = spark._jvm.PythonUtils.toScalaMap(properties)
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            url, "unused", scala_properties
        )
        spark_dialect = jvm_sql.jdbc.JdbcDialects.get(url)
        self.dialect = get_dialect(url)
        self.quote = spark_dialect.quoteIdentifier
        self.work_prefix = work_prefix
        self._jdbc = spark_dialect.createConnectionFactory(options).apply(-1)

    def close(self) -> None:
        self._jdbc.close()

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with closing(self._jdbc.createStatement()) as statement:
            return statement.executeLargeUpdate(sql)

    def ask(self, sql: str) -> list[tuple[str | None, ...]]:
        """Fetch all rows of a small query, with values as database-formatted strings."""
        with closing(self._jdbc.createStatement()) as statement:
            result_set, rows = statement.executeQuery(sql), []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(tuple(map(result_set.getString, column_indexes)))
            return rows

    def count(self, table: str, where: str = "1 = 1") -> int:
        """Count the rows of `table` that match the `where` predicate."""
        return int(self.ask(f"SELECT COUNT(*) FROM {table} WHERE {where}")[0][0])

    def column_types(self, table: str) -> dict[str, int]:
        """Map each column name of `table` to its JDBC type code."""
        with closing(self._jdbc.createStatement()) as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnLabel(i): metadata.getColumnType(i)
                for i in column_indexes
            }

    def quoted_columns(self, table: str) -> dict[str, str]:
        """Map each lowercase column name of `table` to its quoted SQL identifier."""
        return {name.lower(): self.quote(name) for name in self.column_types(table)}

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        try:
            return bool(self.column_types(table))
        except Py4JJavaError:
            return False

    def index(self, table: str, column: str) -> None:
        """Create an index on a column of a staging table."""
        self.execute(f"CREATE INDEX {_new_staging_name()} ON {table} ({column})")

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run the block in a transaction, committing on success and rolling back on error."""
        self._jdbc.setAutoCommit(False)
        try:
            yield
            self._jdbc.commit()
        finally:
            self._jdbc.rollback()
            self._jdbc.setAutoCommit(True)

    @contextmanager
    def staging_table(self) -> Iterator[str]:
        """Yield a unique staging table name, and drop the table on exit if it was created."""
        table = self.work_prefix + _new_staging_name()
        try:
            yield table
        finally:
            if self.exists(table):
                self.execute(f"DROP TABLE {table}")


def as_subquery(sql: str) -> str:
    """Wrap a query as an aliased subquery for use in a FROM clause."""
    # The newline prevents a trailing SQL comment from commenting out the closing parenthesis.
    return f"({sql.strip().removesuffix(';')}\n) query_result"


def text_literal(text: str) -> str | None:
    """Quote `text` as a SQL literal, or return None if it has dialect-dependent characters."""
    if "\\" in text or not text.isprintable():
        return None
    return "'" + text.replace("'", "''") + "'"


def bind_parameters(sql: str, parameters: Mapping[str, date | int]) -> str:
    """Replace each `:name` placeholder outside quotes and comments with a JDBC literal."""

    def render_literal(match: re.Match) -> str:
        if match[1] is None:
            return match[0]
        if match[1] not in parameters:
            raise ValueError(f"The query has the unknown parameter :{match[1]}.")
        value = parameters[match[1]]
        return f"{{d '{value}'}}" if isinstance(value, date) else f"{value:d}"

    skip_pattern = r"""'[^']*'|"[^"]*"|`[^`]*`|(?:--|\#)[^\n]*|/\*.*?\*/|::"""
    return re.sub(rf"(?s){skip_pattern}|:([A-Za-z_]\w*)", render_literal, sql)


def _new_staging_name() -> str:
    return STAGING_PREFIX + uuid4().hex[:12]
