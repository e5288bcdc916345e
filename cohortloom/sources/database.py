"""JDBC source and sink for relational databases."""

from collections.abc import Collection, Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.sources.key_ranges import PartitionKey, build_range_predicates
from cohortloom.sources.schemas import ID_COLUMNS, require_columns
from cohortloom.sources.statements import (
    NUMBER_TYPES,
    TEXT_TYPES,
    TIME_TYPES,
    Connection,
    as_subquery,
    bind_parameters,
    get_dialect,
)
from cohortloom.sources.workspace import materialize

# A monotonically increasing column of each growing table, so that reads can use index range scans.
PARTITION_COLUMNS = {
    "subscriptions": "recorded_at",
    "payments": "id",
    "entrances": "id",
}
SMALL_TABLES = ("calendar_days", "traffic_rates")

ROW_NUMBER = "cohortloom_row"
JDBC_ROWS_PER_ROUND_TRIP = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC database and its settings. Fields that may hold secrets are excluded from the repr.

    `tables` maps a logical table name to its physical name, or to a parenthesized subquery with an
    alias. `split_columns` overrides a table's partition column, and `connections` is the number of
    partitions read or written in parallel. `options` are passed through to Spark's JDBC source.

    Staging tables and the load ledger are created in `work_schema`, or in the default schema if
    unset. With `read_only`, e.g. on a replica, query results are fetched in one partition instead.
    `checksum` is a SQL template that hashes the string `{}` to an integer, for dialects without a
    known checksum function.

    JDBC converts timestamps through the JVM time zone, which would shift them, so tables with
    timestamp columns are rejected unless the JVMs run in UTC.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    work_schema: str | None = None
    read_only: bool = False
    checksum: str | None = None

    @property
    def can_checksum(self) -> bool:
        """Whether the database can compute `daily_checksums`."""
        return bool(self.checksum or get_dialect(self.url).checksum)

    def connect(self, spark: SparkSession) -> closing[Connection]:
        """Open a connection for short statements, to be used in a `with` block."""
        prefix = f"{self.work_schema}." if self.work_schema else ""
        return closing(Connection(spark, self.url, self._properties(), prefix))

    def table_name(self, name: str) -> str:
        """Resolve a logical table name to its physical name."""
        return self.tables.get(name, name)

    def scan_table(
        self, spark: SparkSession, name: str, where: str = "1 = 1"
    ) -> DataFrame:
        """Read a table in evenly sized range partitions, optionally filtered by a SQL predicate.

        Partitions by the table's split column, falling back to an ID column or any other sortable
        column. A table with no sortable column is read like a query result.
        """
        table = self.table_name(name)
        _require_utc(self._read(spark, table))
        if name in SMALL_TABLES or self.connections < 2:
            return self._read(spark, table, [where])
        with self.connect(spark) as connection:
            if keys := self._keys(connection, name):
                predicates = build_range_predicates(
                    connection, table, keys, self.connections, f"({where})"
                )
                return self._read(spark, table, predicates)
        return self._run_once(spark, f"SELECT * FROM {table} WHERE {where}")

    def scan_days(
        self,
        spark: SparkSession,
        name: str,
        time_column: str,
        days: Collection[date | None],
    ) -> DataFrame:
        """Read the rows whose `time_column` falls on one of `days`. None matches null values."""
        with self.connect(spark) as connection:
            quoted_column = _quote_columns(
                connection, self.table_name(name), [time_column]
            )[time_column]
        return self.scan_table(spark, name, _date_ranges_predicate(quoted_column, days))

    def scan_query(self, spark: SparkSession, sql: str, **parameters) -> DataFrame:
        """Run a query in the database, binding `parameters` to its `:name` placeholders.

        The query runs once, into a staging table with row numbers. That table is read in equal
        ranges, materialized in the shared folder and dropped, so neither task retries nor reuse of
        the result rerun the query. The schema comes from the query's metadata.
        """
        return self._run_once(spark, bind_parameters(sql, parameters))

    def daily_checksums(
        self,
        spark: SparkSession,
        name: str,
        time_column: str,
        columns: Iterable[str],
        days: Collection[date | None] | None = None,
    ) -> dict[date | None, list[int]]:
        """Return the row count and the sum of row hashes over `columns` per day of `time_column`.

        The aggregation runs in the database, so only one row per day is transferred. If `days` is
        given, only those days are read.
        """
        table = self.table_name(name)
        checksum = self.checksum or get_dialect(self.url).checksum
        with self.connect(spark) as connection:
            jdbc_types = {
                name.lower(): jdbc_type
                for name, jdbc_type in connection.column_types(table).items()
            }
            quoted = _quote_columns(connection, table, [time_column, *columns])
            fields = (
                _serialize_value_sql(column, jdbc_types[name])
                for name, column in quoted.items()
            )
            hash_sql = checksum.format(reduce(_concat_sql, fields))
            where = (
                "1 = 1"
                if days is None
                else _date_ranges_predicate(quoted[time_column], days)
            )
            results = connection.ask(f"""SELECT dated, COUNT(*), SUM(hashed) FROM (
                    SELECT CAST({quoted[time_column]} AS DATE) AS dated,
                        CAST({hash_sql} AS DECIMAL(31)) AS hashed
                    FROM {table} WHERE {where}) hashes GROUP BY dated""")
        return {
            day and date.fromisoformat(day[:10]): list(map(int, totals))
            for day, *totals in results
        }

    def columns(self, spark: SparkSession, name: str) -> list[str]:
        """Return a table's column names without reading any rows."""
        return self._read(spark, self.table_name(name)).columns

    def has_table(self, spark: SparkSession, name: str) -> bool:
        """Return whether the table exists."""
        with self.connect(spark) as connection:
            return connection.exists(self.table_name(name))

    def count_rows(self, spark: SparkSession, name: str) -> int:
        """Return a table's row count, computed in the database."""
        with self.connect(spark) as connection:
            return connection.count(self.table_name(name))

    def append(self, df: DataFrame, name: str) -> None:
        """Append `df` to a table by column name, creating the table if needed.

        Not atomic or idempotent: each connection commits independently and a retried task inserts
        duplicates. See `load_rows`.
        """
        _require_utc(df)
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(
            self.url,
            self.table_name(name),
            mode="append",
            properties=self._properties(),
        )

    def _read(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def _run_once(self, spark: SparkSession, sql: str) -> DataFrame:
        single_partition_df = self._read(spark, as_subquery(sql))
        _require_utc(single_partition_df)
        if self.read_only or self.connections < 2:
            return materialize(single_partition_df)
        columns = f"ROW_NUMBER() OVER () AS {ROW_NUMBER}, query_result.*"
        numbered_sql = f"SELECT {columns} FROM {as_subquery(sql)}"
        with self.connect(
            spark
        ) as connection, connection.staging_table() as staging_table:
            create_template = connection.dialect.create_empty
            connection.execute(
                create_template.format(table=staging_table, query=numbered_sql)
            )
            row_count = connection.execute(
                f"INSERT INTO {staging_table} {numbered_sql}"
            )
            connection.index(staging_table, ROW_NUMBER)
            bounds = (
                row_count * i // self.connections for i in range(self.connections + 1)
            )
            predicates = [
                f"{ROW_NUMBER} BETWEEN {lower + 1} AND {upper}"
                for lower, upper in pairwise(bounds)
            ]
            staged_df = self._read(spark, staging_table, predicates)
            return materialize(staged_df.drop(staged_df.columns[0]))

    def _keys(self, connection: Connection, name: str) -> list[PartitionKey]:
        """Return the sortable columns in priority order: split column, ID columns, then others."""
        split_column = (
            self.split_columns.get(name) or PARTITION_COLUMNS.get(name, "")
        ).lower()
        jdbc_types = connection.column_types(self.table_name(name))
        candidates = [
            col
            for col in jdbc_types
            if jdbc_types[col] in NUMBER_TYPES + TEXT_TYPES + TIME_TYPES
        ]
        candidates.sort(
            key=lambda col: (col.lower() != split_column, col.lower() not in ID_COLUMNS)
        )
        return [(connection.quote(col), jdbc_types[col]) for col in candidates]

    def _properties(self) -> dict[str, str]:
        settings = {
            "user": self.user,
            "password": self.password,
            "fetchsize": JDBC_ROWS_PER_ROUND_TRIP,
            "batchsize": JDBC_ROWS_PER_ROUND_TRIP,
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return {key: str(value) for key, value in settings.items() if value is not None}


def _quote_columns(
    connection: Connection, table: str, columns: Iterable[str]
) -> dict[str, str]:
    table_columns, columns = connection.quoted_columns(table), list(columns)
    require_columns(table_columns, columns, f"Table {table}")
    return {name: table_columns[name] for name in columns}


def _date_ranges_predicate(time_column: str, days: Collection[date | None]) -> str:
    """Build a SQL predicate with one `time_column` range per run of consecutive `days`."""
    predicates = [f"{time_column} IS NULL" if None in days else "1 = 0"]
    indexed_days = enumerate(sorted(day for day in days if day))
    for _, run in groupby(indexed_days, lambda pair: pair[1].toordinal() - pair[0]):
        run = [day for _, day in run]
        start, end = (
            f"{{ts '{day} 00:00:00'}}" for day in (run[0], run[-1] + timedelta(days=1))
        )
        predicates.append(f"{time_column} >= {start} AND {time_column} < {end}")
    return " OR ".join(predicates)


def _serialize_value_sql(column: str, jdbc_type: int) -> str:
    """Build SQL that serializes a value, with a terminator to tell null from an empty string."""
    string_sql = (
        f"RTRIM(CAST({column} AS CHAR(40)))"
        if jdbc_type in NUMBER_TYPES + TIME_TYPES
        else column
    )
    return f"COALESCE({_concat_sql(string_sql, "'|'")}, '~')"


def _concat_sql(left: str, right: str) -> str:
    return f"{{fn CONCAT({left}, {right})}}"


def _require_utc(df: DataFrame) -> None:
    """Raise if `df` has `timestamp_ntz` columns and the driver or an executor JVM is not in UTC."""
    if "timestamp_ntz" not in dict(df.dtypes).values():
        return
    spark = df.sparkSession
    zone_id = spark._jvm.java.time.ZoneId
    zone_expr = F.java_method(F.lit("java.time.ZoneId"), F.lit("systemDefault"))
    executor_zones = (
        spark.range(spark.sparkContext.defaultParallelism).select(zone_expr).collect()
    )
    for zone_name in {
        zone_id.systemDefault().toString(),
        *(row[0] for row in executor_zones),
    }:
        if zone_id.of(zone_name).normalized().toString() != "Z":
            raise RuntimeError(
                f"JDBC shifts times in a JVM in {zone_name}; use -Duser.timezone=UTC."
            )
