"""Read the input tables from a folder of Parquet tables, a catalog namespace or a database."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.periods import current_week_start
from cohortloom.settings import PLACEHOLDER_PRODUCTS
from cohortloom.sources.buckets import (
    APART,
    BUCKETED,
    SPLIT_TABLES,
    has_bucketed_layout,
)
from cohortloom.sources.database import Database
from cohortloom.sources.file_spans import (
    FileStatsIndex,
    file_version,
    collect_file_versions,
    exclude_file_versions,
)
from cohortloom.sources.files import list_folder
from cohortloom.sources.schemas import (
    EVENT_DAY,
    EVENT_WEEK,
    INPUT_SCHEMAS,
    OPTIONAL_COLUMNS,
    conform_to_schema,
)
from cohortloom.sources.spellings import NameNormalizer
from cohortloom.sources.statements import as_subquery

UNBOUNDED_DURATION = "36500d"

# The column that holds product or source names, by table.
NAME_COLUMNS = {
    "subscriptions": "product",
    "signup_transactions": "source",
    "traffic_rates": "source",
}


@dataclass(frozen=True)
class Namespace:
    """A schema in the session catalog that holds the input tables under their standard names."""

    name: str


# The input location. A string is a folder that contains `<table>.parquet` files or folders.
Location = str | Namespace | Database


class Tables:
    """The input tables at one location, each opened lazily and validated against its schema.

    `needs` lists the optional columns (`recorded_at`, `payout`) that the job reads. If a Spark
    `collation` is given, product and source names that are equal under it are normalized to one
    spelling. `file_spans` is the folder of the file statistics index used to skip files by date.
    """

    # Whether the tables with a subscription id are co-bucketed on it.
    is_bucketed = False

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        needs: Collection[str] = (),
        collation: str | None = None,
        file_spans: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.needs = needs
        self.collation = collation
        self.has_files = not isinstance(location, Database | Namespace)
        self._file_spans = file_spans if self.has_files else None
        self._opened: dict[str, DataFrame] = {}
        self._spellings: dict[str, NameNormalizer] = {}

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.scan("subscriptions")

    @cached_property
    def payments(self) -> DataFrame:
        return self.scan("payments")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.scan("signup_transactions")

    @cached_property
    def entrances(self) -> DataFrame:
        return self.scan("entrances")

    @cached_property
    def rates(self) -> DataFrame:
        return self.scan("traffic_rates")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.scan("calendar_days")

    @cached_property
    def stored_sizes(self) -> DataFrame:
        return self.scan("stored_cohort_sizes")

    def scan(
        self, name: str, since: date | None = None, before: date | None = None
    ) -> DataFrame:
        """Read a table, conformed to its declared schema.

        If the table is partitioned by `event_week` or `event_day`, partitions entirely outside the
        date bounds are pruned. Out-of-range files indexed in `file_spans` are skipped as well. The
        caller must still filter the remaining rows.
        """
        raw_df = self.as_stored(name)
        if self._file_spans and (since or before):
            file_index = FileStatsIndex(self.spark, self._file_spans, name)
            raw_df = file_index.skip_outside(
                raw_df, since or date.min, before or date.max
            )
        for column in {EVENT_WEEK, EVENT_DAY} & set(map(str.lower, raw_df.columns)):
            if since is not None:
                lower_bound = (
                    since if column == EVENT_DAY else current_week_start(since)
                )
                raw_df = raw_df.filter(F.col(column) >= lower_bound)
            if before is not None:
                raw_df = raw_df.filter(F.col(column) < before)
        df = self._conform(raw_df, name)
        should_normalize = self.collation and name in NAME_COLUMNS
        return self.spellings(name).respell(df) if should_normalize else df

    def scan_in_calendar(self, name: str, since: date | None) -> DataFrame:
        """Scan a table for a job that drops dates past the calendar's end, such as outliers."""
        if not (self._file_spans and since):
            return self.scan(name, since)
        last_day = self.calendar.agg(F.max("cal_date")).first()[0] or since
        return self.scan(name, since, last_day + timedelta(days=1))

    def scan_unread(
        self, name: str, processed_versions: Collection[int]
    ) -> tuple[DataFrame, list[int]]:
        """Return the rows and versions of files whose `file_version` is not in `processed_versions`.

        Catalog and database locations have no files to track, so all rows are returned.
        """
        if not self.has_files:
            return self.scan(name), []
        unread_df = exclude_file_versions(self.as_stored(name), processed_versions)
        return self._conform(unread_df, name), collect_file_versions(
            unread_df.select(file_version())
        )

    def with_optional_columns(self, name: str) -> DataFrame:
        """Read a table with its declared schema, including any optional columns it has."""
        raw_df = self.as_stored(name)
        return self._conform(raw_df, name, list(map(str.lower, raw_df.columns)))

    def spellings(self, name: str) -> NameNormalizer:
        """Return the cached name normalizer for a table, built from all rows using `collation`."""
        if name not in self._spellings:
            df = self._conform(self.as_stored(name), name)
            reserved = PLACEHOLDER_PRODUCTS if name == "subscriptions" else ()
            self._spellings[name] = NameNormalizer(
                df, NAME_COLUMNS[name], self.collation, reserved
            )
        return self._spellings[name]

    def spelled(
        self, name: str, allowlist: Sequence[str] | None
    ) -> Sequence[str] | None:
        """Map `allowlist` to the canonical spellings used when reading the table `name`."""
        return (
            self.spellings(name).spelled(allowlist)
            if self.collation and allowlist
            else allowlist
        )

    def parts(self) -> list["Tables"]:
        """Return subsets with disjoint subscription ids: two for a bucketed layout, otherwise one."""
        if isinstance(self.location, Namespace) and has_bucketed_layout(
            self.spark, self.location.name
        ):
            return [_BucketedSubset(self, BUCKETED), _BucketedSubset(self, APART)]
        return [self]

    def exists(self, name: str) -> bool:
        """Return whether the table exists at this location."""
        if isinstance(self.location, Database):
            return self.location.has_table(self.spark, name)
        if isinstance(self.location, Namespace):
            return self.spark.catalog.tableExists(f"{self.location.name}.{name}")
        return bool(list_folder(self.spark, f"{self.location}/{name}.parquet"))

    def as_stored(self, name: str) -> DataFrame:
        """Read the raw table without enforcing a schema."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream a table's existing and newly added files, conformed to its declared schema."""
        if isinstance(self.location, Database):
            raise ValueError(
                "A database cannot be read as a stream; land its rows as files first."
            )
        # By default the file source skips a new file that is a week older than the newest one.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNBOUNDED_DURATION
        )
        if isinstance(self.location, Namespace):
            return self._conform(reader.table(f"{self.location.name}.{name}"), name)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        pattern = f"{self.location}/{{{name}.parquet}}"
        return self._conform(
            reader.schema(self.as_stored(name).schema).parquet(pattern), name
        )

    def query(self, sql: str, **parameters) -> DataFrame:
        """Run a user-supplied query, binding `:name` placeholders from `parameters`.

        For a database, the query is pushed down and runs in its native dialect. Other locations
        use `spark_query`.
        """
        if isinstance(self.location, Database):
            return self.location.scan_query(self.spark, sql, **parameters)
        return self.spark_query(sql, **parameters)

    def spark_query(self, sql: str, **parameters) -> DataFrame:
        """Run a Spark SQL query that references the input tables by their standard names."""
        tokens = set(re.findall(r"\w+", sql.lower()))
        table_names = [
            name for name in INPUT_SCHEMAS if name in tokens and self.exists(name)
        ]
        if not table_names:
            return self.spark.sql(sql, args=parameters)
        # Bind the tables as CTEs scoped to this query, so the session's views are unaffected.
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in table_names
        )
        subquery = as_subquery(sql).replace("{", "{{").replace("}", "}}")
        tables = {name: self.scan(name) for name in table_names}
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM {subquery}", args=parameters, **tables
        )

    def _open(self, name: str) -> DataFrame:
        if isinstance(self.location, Database):
            return self.location.scan_table(self.spark, name)
        if isinstance(self.location, Namespace):
            return self.spark.table(f"{self.location.name}.{name}")
        return self.spark.read.parquet(f"{self.location}/{name}.parquet")

    def _conform(
        self, df: DataFrame, name: str, extra_columns: Collection[str] = ()
    ) -> DataFrame:
        excluded_columns = OPTIONAL_COLUMNS - {*self.needs, *extra_columns}
        declared_fields = INPUT_SCHEMAS[name].items()
        schema = {
            column: dtype
            for column, dtype in declared_fields
            if column not in excluded_columns
        }
        return conform_to_schema(df, schema, f"Table {name}")


class _BucketedSubset(Tables):
    """One subset of a bucketed layout: either the regular ids or those stored separately."""

    def __init__(self, parent: Tables, suffix: str):
        super().__init__(parent.spark, parent.location, parent.needs, parent.collation)
        self.is_bucketed = suffix == BUCKETED
        self._whole = parent
        self._suffix = suffix

    def spellings(self, name: str) -> NameNormalizer:
        return self._whole.spellings(name)

    def _open(self, name: str) -> DataFrame:
        return super()._open(name + self._suffix if name in SPLIT_TABLES else name)
