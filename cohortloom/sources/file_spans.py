"""Per-file timestamp statistics for plain Parquet tables, used to skip files by date range.

Parquet's own statistics do not help here: Spark ignores them for `timestamp_ntz` columns, and a
single outlier date would make a file's min/max range too wide to prune. Ranges are therefore
recorded per week.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.functions.periods import start_of_day, week_bucket
from cohortloom.sources.files import read_table

_FILE_VERSION_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_SPAN_TYPE = "struct<week: date, row_count: bigint, first_time: timestamp_ntz, last_time: timestamp_ntz>"
SPANS_SCHEMA = f"version bigint, file string, spans array<{_SPAN_TYPE}>"


def file_version() -> Column:
    """Return a hash that identifies a row's source file and changes when the file is modified."""
    return F.expr(_FILE_VERSION_EXPR).alias("version")


def exclude_file_versions(scan_df: DataFrame, versions: Collection[int]) -> DataFrame:
    """Exclude file versions from a scan. Spark prunes them from its listing without opening them."""
    if not versions:
        return scan_df
    # A single SQL string is much faster to send to the JVM than a long list of literals.
    return scan_df.filter(
        f"{_FILE_VERSION_EXPR} NOT IN ({', '.join(f'{version}L' for version in versions)})"
    )


def collect_file_versions(df: DataFrame) -> list[int]:
    """Collect the distinct `version` values: 8 bytes per file, less than Spark's file listing."""
    return df.select("version").distinct().toArrow()["version"].to_pylist()


class FileStatsIndex:
    """A data-skipping index for one fact table, stored in `folder` with one row per file version.

    The index is only used to exclude files. New or modified files are read as usual.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark = spark
        self._folder = f"{folder}/{name}"

    def read(self) -> DataFrame:
        """Return each file's version, path, and row count and min/max time per non-empty week."""
        return read_table(self._spark, self._folder, StructType.fromDDL(SPANS_SCHEMA))

    def update(self, scan_df: DataFrame, event_time: Column) -> None:
        """Add the unindexed files of `scan_df` to the index, reading only those files."""
        unindexed_df = exclude_file_versions(
            scan_df, collect_file_versions(self.read())
        )
        file_path = F.col("_metadata.file_path").alias("file")
        file_times_df = unindexed_df.select(
            file_version(), file_path, event_time.alias("time")
        )
        weekly_stats_df = file_times_df.groupBy(
            "version", "file", week_bucket("time").alias("week")
        ).agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        spans = F.collect_list(F.struct(*weekly_stats_df.columns[2:])).alias("spans")
        weekly_stats_df.groupBy("version", "file").agg(spans).write.mode(
            "append"
        ).parquet(self._folder)

    def skip_outside(self, scan_df: DataFrame, since: date, before: date) -> DataFrame:
        """Prune the files of `scan_df` that are known to have no rows in [`since`, `before`)."""

        def overlaps_range(span: Column) -> Column:
            overlaps = (span.last_time >= start_of_day(since)) & (
                span.first_time < start_of_day(before)
            )
            return span.week.isNotNull() & overlaps

        return exclude_file_versions(
            scan_df,
            collect_file_versions(
                self.read().filter(~F.exists("spans", overlaps_range))
            ),
        )
