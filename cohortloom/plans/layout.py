"""Bucketing and file indexing of the input, to reduce shuffle and I/O in downstream jobs."""

from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.attribution import Attribution
from cohortloom.operators.skew import find_hot_keys, estimate_partition_count
from cohortloom.plans.matrices import payment_matrix
from cohortloom.settings import AS_OF
from cohortloom.sources.buckets import (
    APART,
    SPLIT_TABLES,
    write_buckets,
    write_bucketed_layout,
)
from cohortloom.sources.file_spans import FileStatsIndex, file_version
from cohortloom.sources.schemas import EVENT_TIME_COLUMNS, INPUT_SCHEMAS, converted
from cohortloom.sources.tables import Location, Namespace, Tables
from cohortloom.sources.workspace import resolve_output_folder

__all__ = ["bucket_tables", "bucketed_matrix_run", "index_file_spans"]

LAYOUT_COMMENT = "Bucketed input tables, laid out by cohortloom"


def bucket_tables(
    spark: SparkSession,
    data: Location,
    *,
    into: str = "cohorts",
    buckets: int | None = None,
) -> DataFrame:
    """Copy the input into the catalog schema `into`, bucketed and sorted by subscription id.

    Any job can use that schema as its input, and the matrices and reports then join sign-ups,
    sources and payments without a shuffle. Only the rows of hot ids, which are stored separately,
    are still shuffled. Visits are bucketed by their own id. `buckets` defaults to the session's
    shuffle partition count, or more if a bucket would hold too many payments for one task.
    A rerun overwrites the layout; a schema created any other way is rejected. Returns each table's
    total row count and the number of hot-id rows stored separately.
    """
    source = Tables(spark, data)
    table_names = [
        name
        for name in INPUT_SCHEMAS
        if name in EVENT_TIME_COLUMNS or source.exists(name)
    ]
    tables = {name: source.with_optional_columns(name) for name in table_names}
    if not spark.catalog.databaseExists(into):
        _create_schema(spark, into)
    if spark.catalog.getDatabase(
        into
    ).description != LAYOUT_COMMENT or data == Namespace(into):
        raise ValueError(
            f"The schema {into} is the input, or is not an earlier layout."
        )

    buckets = buckets or _estimate_bucket_count(tables["payments"])
    split_tables = {name: tables.pop(name) for name in SPLIT_TABLES if name in tables}
    for name, df in tables.items():
        if name == "entrances":
            write_buckets(df, f"{into}.{name}", buckets, "id")
        else:
            df.write.saveAsTable(f"{into}.{name}", format="parquet", mode="overwrite")
    hot_ids = {
        request_id
        for df in split_tables.values()
        for request_id in find_hot_keys(df, "request_id2")
    }
    write_bucketed_layout(split_tables, into, buckets, hot_ids)

    def count_rows(table_name: str) -> int:
        return spark.table(f"{into}.{table_name}").count()

    row_counts = [
        (
            name,
            count_rows(name),
            count_rows(name + APART) if name in split_tables else 0,
        )
        for name in table_names
    ]
    return spark.createDataFrame(
        row_counts, "table_name string, row_count bigint, rows_apart bigint"
    )


def bucketed_matrix_run(
    spark: SparkSession,
    data: Location,
    *,
    into: str | None = None,
    buckets: int | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Bucket the input once, then build the weekly matrices for all three attribution modes.

    The payments are shuffled only once for all three. If `into` is omitted, the layout is written
    to a new schema in the shared folder.
    """
    if into is None:
        into = f"cohorts_{uuid4().hex}"
        _create_schema(spark, into, resolve_output_folder(spark, None, "bucketed"))
    bucket_tables(spark, data, into=into, buckets=buckets)

    def build_matrix(attribution: Attribution) -> DataFrame:
        cells = payment_matrix(
            spark, Namespace(into), as_of=as_of, attribution=attribution
        )
        return cells.select(F.lit(attribution.value).alias("attribution"), "*")

    return reduce(DataFrame.union, map(build_matrix, Attribution))


def index_file_spans(
    spark: SparkSession, data: str, *, file_spans: str | None = None
) -> DataFrame:
    """Index the event-time ranges of each file of the two fact tables in the folder `file_spans`.

    A job given the same `file_spans` and a date bound skips files with no row within that bound.
    Rerun this when new files arrive; only those are read. Returns the row count, minimum and
    maximum event time, and file count per table and week.
    """
    tables = Tables(spark, data)
    folder = resolve_output_folder(spark, file_spans, "file-spans")
    weekly_stats = []
    if not tables.has_files:
        raise ValueError("Only the files of an input folder can be indexed.")
    for name, time_column in EVENT_TIME_COLUMNS.items():
        raw_df = tables.as_stored(name)
        index = FileStatsIndex(spark, folder, name)
        index.update(raw_df, converted(raw_df, time_column, "timestamp_ntz"))
        current_stats = index.read().join(
            raw_df.select(file_version()).distinct(), "version"
        )
        weekly_stats.append(
            current_stats.select(F.lit(name).alias("table_name"), F.inline("spans"))
        )
    return (
        reduce(DataFrame.union, weekly_stats)
        .groupBy("table_name", "week")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.count("*").alias("files"),
        )
    )


def _estimate_bucket_count(payments: DataFrame) -> int:
    conf = payments.sparkSession.conf
    target_buckets = max(
        int(conf.get("spark.sql.shuffle.partitions")),
        estimate_partition_count(payments) or 1,
    )
    return min(target_buckets, int(conf.get("spark.sql.sources.bucketing.maxBuckets")))


def _create_schema(spark: SparkSession, name: str, folder: str | None = None) -> None:
    statement = f"CREATE SCHEMA IDENTIFIER(:name) COMMENT '{LAYOUT_COMMENT}'"
    spark.sql(
        statement + (" LOCATION :folder" if folder else ""),
        {"name": name, "folder": folder},
    )
