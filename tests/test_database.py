"""Tests for JDBC reads and writes, using the in-memory Derby database bundled with Spark."""

from contextlib import closing
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cohortloom.operators.report import report_schema
from cohortloom.plans import (
    close,
    close_sql,
    exports,
    exports_sql,
    matrices,
    matrices_sql,
    sizes,
    steps,
)
from cohortloom.sources.database import Database
from cohortloom.sources.schemas import SchemaError, to_ddl
from tests.support import assert_frames_equal, collect_sorted_rows, run_sql

# Dummy credentials used only by these tests.
PASSWORD = "not-a-real-password"
TABLES = ("subscriptions", "payments", "calendar_days", "stored_cohort_sizes")


@pytest.fixture(scope="module")
def database(spark, awkward) -> Database:
    database = Database(
        "jdbc:derby:memory:billing;create=true",
        user="analyst",
        password=PASSWORD,
        tables={"payments": "charges"},
        connections=3,
    )
    for table in TABLES:
        df = spark.read.parquet(f"{awkward}/{table}.parquet")
        database.append(df.toDF(*map(str.upper, df.columns)), table)
    return database


def test_job_reads_directly_from_database(spark, database, awkward):
    expected = run_sql(matrices_sql.WEEKLY_MATRIX_BY_PRODUCT, awkward)
    assert_frames_equal(matrices.weekly_matrix_by_product(spark, database), expected)


def test_table_read_is_partitioned_and_does_not_leak_password(spark, database):
    payments = database.scan_table(spark, "payments")
    assert payments.rdd.getNumPartitions() > database.connections
    assert PASSWORD not in repr(database) + payments._jdf.queryExecution().toString()


@pytest.mark.parametrize(
    ("table", "column", "values"),
    [
        (
            "entrances",
            "ID",
            [f"visit-{number:x}" for number in range(900)] + ["", "é", None],
        ),
        ("payments", "ID", [*range(0, 2_700, 3), -(2**63), 2**63 - 1, None]),
        ("subscriptions", "REQUEST_ID2", [*range(900), 2**40]),
    ],
    ids=["text ids", "lumpy ids", "no arrival time"],
)
def test_table_and_query_reads_have_balanced_partitions(
    spark, database, table, column, values
):
    database = replace(database, tables={table: f"uneven_{table}"})
    source_df = spark.createDataFrame([(value,) for value in values], [column])
    database.append(source_df, table)
    query = f"SELECT * FROM uneven_{table}"
    for result in (
        database.scan_table(spark, table),
        database.scan_query(spark, query),
    ):
        assert collect_sorted_rows(result) == collect_sorted_rows(source_df)
        partition_sizes = result.groupBy(F.spark_partition_id()).count()
        assert partition_sizes.agg(F.max("count")).first()[0] < 0.45 * len(values)


def test_timestamps_are_preserved_in_utc_and_non_utc_jvm_is_rejected(spark, database):
    java = spark._jvm.java
    with closing(
        java.sql.DriverManager.getConnection(database.url, "analyst", PASSWORD)
    ) as conn:
        conn.createStatement().execute("CREATE TABLE moments (moment TIMESTAMP)")
        conn.createStatement().execute(
            "INSERT INTO moments VALUES ('2015-06-01 00:30:00')"
        )
    timezone_cls = java.util.TimeZone
    original_timezone = java.util.TimeZone.getDefault()
    try:
        timezone_cls.setDefault(timezone_cls.getTimeZone("UTC"))
        assert collect_sorted_rows(database.scan_table(spark, "moments")) == [
            (datetime(2015, 6, 1, 0, 30),)
        ]
        timezone_cls.setDefault(timezone_cls.getTimeZone("Asia/Tokyo"))
        with pytest.raises(RuntimeError, match="Asia/Tokyo"):
            database.scan_table(spark, "moments")
    finally:
        timezone_cls.setDefault(original_timezone)


def test_query_is_pushed_down_with_bound_date_parameter(spark, database, tmp_path):
    query = "SELECT MAX(cal_date) eve, ':as_of' word FROM calendar_days WHERE cal_date < :as_of"
    (tmp_path / "query.sql").write_text(f"{query} -- it's :not a parameter")
    result = steps.scan_query(spark, database, query_file=tmp_path / "query.sql")
    assert result.columns == ["EVE", "WORD"] and collect_sorted_rows(result) == [
        (date(2015, 10, 27), ":as_of")
    ]
    with pytest.raises(ValueError, match="unknown parameter :as_of"):
        database.scan_query(spark, query)


def test_bundled_query_runs_in_spark_on_database_tables(spark, database, awkward):
    assert_frames_equal(
        steps.scan_query(spark, database), steps.scan_query(spark, awkward)
    )


def test_cohort_sizes_are_stored_in_database_table(spark, database, awkward):
    options = {"size_table": "database:kept_sizes", "size_database": database}
    sizes.refresh_cohort_sizes(spark, awkward, **options)
    report = close.weekly_close_run(spark, awkward, **options)
    assert_frames_equal(report, run_sql(close_sql.WEEKLY_CLOSE_RUN, awkward))


def test_report_load_matches_target_columns_by_name(spark, database, awkward):
    reversed_columns_df = spark.createDataFrame(
        [], to_ddl(dict(reversed(report_schema().items())))
    )
    database.append(reversed_columns_df, "quality")
    database.append(reversed_columns_df.drop("rps"), "narrow")

    loaded_df = exports.report_load_table(
        spark, awkward, target="quality", target_database=database
    )
    assert_frames_equal(
        loaded_df.select(*report_schema()),
        run_sql(exports_sql.REPORT_LOAD_TABLE, awkward),
    )
    with pytest.raises(SchemaError, match="rps"):
        exports.report_load_table(
            spark, awkward, target="narrow", target_database=database
        )
    assert collect_sorted_rows(database.scan_table(spark, "narrow")) == []
