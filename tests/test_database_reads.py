"""Tests that JDBC table reads use balanced range partitions and that queries execute only once."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from cohortloom.sources.key_ranges import build_range_predicates
from tests.support import collect_sorted_rows

TEXT_KEYS = [f"visit-{number:x}0" for number in range(900)] + [
    "",
    "é",
    "o'clock",
    "a\\'b",
    "x\ny",
] * 9
TIMESTAMP_KEYS = [
    datetime(2015, 1, 1) + timedelta(microseconds=number**4) for number in range(900)
]
PARTITION_KEY_CASES = {
    "lumpy ids": (
        "BIGINT",
        [*range(800), *range(10**15, 10**15 + 100), -(2**63), 2**63 - 1],
    ),
    "text ids": ("VARCHAR(40)", TEXT_KEYS),
    "texts that the database takes for equal": (
        "VARCHAR(9)",
        ["a", "a ", "a  "] * 250 + ["b"] * 9,
    ),
    "times": ("TIMESTAMP", TIMESTAMP_KEYS),
    "a hot id": ("BIGINT", [*range(500), *[77] * 500]),
    "mostly nulls": ("BIGINT", [*range(300), *[None] * 700]),
}


def fill(spark, derby, connection, sql_type: str, values: list) -> list[tuple]:
    connection.execute(f"CREATE TABLE entrances (id {sql_type}, trafficrateid BIGINT)")
    spark_type = {"TIMESTAMP": "timestamp_ntz", "BIGINT": "bigint"}.get(
        sql_type, "string"
    )
    rows = [(value, index) for index, value in enumerate(values)]
    df = spark.createDataFrame(rows, f"ID {spark_type}, TRAFFICRATEID bigint")
    derby.append(df, "entrances")
    return collect_sorted_rows(df)


def get_partition_sizes(df) -> list[int]:
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def count_staging_tables(connection) -> int:
    return connection.count("sys.systables", "tablename LIKE 'COHORTLOOM_STAGE%'")


@pytest.mark.parametrize("case", PARTITION_KEY_CASES)
def test_partitions_are_balanced_for_any_key_distribution(
    spark, derby, connection, case
):
    expected = fill(spark, derby, connection, *PARTITION_KEY_CASES[case])
    result = derby.scan_table(spark, "entrances")
    assert collect_sorted_rows(result) == expected
    assert max(get_partition_sizes(result)) <= 1.2 * len(expected) / derby.connections


@pytest.mark.parametrize("values", [[], [5], [1, 2], [3] * 50, list(range(0, 500, 5))])
def test_existing_and_new_rows_match_exactly_one_range_predicate(
    spark, derby, connection, values
):
    fill(spark, derby, connection, "BIGINT", values)
    keys = list(connection.column_types("entrances").items())
    predicates = build_range_predicates(connection, "entrances", keys, 4)
    new_rows = [
        f"({visit_id}, {rate_id})"
        for visit_id in ("NULL", -(2**62), 3, 2**62)
        for rate_id in ("NULL", 999)
    ]
    connection.execute(f"INSERT INTO entrances VALUES {', '.join(new_rows)}")
    match_count_expr = " + ".join(
        f"CASE WHEN {predicate} THEN 1 ELSE 0 END" for predicate in predicates
    )
    assert connection.count("entrances", f"{match_count_expr} <> 1") == 0
    assert not any("MOD" in predicate for predicate in predicates)


@pytest.mark.parametrize(
    "options", [{}, {"work_schema": "scratch"}, {"read_only": True}], ids=str
)
def test_query_executes_once_across_multiple_actions(spark, derby, connection, options):
    fill(spark, derby, connection, "BIGINT", [7] * 1_001)
    connection.execute("CREATE SEQUENCE evaluated AS INT START WITH 0")
    query = "SELECT id, NEXT VALUE FOR evaluated AS ticket FROM entrances"
    result = replace(derby, **options).scan_query(spark, query)
    assert result.columns == ["ID", "TICKET"]
    assert (
        collect_sorted_rows(result)
        == collect_sorted_rows(result)
        == [(7, ticket) for ticket in range(1_001)]
    )
    assert connection.ask("VALUES NEXT VALUE FOR evaluated") == [("1001",)]
    assert sorted(get_partition_sizes(result)) == (
        [1_001] if "read_only" in options else [250] * 3 + [251]
    )
    assert count_staging_tables(connection) == 0


def test_empty_and_failing_queries_leave_no_staging_tables(spark, derby, connection):
    fill(spark, derby, connection, "BIGINT", [1, 0])
    assert (
        collect_sorted_rows(
            derby.scan_query(spark, "SELECT id FROM entrances WHERE id > 1;")
        )
        == []
    )
    with pytest.raises(Py4JJavaError, match="divide by zero"):
        derby.scan_query(spark, "SELECT 1 / id AS ratio FROM entrances")
    assert count_staging_tables(connection) == 0
