"""Tests for export formats, row ordering and lossless round trips."""

import csv
import io
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from py4j.protocol import Py4JJavaError

from cohortloom.operators.report import report_schema
from cohortloom.plans import exports, exports_sql, reports, reports_sql
from cohortloom.plans.close import weekly_routine_all_sinks
from cohortloom.sources.delimited import (
    append_delimited,
    read_delimited,
    write_delimited,
)
from cohortloom.sources.markup import read_xml, write_xml
from cohortloom.sources.schemas import SchemaError
from cohortloom.sources.targets import write_table
from tests.support import (
    assert_frames_equal,
    read_data_files,
    collect_sorted_rows,
    run_sql,
)

REPORT_COLUMNS = list(report_schema())
EDGE_CASE_TEXTS = [
    "",
    None,
    " a ",
    "a;b",
    '"',
    '""',
    'a";"b',
    "\\",
    '\\"',
    "#x",
    "null",
    "\\N",
    "<&>]]>",
]
EDGE_CASE_TEXTS += [
    "a\n",
    "a\rb",
    "a\r\nb",
    "\t",
    "\xa0",
    "﻿a",
    "占い😀",
    "</row>",
    "z" * 5_000,
]

SINGLE_CELL_QUERY = """
SELECT 'x' AS `added.later`, 3 AS PAYMENTS, 'unknown' AS A_W, 'Quiz' AS product, 'Net' AS source,
    DATE '2015-10-12' AS cohort, DATE '2015-10-12' AS payweek, 4 AS originalSubscribers,
    4 AS subscribers, 3 AS payers, 1.0000 AS weeks, 4.0000 AS possiblePayments"""


@pytest.fixture
def texts(spark):
    rows = [(text, i, i / 7, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return spark.createDataFrame(
        rows, "first string, place long, share double, last string"
    )


def read_csv_records(directory, delimiter: str = ";") -> list[list[list[str]]]:
    """Parse each exported file with the standard CSV reader and return its records."""
    contents = (
        io.StringIO(raw.decode(), newline="")
        for raw in read_data_files(directory).values()
    )
    return [list(csv.reader(content, delimiter=delimiter)) for content in contents]


@pytest.mark.parametrize("delimiter", [";", ",", "\t"])
def test_delimited_round_trip_preserves_values(spark, texts, tmp_path, delimiter):
    write_delimited(texts, str(tmp_path), delimiter)
    assert_frames_equal(
        read_delimited(spark, str(tmp_path), texts.schema, delimiter), texts
    )
    parsed = [
        row[0] for file in read_csv_records(tmp_path, delimiter) for row in file[1:]
    ]
    assert parsed == [text or "" for text in EDGE_CASE_TEXTS]


def test_append_preserves_existing_files(spark, texts, tmp_path):
    append_delimited(texts, str(tmp_path))
    existing_files = read_data_files(tmp_path)
    append_delimited(texts, str(tmp_path))
    assert existing_files.items() < read_data_files(tmp_path).items()
    assert_frames_equal(
        read_delimited(spark, str(tmp_path), texts.schema), texts.union(texts)
    )
    with pytest.raises(SchemaError):
        append_delimited(texts.drop("last"), str(tmp_path))
    with pytest.raises(SchemaError):
        append_delimited(texts, str(tmp_path), ",")


def test_report_is_globally_sorted_with_header_in_each_file(spark, sample, tmp_path):
    reports.weekly_report_export(spark, sample, output=tmp_path)
    files = read_csv_records(tmp_path)
    assert len(files) > 1 and all(file[0] == REPORT_COLUMNS for file in files)
    keys = [row[1:5] for file in files for row in file[1:]]
    assert keys == sorted(keys)


def test_rerun_overwrites_report(spark, awkward, tmp_path):
    reports.weekly_report_export(spark, awkward, output=tmp_path)
    options = {"delimiter": "|", "fill": False, "price": Decimal(1)}
    report_df = reports.weekly_report_export(spark, awkward, output=tmp_path, **options)
    assert all(file[0] == REPORT_COLUMNS for file in read_csv_records(tmp_path, "|"))
    assert report_df.filter("notes IS NOT NULL OR revenue <> payments").isEmpty()


def test_report_append_delimited_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        result_df = exports.report_append_delimited(spark, awkward, output=tmp_path)
    assert_frames_equal(
        result_df, run_sql(exports_sql.REPORT_APPEND_DELIMITED, awkward)
    )


def test_legacy_xml_and_table_contain_only_paid_report_rows(spark, awkward):
    paid_rows = run_sql(
        f"FROM ({reports_sql.WEEKLY_REPORT_LEGACY}) WHERE notes IS NULL", awkward
    )
    assert_frames_equal(
        exports.report_load_table(spark, awkward, legacy=True), paid_rows
    )
    assert_frames_equal(
        exports.report_export_xml(spark, awkward, legacy=True),
        paid_rows.drop_columns("notes"),
    )


def test_weekly_routine_passes_options_to_enabled_sinks(spark, awkward, tmp_path):
    (tmp_path / "query.sql").write_text(
        f"{SINGLE_CELL_QUERY} UNION ALL {SINGLE_CELL_QUERY.replace('Quiz', 'Other')}"
    )
    options = {
        "query_file": tmp_path / "query.sql",
        "products": ["QUIZ"],
        "to_table": False,
    }
    output_dir = tmp_path / "routine"
    sinks_df = weekly_routine_all_sinks(
        spark, awkward, output=output_dir, legacy=False, **options
    )
    expected = [("text", "quiz", 1), ("text", "quiz", 2), ("xml", "quiz", 1)]
    assert collect_sorted_rows(sinks_df, "sink", "product", "weeks") == expected


def test_failed_write_raises(texts, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        write_delimited(texts, f"{tmp_path}/file/report")


def test_xml_is_well_formed_and_round_trips(spark, texts, tmp_path):
    write_xml(texts.limit(1), str(tmp_path))
    write_xml(texts, str(tmp_path))
    assert_frames_equal(read_xml(spark, str(tmp_path), texts.schema), texts)
    roots = [
        ElementTree.fromstring(content)
        for content in read_data_files(tmp_path).values()
    ]
    rows = [row for root in roots for row in root]
    assert {root.tag for root in roots} == {"data"} and {row.tag for row in rows} == {
        "row"
    }
    assert [element.tag for element in rows[0]] == texts.columns
    assert [row.findtext("last") for row in rows] == EDGE_CASE_TEXTS


def test_xml_is_well_formed_for_empty_input_and_control_characters(spark, tmp_path):
    df = spark.createDataFrame([("a\0b",)], "text string")
    write_xml(df, str(tmp_path))
    assert collect_sorted_rows(read_xml(spark, str(tmp_path), df.schema)) == [("a�b",)]
    write_xml(df.limit(0), str(tmp_path))
    (content,) = read_data_files(tmp_path).values()
    assert ElementTree.fromstring(content).tag == "data"


def test_write_table_appends_by_column_name(spark):
    spark.sql("CREATE TABLE loaded (B STRING, own INT, a BIGINT) USING parquet")
    spark.sql("INSERT INTO loaded VALUES ('before', 7, 0)")
    df = spark.createDataFrame([(1, "new")], "a long, b string")
    with pytest.raises(SchemaError, match="loaded lacks the column.*c"):
        write_table(df.withColumnRenamed("b", "c"), "loaded")
    assert collect_sorted_rows(write_table(df, "loaded")) == [
        ("before", 7, 0),
        ("new", None, 1),
    ]


def run_report_from_query(spark, data, tmp_path, query: str):
    (tmp_path / "query.sql").write_text(query)
    options = {"query_file": tmp_path / "query.sql", "output": tmp_path / "report"}
    return exports.report_from_query(spark, data, **options)


def test_custom_query_preserves_extra_columns_and_column_order(
    spark, awkward, tmp_path
):
    report_df = run_report_from_query(spark, awkward, tmp_path, SINGLE_CELL_QUERY)
    ((header, *rows),) = read_csv_records(tmp_path / "report")
    assert header[:5] == ["added.later", "payments", "A_W", "product", "source"]
    assert header[12:] == REPORT_COLUMNS[11:] and header == report_df.columns
    assert [row[:2] + row[3:5] for row in rows] == [
        ["x", payments, "quiz", "net"] for payments in "30"
    ]
    assert collect_sorted_rows(report_df, "weeks", "possiblePayments") == [
        (1, 4),
        (2, 8),
    ]


@pytest.mark.parametrize(
    ("query", "complaint"),
    [
        (
            SINGLE_CELL_QUERY.replace("AS payers", "AS other"),
            "lacks the column.*payers",
        ),
        (
            f"{SINGLE_CELL_QUERY} UNION ALL {SINGLE_CELL_QUERY.replace('Quiz', 'QUIZ')}",
            "more than once",
        ),
        (
            SINGLE_CELL_QUERY.replace(
                "DATE '2015-10-12' AS payweek", "NULL AS payweek"
            ),
            "without its dates",
        ),
        (f"{SINGLE_CELL_QUERY}, 1 AS Revenue", "adds these columns itself: Revenue"),
    ],
    ids=["column missing", "cell twice", "no date", "name taken"],
)
def test_rejects_query_result_that_is_not_a_valid_matrix(
    spark, awkward, tmp_path, query, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run_report_from_query(spark, awkward, tmp_path, query)
    assert not (tmp_path / "report").exists()
