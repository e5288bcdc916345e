"""Tests that loads reach each sink exactly once, regardless of where a failure occurs."""

from datetime import date
from functools import partial
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.operators.report import report_schema
from cohortloom.plans import close, publish
from cohortloom.sources import loads
from cohortloom.sources.catalog import create_unique_table
from cohortloom.sources.database import Database
from cohortloom.sources.database_loads import IncompleteLoadError
from cohortloom.sources.delimited import append_delimited, read_delimited
from cohortloom.sources.schemas import to_ddl
from cohortloom.sources.size_tables import SIZE_SCHEMA, DatabaseSizeTable
from cohortloom.sources.statements import Connection
from cohortloom.sources.targets import write_table
from tests.extracts import at, append_table_file, write_extract
from tests.support import Stopped, collect_sorted_rows, inject_failure


@pytest.fixture
def rows(spark):
    """Return a multi-partition DataFrame with many duplicate rows."""
    range_df = spark.range(60, numPartitions=3)
    return range_df.selectExpr("id % 4 AS figure", "CAST(id % 2 AS STRING) AS name")


@pytest.fixture(params=["text", "table", "partitioned and bucketed table"])
def deliver_to_sink(request, spark, tmp_path):
    """Return a function that writes to a file-based sink under a load ID and reads the sink back."""
    if request.param == "text":

        def deliver_to_text_sink(df, load_id: str):
            append_delimited(df, f"{tmp_path}/an export", load_id=load_id)
            return read_delimited(spark, f"{tmp_path}/an export", df.schema)

        return deliver_to_text_sink
    table = f"target_{uuid4().hex}"
    layout = "PARTITIONED BY (name) CLUSTERED BY (figure) INTO 2 BUCKETS"
    spark.sql(
        f"""CREATE TABLE {table} (name STRING, remark STRING, figure BIGINT) USING orc
        {layout if "bucketed" in request.param else ""} LOCATION '{tmp_path}/a table'"""
    )
    return lambda df, load_id: write_table(df, table, load_id=load_id).select(
        *df.columns
    )


def move_one_file_and_stop(spark, staged: str, folder: str) -> None:
    staged, folder = (Path(path.removeprefix("file:")) for path in (staged, folder))
    file = min(staged.rglob("part-*"))
    (folder / file.relative_to(staged)).parent.mkdir(exist_ok=True)
    file.rename(folder / file.relative_to(staged))
    raise Stopped


def test_file_load_is_exactly_once_after_failure_at_each_step(rows, deliver_to_sink):
    deliver_to_sink(rows.limit(5), "earlier")
    for failure_point in (
        "before the note",
        "after one file",
        "after another",
        "after all files",
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            inject_failure(
                patch,
                loads,
                "write_note",
                call=2 if failure_point == "after one file" else 1,
            )
            if failure_point in ("after one file", "after another"):
                patch.setattr(loads, "move_data_files", move_one_file_and_stop)
            deliver_to_sink(rows, "w1")
    expected = collect_sorted_rows(rows.union(rows.limit(5)))
    assert collect_sorted_rows(deliver_to_sink(rows, "w1")) == expected
    failing_df = rows.filter(F.assert_true(F.col("figure") < 0).isNull())
    assert collect_sorted_rows(deliver_to_sink(failing_df, "w1")) == expected
    with pytest.raises(PySparkException):
        deliver_to_sink(failing_df, "w2")
    assert collect_sorted_rows(deliver_to_sink(rows.limit(0), "w2")) == expected


@pytest.mark.parametrize("load_id", ["../up", "", "_hidden", "a b", "x" * 101, "w1'--"])
def test_rejects_invalid_load_id(rows, tmp_path, load_id):
    with pytest.raises(ValueError, match="load id"):
        append_delimited(rows, str(tmp_path), load_id=load_id)


def test_database_load_is_exactly_once_despite_task_retries_and_failures(
    rows, derby, connection
):
    connection.execute(
        "CREATE TABLE quality (remark VARCHAR(9), name VARCHAR(9), figure INT)"
    )
    run_load = partial(write_table, rows, "quality", derby)
    original_append = Database.append

    def append_with_retried_task(database, staged, name):
        original_append(database, staged.limit(25), name)
        original_append(database, staged, name)

    def append_with_lost_task(database, staged, name):
        original_append(database, staged.limit(25), name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(IncompleteLoadError):
        patch.setattr(Database, "append", append_with_lost_task)
        run_load("w1")
    # Fail after each statement: staging table index, ledger insert, then insert into the target.
    for call in (1, 2, 3):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            inject_failure(patch, Connection, "execute", call, after=True)
            run_load("w1")
        assert connection.count("quality") == connection.count("cohortloom_loads") == 0
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Database, "append", append_with_retried_task)
        assert collect_sorted_rows(
            run_load("w1"), *rows.columns
        ) == collect_sorted_rows(rows)
        assert [run_load(load_id).count() for load_id in ("w1", "w2", None)] == [
            60,
            120,
            180,
        ]
    assert connection.count("sys.systables", "tablename LIKE 'COHORTLOOM_STAGE%'") == 0


def test_failed_refresh_leaves_database_size_table_unchanged(spark, derby, monkeypatch):
    old_rows = [("quiz", date(2015, 9, day), "source", 5) for day in (7, 14, 21)]
    new_rows = [("quiz", date(2015, 9, 14), "source", 9)]
    create_sizes_df = partial(spark.createDataFrame, schema=to_ddl(SIZE_SCHEMA))
    table = DatabaseSizeTable(spark, derby, "kept_sizes")
    assert table.is_new()
    table.replace_from(date.min, create_sizes_df(old_rows))
    with pytest.raises(PySparkException):
        table.replace_from(
            new_rows[0][1],
            create_sizes_df(new_rows).withColumn("subscribers", F.expr("1 DIV 0")),
        )
    inject_failure(monkeypatch, Connection, "execute", call=2, after=True)
    with pytest.raises(Stopped):
        table.replace_from(new_rows[0][1], create_sizes_df(new_rows))
    assert collect_sorted_rows(table.read()) == old_rows
    table.replace_from(new_rows[0][1], create_sizes_df(new_rows))
    assert collect_sorted_rows(table.read()) == old_rows[:1] + new_rows


@pytest.fixture
def feed(tmp_path) -> str:
    """Write an extract with one member of the 5 October cohort who paid in the first week."""
    signup = (1, "Quiz", at("2015-10-06"), 1, at("2015-10-06"))
    payment = (1, 1, at("2015-10-07"), 2, at("2015-10-07"))
    return write_extract(tmp_path / "feed", subscriptions=[signup], payments=[payment])


def append_payment(data_dir: str) -> None:
    append_table_file(
        data_dir, "payments", [(2, 1, at("2015-10-08"), 2, at("2015-10-27"))]
    )


def test_retry_publishes_original_result_and_completed_load_is_noop(
    spark, feed, tmp_path, monkeypatch
):
    schema = StructType.fromDDL(to_ddl({**report_schema(), "load_id": "string"}))
    sinks = {
        "output": f"{tmp_path}/export",
        "target": create_unique_table(spark, "quality", schema),
    }
    run_load = partial(publish.publish_load, spark, feed, **sinks)
    inject_failure(monkeypatch, publish, "load_table")
    with pytest.raises(Stopped):
        run_load(load_id="a", as_of=date(2015, 10, 21))
    append_payment(feed)
    publish.publish_load(
        spark, "a lost source", load_id="a", as_of=date(2015, 10, 21), **sinks
    )

    columns = ("sink", "load_id", "weeks", "paymentsRT")
    expected = [("table", "a", 1, 1), ("table", "b", 1, 2)]
    expected += [("text", "a", weeks, 1) for weeks in (1, 2)]
    expected += [("text", "b", weeks, 2) for weeks in (1, 2, 3)]
    assert collect_sorted_rows(run_load(load_id="b"), *columns) == expected
    mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}
    assert collect_sorted_rows(run_load(load_id="b"), *columns) == expected
    assert {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")} == mtimes
    with pytest.raises(ValueError, match="another query, date or option"):
        run_load(load_id="a")


def test_publish_load_with_database_source_and_target(
    spark, derby, connection, tmp_path
):
    connection.execute("CREATE TABLE cells (cohort DATE, payments INT)")
    connection.execute("INSERT INTO cells VALUES ('2015-10-12', 3), ('2015-11-02', 0)")
    query = """SELECT 'unknown' a_w, 'Quiz' product, 'source' source, cohort, cohort payweek,
        4 originalsubscribers, 4 subscribers, 9 / payments payments, 3 payers, 1 weeks,
        4 possiblepayments FROM cells"""
    derby.append(
        spark.createDataFrame([], f"load_id string, {to_ddl(report_schema())}"),
        "quality",
    )
    sinks = {
        "output": f"{tmp_path}/export",
        "target": "quality",
        "target_database": derby,
    }
    run_load = partial(
        publish.publish_load, spark, derby, query_file=f"{tmp_path}/q.sql", **sinks
    )

    (tmp_path / "q.sql").write_text(query)
    with pytest.raises(Exception, match="divide by zero"):
        run_load()
    (tmp_path / "q.sql").write_text(f"{query} WHERE cohort < :as_of")
    run_load()
    expected = [("table", 1), ("text", 1), ("text", 2)]
    actual = collect_sorted_rows(
        run_load(), "load_id", "product", "paymentsRT", "sink", "weeks"
    )
    assert actual == [
        ("2015-10-28", "quiz", 3, *sink_and_weeks) for sink_and_weeks in expected
    ]


def test_weekly_routine_resumes_after_sink_failure_without_duplicating_export(
    spark, feed, tmp_path, monkeypatch
):
    options = {"output": f"{tmp_path}/routine", "append": True, "legacy": False}
    run_routine = partial(close.weekly_routine_all_sinks, spark, feed, **options)
    inject_failure(monkeypatch, close, "export_xml")
    with pytest.raises(Stopped):
        run_routine()
    append_payment(feed)
    expected = [("table", 1), *[("text", 1)] * 3, ("xml", 1)]
    assert collect_sorted_rows(run_routine(), "sink", "paymentsRT") == expected
    next_run_df = run_routine(to_xml=False, to_table=False)
    assert collect_sorted_rows(next_run_df, "paymentsRT") == [(1,)] * 3 + [(2,)] * 3
