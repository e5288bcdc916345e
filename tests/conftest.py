import os
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pytest

from cohortloom.jobs import JOBS
from cohortloom.operators import skew
from cohortloom.session import build_session
from cohortloom.sources.database import Database
from cohortloom.sources.tables import Tables
from tests.extracts import at, generate_edge_case_rows, write_extract

# Test jobs are too small to benefit from the optimizing JIT compiler, and JDBC needs a JVM in UTC.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Duser.timezone=UTC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cohortloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": 8,
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(folder / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """A realistic extract that is large enough to measure accuracy on."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A small edge-case extract with nulls, duplicates, ties, unusual strings and hot keys."""
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def many_signups(tmp_path_factory) -> str:
    """The edge-case extract with ten times as many sign-ups as payments."""
    rows = generate_edge_case_rows()
    start = at("2015-09-29")
    rows["subscriptions"] += [
        (10_000 + n, "quiz", start, 1, start) for n in range(20_000)
    ]
    extra_payments = [(n, 10_000 + 7 * n, start, 2, start) for n in range(500)]
    rows["payments"] = rows["payments"][:1_500] + extra_payments
    return write_extract(tmp_path_factory.mktemp("signups"), **rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """An extract in which every table except the calendar is empty."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def derby(spark) -> Database:
    """A new, empty in-memory database using the Derby bundled with Spark."""
    return Database(f"jdbc:derby:memory:test_{uuid4().hex};create=true", connections=4)


@pytest.fixture
def connection(spark, derby):
    """An open connection to `derby`."""
    with derby.connect(spark) as conn:
        yield conn


@pytest.fixture
def data(request, extract) -> str:
    """The extract directory for a test parametrized by job and extract."""
    return request.getfixturevalue(extract)


@pytest.fixture
def result(finished_runs, job, extract) -> pa.Table:
    """The job output for a test parametrized by job and extract."""
    return finished_runs[job, extract].result()


@pytest.fixture(scope="module")
def finished_runs(request, spark) -> dict:
    """Run the jobs for a module's selected tests concurrently, as small jobs leave cores idle."""

    def run_job(job: str, folder: str) -> pa.Table:
        return JOBS[job](spark, folder).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        return {
            (job, extract): pool.submit(run_job, job, request.getfixturevalue(extract))
            for job, extract in dict.fromkeys(
                (case["job"], case["extract"]) for case in cases
            )
        }


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of one test."""
    original_conf = {}

    def set_option(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def in_small_tasks(spark, awkward, configure, monkeypatch):
    """Run a job with a low per-task row limit and assert that it uses enough tasks for `table`."""

    def run_job(job, data: str = awkward, table: str = "payments"):
        monkeypatch.setattr(skew, "TASK_ROWS", 500)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure("spark.sql.shuffle.partitions", 2)
        context = spark.sparkContext
        job_group = uuid4().hex
        context.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = job(spark, data).toArrow()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        tracker = context.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = (
            tracker.getStageInfo(stage_id)
            for info in job_infos
            for stage_id in info.stageIds
        )
        min_tasks = ceil(Tables(spark, data).scan(table).count() / skew.TASK_ROWS)
        assert max(stage.numCompletedTasks for stage in stages if stage) >= min_tasks
        return result

    return run_job
