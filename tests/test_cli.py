"""Tests for the command-line interface and configuration file handling."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from cohortloom import cli
from cohortloom.config import ConfigError, resolve_job_options
from cohortloom.functions.periods import Grain
from cohortloom.jobs import JOBS
from cohortloom.plans.sizes_sql import STORED_SIZE_DRIFT
from cohortloom.sources.tables import Namespace
from tests.support import assert_frames_equal, read_data_files, run_sql


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_options_are_parsed_and_resolved_by_precedence():
    job_config = {"price": 2.2, "sources": "net", "fill": False, "namespace": "billing"}
    config = {
        "data": "everything",
        "as_of": date(2015, 1, 1),
        "price": 1.1,
        "places": 3,
        "daily_report_legacy": job_config,
    }
    data, options = resolve_job_options(
        "daily_report_legacy", config, {"as_of": "today", "grain": "week"}
    )
    assert data == Namespace("billing")
    assert options == {
        "as_of": datetime.now(UTC).date(),
        "grain": Grain.WEEK,
        "sources": ["net"],
        "price": Decimal("2.2"),
        "fill": False,
    }


def test_reads_password_from_environment_variable(monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("TEST_BILLING_PASSWORD", "not-a-real-password")
    db_config = {
        "url": "jdbc:mysql://db.invalid/billing",
        "password_env": "TEST_BILLING_PASSWORD",
    }
    database, _ = resolve_job_options("snapshot_database", {"database": db_config}, {})
    assert database.password == "not-a-real-password"


@pytest.mark.parametrize(
    ("config", "complaint"),
    [
        ({}, "Name the input"),
        ({"data": "in", "as_off": "today"}, "as_off"),
        ({"data": "in", "weekly_report_export": {"places": 3}}, "places"),
        ({"data": "in", "as_of": "28.10.2015"}, "as_of"),
        ({"data": "in", "price": "much"}, "price"),
        ({"data": "in", "fill": "no"}, "fill"),
        (
            {"database": {"url": "jdbc:none", "password_env": "NOT_SET_ANYWHERE"}},
            "is not set",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(config, complaint):
    with pytest.raises(ConfigError, match=complaint):
        resolve_job_options("weekly_report_export", config, {})


def test_weekly_close_runs_from_config_file(run, awkward, tmp_path, capsys):
    config_path = tmp_path / "close.toml"
    config_path.write_text(
        f'data = "{awkward}"\n[weekly_close_run]\noutput = "{tmp_path}/close"\n'
    )
    run(
        "weekly_close_run",
        "--config",
        config_path,
        "--start",
        "2015-08-05",
        "--delimiter",
        "|",
    )
    assert "originalSubscribers" in capsys.readouterr().out
    assert min(read_data_files(tmp_path / "close/report").items())[1].startswith(
        b"A_W|product|"
    )


def test_save_option_writes_result_as_parquet(run, spark, awkward, tmp_path):
    run("stored_size_drift", "--data", awkward, "--save", tmp_path, "--show", 0)
    assert_frames_equal(
        spark.read.parquet(str(tmp_path)), run_sql(STORED_SIZE_DRIFT, awkward)
    )
