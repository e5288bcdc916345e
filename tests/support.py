"""Test helpers for running reference SQL in DuckDB, comparing results and injecting failures."""

import os
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cohortloom.sources.schemas import INPUT_SCHEMAS


def runs(*jobs: str, on: Iterable[str] = ("awkward", "sample")):
    """Parametrize a test so that `result` is the output of each job on each extract in `on`."""
    return pytest.mark.parametrize(("job", "extract"), list(product(jobs, on)))


def run_sql(
    statement: str, data_dir: str, tables: Iterable[str] = INPUT_SCHEMAS
) -> pa.Table:
    """Run `statement` in DuckDB against the extract in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def as_pandas(df: DataFrame | pa.Table) -> pd.DataFrame:
    return (df if isinstance(df, pa.Table) else df.toArrow()).to_pandas()


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a small tolerance."""
    tables = [
        df if isinstance(df, pa.Table) else df.toArrow() for df in (actual, expected)
    ]
    schemas = [[(field.name, field.type) for field in table.schema] for table in tables]
    assert schemas[0] == schemas[1]
    float_cols = [name for name, dtype in schemas[0] if dtype == pa.float64()]
    exact_cols = [name for name, _ in schemas[0] if name not in float_cols]
    left, right = (
        table.sort_by(
            [(name, "ascending") for name in exact_cols + float_cols]
        ).to_pandas(integer_object_nulls=True)
        for table in tables
    )
    pd.testing.assert_frame_equal(left[exact_cols], right[exact_cols], check_exact=True)
    pd.testing.assert_frame_equal(
        left[float_cols], right[float_cols], rtol=1e-10, atol=1e-12
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples with nulls last, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def get_plan_nodes_above_scan(df: DataFrame, scan_substring: str) -> list[str]:
    """Return physical plan node names, from above the scan containing `scan_substring` to the root."""

    def find_path(node) -> list[str] | None:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if not children:
            return [] if scan_substring in node.toString() else None
        paths = (path for path in map(find_path, children) if path is not None)
        return next(([*path, node.nodeName()] for path in paths), None)

    return find_path(df._jdf.queryExecution().executedPlan().initialPlan())


def read_data_files(directory: Path | str) -> dict[str, bytes]:
    """Return the contents of every data file under `directory`, keyed by relative path."""
    paths = (
        path.relative_to(directory) for path in sorted(Path(directory).rglob("part-*"))
    )
    return {
        str(path): (directory / path).read_bytes()
        for path in paths
        if path.parts[0][0] != "_"
    }


def corrupt_parquet_files(
    directory: Path | str, pattern: str = "**", name: str = "part-*"
) -> int:
    """Zero the row data of Parquet files under `pattern` so reads fail, and return the file count.

    File sizes, timestamps and footers are preserved, so the files can still be listed and pruned.
    """
    files = list(Path(directory).glob(f"{pattern}/{name}.parquet"))
    for file in files:
        content = file.read_bytes()
        file_stat = file.stat()
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + bytes(len(content) - 4 - footer_size) + content[-footer_size:]
        )
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    return len(files)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(
    monkeypatch, target, name: str, call: int = 1, after: bool = False
) -> None:
    """Patch `target.<name>` to raise `Stopped` on call number `call`, before or `after` it runs."""
    original, calls = getattr(target, name), []

    def failing_wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, name, failing_wrapper)
