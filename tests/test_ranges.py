"""Tests that the sorted report's range partitions are balanced by row count after gap filling."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cohortloom.functions.periods import Grain
from cohortloom.operators import ranges
from cohortloom.operators.matrix import add_matrix_measures
from cohortloom.operators.report import cohort_report
from cohortloom.settings import AS_OF

CELL_SCHEMA = (
    "product string, source string, cohort date, payWeek date, originalSubscribers bigint, "
    "payments bigint"
)


@pytest.mark.parametrize("sampled_series", [20_000, 400])
def test_series_with_outlier_dates_are_evenly_partitioned_and_sorted(
    spark, monkeypatch, sampled_series
):
    monkeypatch.setattr(ranges, "SAMPLED_SERIES", sampled_series)
    cohort_date = date(2015, 10, 10)
    normal_rows = [
        (product, f"source {i}", cohort_date, cohort_date + timedelta(days=day), 1, 1)
        for product in (None, "b", "é", "😀", "￿")
        for i in range(400)
        for day in range(5)
    ]
    outlier_rows = [
        ("a", f"source {i}", cohort_date, date(1970, 1, 1), 1, 1) for i in range(40)
    ]
    matrix = add_matrix_measures(
        spark.createDataFrame(normal_rows + outlier_rows, CELL_SCHEMA), Grain.DAY
    )
    report = cohort_report(matrix, AS_OF, grain=Grain.DAY, ordered=True)
    sort_columns = ["product", "source", "payWeek"]
    result = report.select(
        *sort_columns, F.spark_partition_id().alias("task")
    ).toArrow()

    partition_sizes = result["task"].value_counts().field("counts").to_pylist()
    max_series_length = (date(2015, 10, 19) - date(1970, 1, 1)).days + 1
    assert len(result) == 40 * max_series_length + 2_000 * 10
    assert (
        len(partition_sizes) > 20
        and max(partition_sizes)
        <= len(result) / len(partition_sizes) + max_series_length
    )
    sort_order = [(name, "ascending") for name in sort_columns]
    assert result.equals(result.sort_by(sort_order, null_placement="at_start"))
