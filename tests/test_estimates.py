"""Tests that sketch-based estimates and sampling stay within their error bounds."""

import pandas as pd
import pytest

from cohortloom.plans import estimates, estimates_sql
from tests.support import as_pandas, assert_frames_equal, run_sql, runs


def join_with_exact_result(
    result, statement: str, data: str, join_keys: list[str]
) -> pd.DataFrame:
    exact = as_pandas(run_sql(statement, data))
    joined = as_pandas(result).merge(
        exact, "outer", join_keys, suffixes=("", "_true"), validate="1:1"
    )
    assert len(joined) > 0 and joined.notna().all(axis=None)
    return joined


def assert_close(estimate: pd.Series, exact: pd.Series) -> None:
    error = (estimate - exact).abs()
    assert (error <= (0.05 * exact).clip(lower=1)).mean() >= 0.95
    assert (error <= (0.2 * exact).clip(lower=3)).all()


@runs("approx_payer_matrix")
def test_payer_matrix_is_within_error_bounds(result, data):
    join_keys = ["product", "source", "cohort", "payWeek"]
    joined = join_with_exact_result(
        result, estimates_sql.EXACT_PAYER_MATRIX, data, join_keys
    )
    assert_close(joined.approx_payers, joined.payers)
    assert_close(joined.approx_payments, joined.payments)


@pytest.mark.parametrize("extract", ["awkward", "sample"])
def test_rolling_payers_are_estimated_from_compact_stored_sketches(
    spark, data, tmp_path
):
    result = estimates.approx_rolling_payers(spark, data, output=tmp_path)
    joined = join_with_exact_result(
        result, estimates_sql.EXACT_ROLLING_PAYERS, data, ["product", "payWeek"]
    )
    for column in ("payers_1w", "payers_4w", "payers_13w"):
        assert_close(joined[column], joined[f"{column}_true"])

    sketches = spark.read.parquet(str(tmp_path))
    assert as_pandas(sketches).sketch.map(len).max() < 17_000
    assert_frames_equal(estimates.estimate_rolling_payers(sketches), result)


@runs("approx_payment_gap_quantiles")
def test_gap_quantiles_are_within_rank_error_bounds(result, data):
    quantiles = as_pandas(result).set_index("product")
    gaps_by_product = (
        as_pandas(run_sql(estimates_sql.ALL_PAYMENT_GAPS, data)).groupby("product").gap
    )
    assert quantiles.gaps.to_dict() == gaps_by_product.size().to_dict()
    for product, gaps in gaps_by_product:
        values = quantiles.loc[product].drop("gaps")
        assert values.is_monotonic_increasing
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), values):
            assert (gaps < value).mean() <= probability + 0.005
            assert (gaps <= value).mean() >= probability - 0.005


@runs("heavy_subscriptions")
def test_heavy_hitters_are_within_error_bounds(result, data):
    heavy_hitters = as_pandas(result)
    exact = as_pandas(run_sql(estimates_sql.ROWS_PER_SUBSCRIPTION_AND_WEEK, data))
    joined = exact.merge(
        heavy_hitters, "left", ["payWeek", "request_id2", "week_rows"], validate="1:1"
    )
    share = joined.own_rows / joined.week_rows
    is_reported = joined.approx_rows.notna()
    assert is_reported.sum() == len(heavy_hitters) > 0
    assert is_reported[share >= 0.02].all() and not is_reported[share < 0.01].any()
    assert ((joined.approx_rows - joined.own_rows).abs() <= 0.01 * joined.week_rows)[
        is_reported
    ].all()


@runs("spot_check_sample")
def test_samples_up_to_five_members_per_cohort(result, data):
    sampled = as_pandas(result)
    population = as_pandas(run_sql(estimates_sql.SAMPLED_POPULATION, data))
    assert len(sampled.merge(population, validate="1:1")) == len(sampled)
    cohort_keys = ["product", "cohort"]
    assert (
        sampled.groupby(cohort_keys)
        .size()
        .equals(population.groupby(cohort_keys).size().clip(upper=5))
    )


def test_sample_is_unbiased_and_deterministic(spark, data_root):
    data = str(data_root / "sf0.1")
    sampled = estimates.spot_check_sample(spark, data)
    assert_frames_equal(sampled, estimates.spot_check_sample(spark, data))
    assert not sampled.subtract(
        estimates.spot_check_sample(spark, data, seed=1)
    ).isEmpty()

    population = as_pandas(run_sql(estimates_sql.SAMPLED_POPULATION, data))
    median_ids = (
        population.groupby(["product", "cohort"]).request_id2.median().rename("middle")
    )
    large_cohort_sample = (
        as_pandas(sampled)
        .query("members >= 50")
        .join(median_ids, on=["product", "cohort"])
    )
    assert len(large_cohort_sample) >= 500
    assert (
        0.4
        <= (large_cohort_sample.request_id2 < large_cohort_sample.middle).mean()
        <= 0.6
    )
