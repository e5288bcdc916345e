"""Tests that models score the expected rows, meet holdout accuracy targets and avoid data leakage."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortloom.jobs import JOBS
from cohortloom.models import (
    anomalies,
    curves_sql,
    forecast,
    predictions,
    predictions_sql,
)
from cohortloom.models.fitting import fit_beta_geometric, fit_proportional_effects
from cohortloom.models.forecast_sql import ACTUAL_PAYERS
from cohortloom.models.scorecard import fit_scorecard, traits
from cohortloom.plans.retention_sql import PAYER_SURVIVAL_CURVE
from cohortloom.plans.traffic_sql import DEAL_CONVERSION_FUNNEL, SOURCED_TRIALS
from tests.extracts import at, generate_edge_case_rows, write_extract
from tests.support import as_pandas, assert_frames_equal, read_data_files, run_sql, runs

CUTOFF = at("2015-09-28")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@runs("age_and_week_effects")
def test_age_and_week_effects_reproduce_marginal_totals(result, data):
    assert_frames_equal(
        result.select(range(5)), run_sql(curves_sql.PAYERS_PER_COHORT_AND_WEEK, data)
    )

    cells = as_pandas(result).assign(age=lambda pdf: pdf.payWeek - pdf.cohort)
    assert np.allclose(
        cells.expected, cells.members * cells.age_effect * cells.week_effect
    )
    for factor, effect in (("age", "age_effect"), ("payWeek", "week_effect")):
        levels = cells.groupby(["product", factor])
        assert cells[effect].between(0, 1_000).all()
        assert (levels[effect].nunique() == 1).all()
        observed = levels.paying_members.sum()
        assert (
            (levels.expected.sum() - observed).abs()
            <= (observed / 1000).clip(lower=0.1)
        ).all()


def test_outage_is_attributed_to_week_effect_only():
    cohort, week = np.triu_indices(8)
    payers = 1000 * 0.8 ** (week - cohort) * np.where(week == 5, 0.25, 1)
    _, week_effect = fit_proportional_effects(
        np.full(len(week), 1000), payers, week - cohort, week
    )
    assert np.allclose(
        week_effect / week_effect[0], np.where(week == 5, 0.25, 1), atol=1e-3
    )


def test_effects_stay_bounded_on_sparse_grids(data_root):
    cells = as_pandas(
        run_sql(curves_sql.PAYERS_PER_COHORT_AND_WEEK, data_root / "sf0.1")
    )
    for _, grid in cells.groupby("product"):
        factors = grid.payWeek - grid.cohort, grid.payWeek
        assert (
            np.max(
                fit_proportional_effects(grid.members, grid.paying_members, *factors)
            )
            < 1_000
        )


def test_non_convergence_raises_or_warns(spark, tmp_path):
    with pytest.raises(ArithmeticError):
        fit_proportional_effects([9, 9], [1, 8], [1, 2], [1, 1], most_steps=1)
    training_df = spark.range(90).select("id", traits(third=F.col("id") % 3))
    with pytest.warns(RuntimeWarning, match="not converged"):
        fit_scorecard(training_df, F.col("id") % 3, 3, str(tmp_path), most_iterations=1)


def log_likelihood(lifetimes: pd.DataFrame, alpha, beta):
    survival = [np.ones_like(alpha)]
    for week in range(lifetimes.lifetime.max()):
        survival.append(survival[-1] * (beta + week) / (alpha + beta + week))
    return sum(
        row.churned * np.log(survival[row.lifetime - 1] - survival[row.lifetime])
        + row.censored * np.log(survival[row.lifetime - 1])
        for row in lifetimes.itertuples()
    )


@runs("churn_curve_fit")
def test_churn_curve_likelihood_is_at_least_grid_search_maximum(result, data):
    fits = as_pandas(result).set_index("product")
    by_product = as_pandas(run_sql(PAYER_SURVIVAL_CURVE, data)).groupby("product")
    assert set(fits.index) == set(by_product.groups)
    grid = np.meshgrid(np.geomspace(0.01, 100, 200), np.geomspace(0.01, 100, 200))
    for product, lifetimes in by_product:
        fit = fits.loc[product]
        assert (fit.members, fit.churned) == (
            lifetimes.at_risk.max(),
            lifetimes.churned.sum(),
        )
        assert 0.01 <= fit.alpha <= 100 and 0.01 <= fit.beta <= 100
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(lifetimes, fit.alpha, fit.beta)
        )
        assert fit.log_likelihood >= log_likelihood(lifetimes, *grid).max() - 1e-3


def test_beta_geometric_fit_recovers_known_shape_parameters():
    survivors = (
        np.cumprod([1, *((2.5 + week) / (0.8 + 2.5 + week) for week in range(30))])
        * 1e6
    )
    churned = [*-np.diff(survivors), 0]
    censored = [*np.zeros(30), survivors[-1]]
    alpha, beta, _ = fit_beta_geometric(np.arange(1, 32), churned, censored)
    assert (alpha, beta) == pytest.approx((0.8, 2.5), rel=1e-3)


@runs("source_curve_clusters")
def test_source_curves_match_reference_sql_and_clusters_are_compact(result, data):
    assert_frames_equal(
        result.drop_columns("cluster"), run_sql(curves_sql.SOURCE_CURVES, data)
    )

    curves = as_pandas(result)
    shares = curves.filter(like="share_")
    by_cluster = shares.groupby(curves.cluster)
    assert list(by_cluster.mean().sum(axis=1).sort_values().index) == [0, 1, 2, 3]
    within_cluster_sse = ((shares - by_cluster.transform("mean")) ** 2).to_numpy().sum()
    assert within_cluster_sse <= 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_early_value_model_beats_training_mean_baseline(spark, sample, tmp_path):
    result = predictions.early_value_model(spark, sample, output=tmp_path).toArrow()
    query_prefix = f"FROM ({predictions_sql.EARLY_VALUE_OUTCOMES}) WHERE cohort"
    assert_frames_equal(
        result.drop_columns("predicted"),
        run_sql(f"{query_prefix} >= '2015-06-01'", sample),
    )

    scored = as_pandas(result)
    training_mean = as_pandas(
        run_sql(f"{query_prefix} < '2015-06-01'", sample)
    ).paid_weeks.mean()
    assert scored.predicted.between(0, 8).all()
    mses = [
        ((scored.paid_weeks - prediction) ** 2).mean()
        for prediction in (scored.predicted, training_mean)
    ]
    assert mses[0] <= 0.8 * mses[1]

    model_files = read_data_files(tmp_path)
    assert_frames_equal(
        predictions.early_value_model(spark, sample, output=tmp_path, fit=False), result
    )
    assert model_files and read_data_files(tmp_path) == model_files


@runs("lapse_risk_model", on=["sample"])
def test_lapse_risk_model_meets_auc_and_calibration_targets(result, sample):
    assert_frames_equal(
        result.drop_columns("risk"), run_sql(predictions_sql.LAPSE_OUTCOMES, sample)
    )
    scored = as_pandas(result)
    assert compute_roc_auc(scored.lapsed, scored.risk) >= 0.78
    assert abs(scored.risk.mean() - scored.lapsed.mean()) <= 0.1


@runs("charge_success_model", on=["sample"])
def test_charge_success_model_meets_auc_and_calibration_targets(result, sample):
    assert_frames_equal(
        result.drop_columns("chance"), run_sql(predictions_sql.CHARGE_OUTCOMES, sample)
    )
    scored = as_pandas(result)
    assert compute_roc_auc(scored.succeeded, scored.chance) >= 0.72
    assert abs(scored.chance.mean() - scored.succeeded.mean()) <= 0.06


@runs("weekly_payer_forecast", on=["sample"])
def test_forecast_error_is_within_tolerance(result, sample):
    assert_frames_equal(result.drop_columns("forecast"), run_sql(ACTUAL_PAYERS, sample))
    forecasts = as_pandas(result)
    assert (forecasts.forecast >= 0).all()
    assert (
        forecasts.forecast - forecasts.actual
    ).abs().sum() <= 0.2 * forecasts.actual.sum()


def write_flipped_outcomes_extract(directory, since) -> str:
    """Write the edge-case extract with payment successes and failures swapped from `since` onward."""
    tables = generate_edge_case_rows()
    for i, (payment_id, request_id, time, status, arrival_time) in enumerate(
        tables["payments"]
    ):
        if time and time >= since:
            tables["payments"][i] = (
                payment_id,
                request_id,
                time,
                1 if status == 2 else 2,
                arrival_time,
            )
    return write_extract(directory, **tables)


@runs("lapse_risk_model", "weekly_payer_forecast", on=["awkward"])
def test_future_outcomes_do_not_leak_into_predictions(
    spark, result, job, awkward, tmp_path
):
    *key_cols, label_col, prediction_col = result.column_names
    reference_sql = {"lapsed": predictions_sql.LAPSE_OUTCOMES, "actual": ACTUAL_PAYERS}[
        label_col
    ]
    assert_frames_equal(
        result.drop_columns(prediction_col), run_sql(reference_sql, awkward)
    )
    flipped_result = JOBS[job](
        spark, write_flipped_outcomes_extract(tmp_path, CUTOFF)
    ).toArrow()
    merged = as_pandas(result).merge(as_pandas(flipped_result), "outer", key_cols)
    assert (merged[f"{label_col}_x"] != merged[f"{label_col}_y"]).any()
    assert np.allclose(merged[f"{prediction_col}_x"], merged[f"{prediction_col}_y"])


@runs("charge_success_model", on=["awkward"])
def test_charge_prediction_ignores_own_and_simultaneous_outcomes(
    spark, result, awkward, tmp_path
):
    flip_time = at("2015-10-19")
    assert_frames_equal(
        result.drop_columns("chance"), run_sql(predictions_sql.CHARGE_OUTCOMES, awkward)
    )
    flipped_df = predictions.charge_success_model(
        spark, write_flipped_outcomes_extract(tmp_path, flip_time)
    )
    merged = as_pandas(result).merge(as_pandas(flipped_df), on="id")
    simultaneous = merged[
        merged.id.isin(
            [
                row[0]
                for row in generate_edge_case_rows()["payments"]
                if row[2] == flip_time
            ]
        )
    ]
    assert (
        len(simultaneous) > 50
        and (simultaneous.succeeded_x != simultaneous.succeeded_y).all()
    )
    assert np.allclose(simultaneous.chance_x, simultaneous.chance_y)


def test_early_value_features_use_only_first_four_weeks(spark, tmp_path):
    def make_member(
        request_id: int, start: str, paid_weeks: range
    ) -> tuple[tuple, list[tuple]]:
        times = [at(start) + timedelta(weeks=week) for week in paid_weeks]
        payments = [
            (100 * request_id + i, request_id, time, 2) for i, time in enumerate(times)
        ]
        return (request_id, "quiz", at(start), request_id % 3), payments

    members = [
        make_member(request_id, "2015-03-02", range(request_id))
        for request_id in range(13)
    ]
    members += [
        make_member(20, "2015-06-01", range(4)),
        make_member(21, "2015-06-01", range(12)),
    ]
    data_dir = write_extract(
        tmp_path,
        subscriptions=[signup for signup, _ in members],
        payments=[payment for _, payments in members for payment in payments],
    )
    churned, retained = (
        predictions.early_value_model(spark, data_dir).orderBy("request_id2").collect()
    )
    assert (churned.paid_weeks, retained.paid_weeks) == (0, 8)
    assert churned.predicted == retained.predicted


def test_lapse_model_uses_full_history_and_secondary_source(spark, tmp_path):
    # In the January cohort, members whose second source is "fickle" paid once; the rest paid ten times.
    paid_weeks = {
        request_id: range(1 if request_id % 2 else 10) for request_id in range(60)
    }
    paid_weeks |= {100: [37], 101: [37]}
    start = at("2015-01-05")
    data_dir = write_extract(
        tmp_path,
        subscriptions=[(request_id, "quiz", start, 1) for request_id in paid_weeks],
        signup_transactions=[
            (request_id, 1, source)
            for request_id in paid_weeks
            for source in ("", "fickle" if request_id % 2 else "loyal")
        ],
        payments=[
            (100 * request_id + week, request_id, start + timedelta(weeks=week), 2)
            for request_id, weeks in paid_weeks.items()
            for week in weeks
        ],
    )
    loyal, fickle = (
        predictions.lapse_risk_model(spark, data_dir).orderBy("request_id2").collect()
    )
    assert fickle.risk > loyal.risk + 0.2


@runs("weekly_payer_forecast", on=["awkward"])
def test_forecast_uses_full_history(spark, result, tmp_path):
    tables = generate_edge_case_rows()
    start = at("2014-02-03")
    tables["subscriptions"].append((777, "retired", start, 1, start))
    tables["payments"] += [
        (week, 777, start + timedelta(weeks=week), 2, start) for week in range(5)
    ]
    extended_result = as_pandas(
        forecast.weekly_payer_forecast(spark, write_extract(tmp_path, **tables))
    )
    merged = as_pandas(result).merge(extended_result, on=["product", "payWeek"])
    assert not np.allclose(merged.forecast_x, merged.forecast_y)


@runs("source_value_intervals")
def test_confidence_intervals_match_reference_bootstrap(result, data):
    intervals = as_pandas(result).set_index(["product", "source"])
    groups = as_pandas(run_sql(SOURCED_TRIALS, data)).groupby(["product", "source"])
    assert len(intervals) == groups.ngroups
    for key, members in groups:
        row = intervals.loc[key]
        revenues = 2.4 * members.payments.to_numpy()
        assert (row.members, row.rps) == pytest.approx((len(revenues), revenues.mean()))
        bootstrap_means = (
            np.random.default_rng(1)
            .choice(revenues, (4_000, len(revenues)))
            .mean(axis=1)
        )
        low_min, low_max, high_min, high_max = np.quantile(
            bootstrap_means, [0.005, 0.06, 0.94, 0.995]
        ).round(9)
        assert (
            low_min <= round(row.rps_low, 9) <= low_max
            and high_min <= round(row.rps_high, 9) <= high_max
        )


@pytest.fixture(scope="module")
def one_payment(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("one_payment"),
        subscriptions=[(1, "quiz", at("2015-07-01"), 1)],
        payments=[(1, 1, at("2015-09-22"), 2)],
    )


SINGLE_PAYMENT_ROW_COUNTS = {
    "early_value_model": 1,
    "lapse_risk_model": 1,
    "weekly_payer_forecast": 4,
    "source_curve_clusters": 0,
    "suspicious_deal_detection": 0,
}


@runs(*SINGLE_PAYMENT_ROW_COUNTS, on=["one_payment"])
def test_models_handle_insufficient_training_data(result, job):
    assert result.num_rows == SINGLE_PAYMENT_ROW_COUNTS[job]
    assert as_pandas(result).notna().all(axis=None)


def test_forecast_reproduces_constant_series(spark, tmp_path):
    weeks = [at("2015-03-02") + timedelta(weeks=week) for week in range(34)]
    payments = [(payment_id, 1, time, 2) for payment_id, time in enumerate(weeks[16:])]
    # The second signup falls outside the training period, so its earlier payment must be ignored.
    data_dir = write_extract(
        tmp_path,
        subscriptions=[(1, "quiz", weeks[0], 1), (2, "quiz", CUTOFF, 1)],
        payments=[*payments, (99, 2, weeks[10], 2)],
    )
    result = as_pandas(forecast.weekly_payer_forecast(spark, data_dir))
    assert result.payWeek.min() == date(2015, 9, 28)
    assert np.allclose(result.forecast, 1, atol=0.01)


@runs("suspicious_deal_detection", on=["awkward"])
def test_each_deal_has_unique_rank(result, awkward):
    funnel = run_sql(DEAL_CONVERSION_FUNNEL, awkward).select(range(4))
    assert_frames_equal(result.select(funnel.column_names), funnel)
    deals = as_pandas(result).sort_values("rank")
    assert list(deals["rank"]) == list(range(1, len(deals) + 1))
    assert deals.score.is_monotonic_decreasing and deals.score.notna().all()


def test_detects_and_labels_each_traffic_anomaly_type(spark, tmp_path):
    injected_anomalies = dict(enumerate(anomalies.SIGNALS))
    start = at("2015-06-01")
    tables = defaultdict(list)
    for deal in range(30):
        anomaly = injected_anomalies.get(deal)
        visits = range(1000 * deal, 1000 * deal + 400)
        tables["entrances"] += [(visit, deal) for visit in visits]
        for i, visit in enumerate(
            visits[: 380 if anomaly == "conversion" else 90 + deal]
        ):
            shares_visit = anomaly == "shared_visits" and i % 4 == 1
            is_invalid = i % (2 if anomaly == "invalid_signups" else 20) == 1
            payment_delay = timedelta(days=-3 if anomaly == "paid_before_signup" else 3)
            tables["signup_transactions"].append((visit, visit - shares_visit, "net"))
            tables["subscriptions"].append(
                (visit, "quiz", start, -1 if is_invalid else 1)
            )
            if i % 3 and anomaly != "early_payment":
                tables["payments"].append((visit, visit, start + payment_delay, 2))
    rates = [(deal, "net", 1) for deal in range(30)]
    data_dir = write_extract(tmp_path, traffic_rates=rates, **tables)

    flagged = (
        anomalies.suspicious_deal_detection(spark, data_dir)
        .filter("suspicious")
        .collect()
    )
    assert {deal.deal_id: deal.main_signal for deal in flagged} == injected_anomalies
