"""Small numerical fitting routines that run inside tasks, on per-product or per-source counts."""

import sys

import numpy as np
from numpy.typing import ArrayLike
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum gap between a level's fitted and observed totals, from shrinkage and from early stopping.
SHRINKAGE = 0.09
MARGIN_TOLERANCE = 0.005
MARGIN_RELATIVE_TOLERANCE = 1e-6
MAX_STEPS = 500

SHAPE_BOUNDS = (0.01, 100.0)
GRID_POINTS = 41
GRID_REFINEMENTS = 24


def fit_proportional_effects(
    exposure: ArrayLike,
    observed: ArrayLike,
    row_factor: ArrayLike,
    column_factor: ArrayLike,
    most_steps: int = MAX_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit multiplicative effects for `row_factor` and `column_factor`, and return both per cell.

    Fits a Poisson regression by Newton's method, so that exposure times both effects sums to
    `observed` within every level of either factor. The column effect is normalized to an
    exposure-weighted mean of 1. On a sparse grid an exact fit would make the effects diverge, so
    they are regularized towards the overall rate, with a penalty that shifts no total by more than
    SHRINKAGE. Raises ArithmeticError if the fit does not converge within `most_steps` iterations.
    """
    exposure = np.asarray(exposure, dtype=float)
    observed = np.asarray(observed, dtype=float)
    rows, columns = (
        np.unique(factor, return_inverse=True)[1]
        for factor in (row_factor, column_factor)
    )
    columns = columns + rows.max() + 1

    def sum_by_level(values: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate([rows, columns]), np.tile(values, 2))

    totals = sum_by_level(observed)
    rate = observed.sum() / exposure.sum()
    baseline = exposure * rate * (totals[rows] * totals[columns] > 0)
    tolerance = np.maximum(MARGIN_TOLERANCE, MARGIN_RELATIVE_TOLERANCE * totals)
    log_effects = np.zeros(len(totals))
    for _ in range(most_steps):
        fitted = baseline * np.exp(log_effects[rows] + log_effects[columns])
        penalty = SHRINKAGE / np.hypot(1, log_effects)
        gradient = sum_by_level(fitted) - totals + penalty * log_effects
        if (np.abs(gradient) <= tolerance).all():
            effects = np.exp(log_effects) * (totals > 0)
            scale = np.average(effects[columns], weights=exposure) or 1.0
            return effects[rows] * rate * scale, effects[columns] / scale
        hessian = np.diag(sum_by_level(fitted) + penalty)
        np.add.at(hessian, ([rows, columns], [columns, rows]), [fitted, fitted])
        step = np.linalg.solve(hessian, gradient)
        log_effects -= step / max(1, np.abs(step).max())
    raise ArithmeticError(f"The effects have not converged in {most_steps} steps.")


def fit_beta_geometric(
    lifetimes: ArrayLike, churned: ArrayLike, censored: ArrayLike
) -> tuple[float, float, float]:
    """Return the maximum-likelihood alpha and beta within SHAPE_BOUNDS, and the log-likelihood.

    In the shifted beta-geometric model (Fader and Hardie, "How to project customer retention",
    2007) each member has a constant churn probability drawn from Beta(alpha, beta). The maximum
    often lies on a bound, so it is found by a grid search that is refined around the best point.
    """
    week_indices = np.asarray(lifetimes) - 1
    churned = np.asarray(churned)
    censored = np.asarray(censored)
    elapsed_weeks = np.arange(week_indices.max() + 1)
    low, high = np.log(SHAPE_BOUNDS)

    centre = np.full(2, (low + high) / 2)
    radius = (high - low) / 2
    for _ in range(GRID_REFINEMENTS):
        axes = np.exp(centre[:, None] + np.linspace(-radius, radius, GRID_POINTS))
        alpha, beta = (
            axis.reshape(-1, 1) for axis in np.meshgrid(*axes.clip(*SHAPE_BOUNDS))
        )
        log_retention = np.log((beta + elapsed_weeks) / (alpha + beta + elapsed_weeks))
        log_survival = (log_retention.cumsum(axis=1) - log_retention)[:, week_indices]
        log_hazard = np.log(alpha / (alpha + beta + week_indices))
        log_likelihoods = log_survival @ (churned + censored) + log_hazard @ churned
        best = log_likelihoods.argmax()
        centre = np.log([alpha[best, 0], beta[best, 0]])
        radius = radius * 0.7
    return float(alpha[best, 0]), float(beta[best, 0]), float(log_likelihoods[best])


def bootstrap_total_quantiles(
    values: ArrayLike, counts: ArrayLike, quantiles: ArrayLike, resamples: int
) -> np.ndarray:
    """Return bootstrap `quantiles` of the sum of a sample given as `values` and their `counts`."""
    sample_size = np.sum(counts)
    resampled_counts = np.random.default_rng(0).multinomial(
        sample_size, np.divide(counts, sample_size), resamples
    )
    return np.quantile(
        resampled_counts @ np.asarray(values), quantiles, method="inverted_cdf"
    )
