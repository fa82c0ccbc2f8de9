"""Per-series least-squares solvers that run inside Spark tasks.

Each solver takes one series' `days`, `features` (one row per day) and `loads` in date order, and yields result rows.
This module is shipped to the executors with the job, so it must not import from the rest of the package.
"""

import warnings
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

import numpy as np

MIN_TRAINING_DAYS = 28
RECENT_DAYS = 28

# Noise is measured as a fraction of a series' median load. The typical noise level sets the ridge penalty.
_TYPICAL_NOISE = 0.025
_NOISE_FLOOR = 1e-4
_MAD_TO_SIGMA = 1.4826
_Z_95 = 1.959964

# Residuals are downweighted beyond the first threshold, and clipped at the second when sizing prediction intervals.
_FULL_WEIGHT_SIGMAS = 2.5
_CLIP_SIGMAS = 4
_BAND_HALF_LIFE_DAYS = 180

# The noise scale is re-estimated only in the first IRLS iterations. Once it is fixed, every iteration lowers the loss.
# The fit has converged when all fitted values change by less than this fraction of the noise scale.
_SCALE_ITERATIONS = 5
_CONVERGENCE_SIGMAS = 0.05
_MAX_IRLS_ITERATIONS = 200

# A level shift needs this many days on either side, and must reduce the squared error by this many variances.
_SHIFT_MIN_DAYS = 7
_SHIFT_MIN_GAIN = 50
_NOISE_LAG_DAYS = 14

# A Huber fit stops once its relative duality gap is within this tolerance.
_HUBER_GAP_TOLERANCE = 2e-4
_HUBER_MAX_STEPS = 20_000


def get_skip_reason(loads: np.ndarray) -> str | None:
    if len(loads) < MIN_TRAINING_DAYS:
        return "too_short"
    return "constant" if loads.min() == loads.max() else None


def demand_model(
    days: np.ndarray, features: np.ndarray, loads: np.ndarray, holdout: int = 0
) -> Iterator[dict]:
    """Yield one row with the series' robust model and in-sample error, or the `reason` it was skipped.

    Where possible, the row includes metrics for the last `holdout` days from a model fitted on the earlier days.
    """
    row = {"training_days": len(loads), "reason": get_skip_reason(loads)}
    if row["reason"] is None:
        row |= _robust_fit(days, features, loads) or {"reason": "fit_failed"}
        row["holdout"] = _compute_holdout_metrics(
            list(hold_out_last(days, features, loads, holdout))
        )
    yield row


def model_of_each_run(
    days: np.ndarray, features: np.ndarray, loads: np.ndarray, holdout: int = 0
) -> Iterator[dict]:
    """Yield the `demand_model` result for each `run`, fitted on the rows valid as of that run.

    The first two features hold the run that inserted a row and the run that superseded it. A run with no changes
    reuses the previous run's model.
    """
    valid_from, valid_to = features[:, :2].astype(int).T
    for start_run, end_run in pairwise(np.union1d(valid_from, valid_to).tolist()):
        is_valid = (valid_from <= start_run) & (start_run < valid_to)
        for row in demand_model(
            days[is_valid], features[is_valid, 2:], loads[is_valid], holdout
        ):
            yield from (row | {"run": run} for run in range(start_run, end_run))


def hold_out_last(
    days: np.ndarray, features: np.ndarray, loads: np.ndarray, count: int
) -> Iterator[dict]:
    """Yield predictions for the last `count` days from a model fitted on the preceding days."""
    yield from _predict_out_of_sample(
        days, features, loads, max(len(loads) - count, 0), len(loads)
    )


def roll_origins(
    days: np.ndarray,
    features: np.ndarray,
    loads: np.ndarray,
    origins: Sequence[date],
    horizon_days: int,
) -> Iterator[dict]:
    """Yield predictions for `horizon_days` from each origin, using a model fitted on the days before that origin."""
    for origin in origins:
        start, end = np.searchsorted(
            days, np.datetime64(origin) + np.array([0, horizon_days])
        )
        yield from (
            row | {"origin": origin}
            for row in _predict_out_of_sample(days, features, loads, start, end)
        )


def ridge(
    days: np.ndarray, features: np.ndarray, loads: np.ndarray, penalty: float
) -> Iterator[dict]:
    """Fit a ridge regression with an unpenalised intercept."""
    if get_skip_reason(loads):
        return
    means = features.mean(axis=0)
    centred = features - means
    target = loads - loads.mean()
    coefficients = np.linalg.solve(
        centred.T @ centred + penalty * np.eye(len(means)), centred.T @ target
    )
    squared_errors = np.sum((target - centred @ coefficients) ** 2)
    yield {
        "intercept": loads.mean() - means @ coefficients,
        "coefficients": coefficients,
        "sigma": np.sqrt(squared_errors / (len(loads) - len(means) - 1)),
    }


def huber(
    days: np.ndarray, features: np.ndarray, loads: np.ndarray, knee_share: float
) -> Iterator[dict]:
    """Fit a Huber regression by reweighted least squares, with delta set to `knee_share` times the median load.

    Each iteration's weighted residuals, scaled to lie within delta, are a feasible point of the dual problem. The dual
    objective is a lower bound on the minimum loss, so the loop stops when the fit is provably near the optimum.
    """
    delta = knee_share * np.median(loads)
    if get_skip_reason(loads) or delta <= 0:
        return
    target = loads / delta
    residuals = target - np.median(target)
    for _ in range(_HUBER_MAX_STEPS):
        sqrt_weights = np.maximum(np.abs(residuals), 1) ** -0.5
        coefficients = np.linalg.lstsq(
            features * sqrt_weights[:, None], target * sqrt_weights, rcond=1e-12
        )[0]
        residuals = target - features @ coefficients
        clipped = np.clip(residuals, -1, 1)
        loss = np.mean(clipped * (residuals - clipped / 2))
        dual = sqrt_weights**2 * residuals
        dual /= max(1, np.abs(dual).max())
        if np.isclose(
            np.mean(dual * (residuals - dual / 2)),
            loss,
            rtol=_HUBER_GAP_TOLERANCE,
            atol=0,
        ):
            break
    else:
        warnings.warn(
            f"a Huber fit of {len(loads)} days has not converged",
            RuntimeWarning,
            stacklevel=1,
        )
    yield {
        "days": len(loads),
        "coefficients": coefficients * delta,
        "loss": loss * delta**2,
    }


def pooled_summary(
    days: np.ndarray, features: np.ndarray, loads: np.ndarray
) -> Iterator[dict]:
    """Yield the series' contribution to the pooled normal equations and the recent statistics used for prediction.

    The equations regress daily differences in log load on differences in the features, which removes a series' scale
    and level shifts. Loads that halve or double are treated as faulty readings and excluded.
    """
    is_stable = _within_factor_two(loads[1:], loads[:-1])
    diffs = np.column_stack(
        [
            np.diff(features, axis=0)[is_stable],
            np.log(loads[1:][is_stable] / loads[:-1][is_stable]),
        ]
    )
    recent_loads = loads[-RECENT_DAYS:]
    median_load = np.sort(recent_loads)[len(recent_loads) // 2]
    is_inlier = _within_factor_two(recent_loads, median_load) | (
        recent_loads == median_load
    )
    yield {
        "history_days": len(loads),
        "baseline_gwh": recent_loads.mean(),
        "typical_gwh": recent_loads[is_inlier].mean(),
        "typical_features": features[-RECENT_DAYS:][is_inlier].mean(axis=0),
        "products": (diffs.T @ diffs).ravel(),
    }


def solve_pooled(products: np.ndarray) -> np.ndarray:
    """Solve for the pooled coefficients. `products` is the Gram matrix summed over all series, with the target last."""
    return np.linalg.solve(_add_ridge_penalty(products[:-1, :-1]), products[:-1, -1])


def _predict_out_of_sample(
    days: np.ndarray, features: np.ndarray, loads: np.ndarray, start: int, end: int
) -> Iterator[dict]:
    if start == end or get_skip_reason(loads[:start]):
        return
    if (model := _robust_fit(days[:start], features[:start], loads[:start])) is None:
        return
    common_fields = {
        "fit_days": start,
        "baseline_gwh": loads[:start][-RECENT_DAYS:].mean(),
        "sigma": model["sigma"],
    }
    forecasts = features[start:end] @ model["coefficients"]
    for day, load, forecast in zip(
        days[start:end].tolist(), loads[start:end], forecasts, strict=True
    ):
        yield common_fields | {"period": day, "actual_gwh": load, "forecast": forecast}


def _compute_holdout_metrics(predictions: list[dict]) -> dict | None:
    if not predictions:
        return None
    first_row = predictions[0]
    actual, forecast = (
        np.array([row[name] for row in predictions])
        for name in ("actual_gwh", "forecast")
    )
    errors = np.abs(actual - forecast)
    return {
        "fit_days": first_row["fit_days"],
        "holdout_from": first_row["period"],
        "baseline_mae": np.abs(actual - first_row["baseline_gwh"]).mean(),
        "mae": errors.mean(),
        "rmse": max(np.hypot.reduce(errors) / np.sqrt(len(errors)), errors.mean()),
        "coverage": np.mean(errors <= _Z_95 * first_row["sigma"]),
    }


class _RegressionFit(NamedTuple):
    """A fitted regression with one indicator column per index in `shifts`, set to 1 on the days before that shift."""

    shifts: list[int]
    design: np.ndarray
    coefficients: np.ndarray
    residuals: np.ndarray
    freedom: float
    converged: bool

    @property
    def steps(self) -> np.ndarray:
        """The size of each level shift, positive for an increase."""
        return -self.coefficients[len(self.coefficients) - len(self.shifts) :]


def _robust_fit(
    days: np.ndarray, features: np.ndarray, loads: np.ndarray
) -> dict | None:
    """Fit a ridge regression that downweights outliers and models level shifts. Return None on numerical failure.

    The coefficients describe the most recent level.
    """
    try:
        with np.errstate(over="raise", invalid="raise"):
            scale = _median(np.abs(loads[loads != 0]))
            fit = _fit_level_shifts(features, loads / scale)
            recency_weights = 0.5 ** (
                (days[-1] - days).astype(float) / _BAND_HALF_LIFE_DAYS
            )
            out_of_sample_factor = (len(loads) + fit.freedom) / (
                len(loads) - fit.freedom
            )
            variance = (
                np.average(_clip_residuals(fit.residuals) ** 2, weights=recency_weights)
                * out_of_sample_factor
            )
            model = {
                "coefficients": scale * fit.coefficients[: features.shape[1]],
                "recent_features": features[-RECENT_DAYS:].mean(axis=0),
                "mean_features": features.mean(axis=0),
                "sigma": scale * np.sqrt(variance),
                "baseline_mae": np.abs(loads - loads.mean()).mean(),
                "fit_mae": scale * np.abs(fit.residuals).mean(),
            }
            shifts = zip(days[fit.shifts].tolist(), scale * fit.steps, strict=True)
    except (FloatingPointError, np.linalg.LinAlgError):
        return None
    if not all(np.isfinite(value).all() for value in model.values()):
        return None
    return model | {
        "converged": fit.converged,
        "shifts": [{"first_day": day, "shift_gwh": gwh} for day, gwh in shifts],
    }


def _fit_level_shifts(features: np.ndarray, target: np.ndarray) -> _RegressionFit:
    """Add significant level shifts by forward selection, then prune redundant ones by backward elimination."""
    fit = _fit_irls(features, [], target, target - _median(target))
    while shift := _find_next_shift(fit):
        shifts = sorted([*fit.shifts, shift])
        centred_residuals = np.concatenate(
            [segment - _median(segment) for segment in np.split(fit.residuals, shifts)]
        )
        fit = _fit_irls(features, shifts, target, centred_residuals)
        shifts, residuals = _refine_shift_positions(fit)
        if shifts != fit.shifts:
            fit = _fit_irls(features, shifts, target, residuals)
    while fit.shifts:
        gains = (
            fit.steps**2
            / np.linalg.inv(_add_ridge_penalty(fit.design.T @ fit.design)).diagonal()[
                -len(fit.shifts) :
            ]
        )
        if gains.min() > _min_shift_gain(fit.residuals):
            break
        fit = _fit_irls(
            features,
            np.delete(fit.shifts, gains.argmin()).tolist(),
            target,
            fit.residuals,
        )
    return fit


def _fit_irls(
    features: np.ndarray, shifts: list[int], target: np.ndarray, residuals: np.ndarray
) -> _RegressionFit:
    """Fit by iteratively reweighted least squares with the given shifts, starting from approximate residuals."""
    design = np.column_stack([features, np.arange(len(target))[:, None] < shifts])
    for iteration in range(_MAX_IRLS_ITERATIONS):
        if iteration < _SCALE_ITERATIONS:
            sigma = _robust_sigma(residuals)
        weighted = (
            design.T
            * np.maximum(np.abs(residuals) / (_FULL_WEIGHT_SIGMAS * sigma), 1) ** -2
        )
        gram = weighted @ design
        coefficients = np.linalg.solve(_add_ridge_penalty(gram), weighted @ target)
        previous_residuals = residuals
        residuals = target - design @ coefficients
        if converged := bool(
            np.abs(residuals - previous_residuals).max() < _CONVERGENCE_SIGMAS * sigma
        ):
            break
    effective_dof = np.trace(np.linalg.solve(_add_ridge_penalty(gram), gram))
    return _RegressionFit(
        shifts, design, coefficients, residuals, effective_dof, converged
    )


def _find_next_shift(fit: _RegressionFit) -> int | None:
    """Return the index of the new shift that most reduces the squared error, or None if it is not significant."""
    design = fit.design
    gram_inverse = np.linalg.inv(_add_ridge_penalty(design.T @ design))
    errors = _clip_residuals(fit.residuals)
    errors = errors - design @ (gram_inverse @ (design.T @ errors))
    positions = np.arange(1, len(errors) + 1)
    cross_products = design.cumsum(axis=0)
    unexplained = positions - np.sum(
        cross_products @ gram_inverse * cross_products, axis=1
    )
    has_min_gap = (
        np.abs(np.subtract.outer([0, *fit.shifts, len(errors)], positions)).min(axis=0)
        >= _SHIFT_MIN_DAYS
    )
    gains = has_min_gap * errors.cumsum() ** 2 / np.maximum(unexplained, 1)
    return (
        int(positions[gains.argmax()])
        if gains.max() > _min_shift_gain(fit.residuals)
        else None
    )


def _refine_shift_positions(fit: _RegressionFit) -> tuple[list[int], np.ndarray]:
    """Move each large shift between its neighbours to minimise absolute error. Return the positions and residuals."""
    boundaries = [0, *fit.shifts, len(fit.residuals)]
    residuals = fit.residuals
    day_index = np.arange(len(fit.residuals))
    for i, shift_size in enumerate(fit.steps, 1):
        post_shift_residuals = residuals - shift_size * (day_index < boundaries[i])
        costs = np.append(
            0,
            np.cumsum(
                np.abs(post_shift_residuals + shift_size) - np.abs(post_shift_residuals)
            ),
        )
        low = boundaries[i - 1] + _SHIFT_MIN_DAYS
        high = boundaries[i + 1] - _SHIFT_MIN_DAYS
        if abs(shift_size) > _CLIP_SIGMAS * _robust_sigma(residuals):
            boundaries[i] = low + int(costs[low : high + 1].argmin())
            residuals = post_shift_residuals + shift_size * (day_index < boundaries[i])
    return boundaries[1:-1], residuals


def _min_shift_gain(residuals: np.ndarray) -> float:
    """Return the reduction in squared error that a shift must exceed to be significant.

    Unmodelled shifts inflate the residuals but barely affect their two-week differences, so the smaller of the two
    variance estimates is used.
    """
    lagged_diffs = residuals[_NOISE_LAG_DAYS:] - residuals[:-_NOISE_LAG_DAYS]
    return _SHIFT_MIN_GAIN * min(
        _robust_sigma(residuals) ** 2, _robust_sigma(lagged_diffs) ** 2 / 2
    )


def _add_ridge_penalty(products: np.ndarray) -> np.ndarray:
    return products + _TYPICAL_NOISE**2 * np.eye(len(products))


def _median(values: np.ndarray) -> float:
    """Return the same result as `np.median` without its overhead, which dominates for a few hundred values."""
    ordered = np.sort(values)
    middle = len(values) // 2
    if np.isnan(ordered[-1]):
        return ordered[-1]
    return (
        ordered[middle]
        if len(values) % 2
        else (ordered[middle - 1] + ordered[middle]) / 2
    )


def _robust_sigma(residuals: np.ndarray) -> float:
    return max(_MAD_TO_SIGMA * _median(np.abs(residuals)), _NOISE_FLOOR)


def _clip_residuals(residuals: np.ndarray) -> np.ndarray:
    limit = _CLIP_SIGMAS * _robust_sigma(residuals)
    return np.clip(residuals, -limit, limit)


def _within_factor_two(values: np.ndarray, reference: np.ndarray | float) -> np.ndarray:
    return np.abs(values - reference) < np.minimum(np.abs(values), np.abs(reference))
