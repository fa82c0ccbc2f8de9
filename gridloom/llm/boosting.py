"""Gradient-boosted trees for binary classification (Friedman, 2001), fitted on a small sample and applied as SQL."""

import numpy as np

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    *,
    trees: int,
    depth: int,
    rate: float,
) -> tuple[str, np.ndarray]:
    """Fit the ensemble and return a SQL expression for the log-odds, along with its value for every row.

    Features must be small non-negative integers, and their names are used as SQL column names. Rows with zero weight
    are scored but do not affect training.
    """

    def grow_tree(
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> str:
        if remaining_depth and (
            split := _find_best_split(features, rows, residuals[rows], hessians[rows])
        ):
            name, threshold = split
            is_left = features[name][rows] <= threshold
            branches = (
                grow_tree(child_rows, residuals, hessians, remaining_depth - 1)
                for child_rows in (rows[is_left], rows[~is_left])
            )
            return f"if({name} <= {threshold}, {', '.join(branches)})"
        leaf_value = round(
            float(rate * residuals[rows].sum() / (hessians[rows].sum() + _L2_PENALTY)),
            6,
        )
        margins[rows] += leaf_value
        return f"{leaf_value}D"

    margins, tree_exprs = np.zeros(len(labels)), []
    for _ in range(trees):
        probs = sigmoid(margins)
        residuals, hessians = weights * (labels - probs), weights * probs * (1 - probs)
        tree_exprs.append(grow_tree(np.arange(len(labels)), residuals, hessians, depth))
    return " + ".join(tree_exprs), margins


def platt_scale(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    positive_weight = weights[labels].sum()
    negative_weight = weights[~labels].sum()
    targets = np.where(
        labels, (positive_weight + 1) / (positive_weight + 2), 1 / (negative_weight + 2)
    )
    design = np.c_[margins, np.ones(len(margins))]
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (
            weights * probs * (1 - probs)
        ) @ design + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian,
            design.T @ (weights * (targets - probs)) - _L2_PENALTY * coefficients,
        )
        coefficients += step
        if np.abs(step).max() < 1e-8:
            return float(coefficients[0]), float(coefficients[1])
    raise ArithmeticError("the calibration did not converge")


def find_min_cost_threshold(
    probs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    false_negative_cost: float,
) -> float:
    """Return the threshold with the lowest misclassification cost, taking the middle one if several tie.

    False positives cost 1 each.
    """
    thresholds = np.arange(1, 100) / 100
    predictions = probs >= thresholds[:, None]
    costs = (predictions & ~labels) @ weights + false_negative_cost * (
        (~predictions & labels) @ weights
    )
    best_thresholds = thresholds[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _find_best_split(
    features: dict[str, np.ndarray],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[str, int] | None:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_PENALTY)

    best_split, best_gain = None, _MIN_SPLIT_GAIN
    for name, values in features.items():
        cum_residual, cum_hessian = (
            np.bincount(values[rows], stat, minlength=1).cumsum()
            for stat in (residuals, hessians)
        )
        gains = (
            score_leaf(cum_residual, cum_hessian)
            + score_leaf(cum_residual[-1] - cum_residual, cum_hessian[-1] - cum_hessian)
            - score_leaf(cum_residual[-1], cum_hessian[-1])
        )
        if gains.max() > best_gain:
            best_split = (name, int(gains.argmax()))
            best_gain = gains.max()
    return best_split
