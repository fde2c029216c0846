"""L1-regularised logistic regression using Newton steps and coordinate descent (Friedman et al., 2010)."""

import numpy as np


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_lasso(
    features: np.ndarray,
    targets: np.ndarray,
    penalties: np.ndarray | float,
    weights: np.ndarray | None = None,
    prior: float = 0.5,
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimise total log loss plus an L1 term weighted by ``penalties``.

    ``features`` is a boolean matrix and ``targets`` are probabilities. A pseudo-example with weight 0.2, all-zero
    features and target ``prior`` is added so that the result is finite for single-class or empty input.
    """
    weights = np.ones(len(targets)) if weights is None else weights
    design = np.insert(
        np.vstack([features, np.zeros(features.shape[1], bool)]), 0, True, axis=1
    )
    targets = np.append(targets, prior)
    weights = np.append(weights, 0.2)
    _, unique_indices, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = design[unique_indices].astype(np.float64)
    totals = np.bincount(inverse.ravel(), weights)
    positives = np.bincount(inverse.ravel(), weights * targets)
    penalties = np.append(0.0, np.broadcast_to(penalties, features.shape[1]))

    def objective(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + penalties @ np.abs(coefficients)
        )

    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        probs = logistic(design @ coefficients)
        gradient = design.T @ (totals * probs - positives)
        active = np.flatnonzero((coefficients != 0) | (np.abs(gradient) > penalties))
        scaled = (
            design[:, active]
            * np.sqrt(totals * np.maximum(probs * (1 - probs), 1e-6))[:, None]
        )
        step = np.zeros_like(coefficients)
        step[active] = _minimise_penalised_quadratic(
            scaled.T @ scaled, gradient[active], coefficients[active], penalties[active]
        )
        prev_loss = objective(coefficients)
        while objective(coefficients + step) > prev_loss + 1e-9:
            step /= 2
        coefficients += step
        if prev_loss - objective(coefficients) <= 1e-6 * prev_loss:
            break
    return float(coefficients[0]), coefficients[1:]


def _minimise_penalised_quadratic(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the step from ``start`` towards the minimum of an L1-penalised quadratic, using coordinate descent."""
    coefficients = start.copy()
    gradient = gradient.copy()
    for _ in range(40):
        max_delta = 0.0
        for j in np.flatnonzero((coefficients != 0) | (np.abs(gradient) > penalties)):
            rho = coefficients[j] * hessian[j, j] - gradient[j]
            delta = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0.0) / hessian[j, j]
                - coefficients[j]
            )
            coefficients[j] += delta
            gradient += delta * hessian[j]
            max_delta = max(max_delta, abs(delta))
        if max_delta < 1e-4:
            break
    return coefficients - start
