"""Non-negative least squares using the Lawson-Hanson active-set method."""

import numpy as np

# A column enters the active set only if its cosine similarity with the residual exceeds this.
MIN_GAIN = 1e-9
# A residual norm this small counts as an exact fit, since its direction is only rounding error.
EXACT_FIT_TOLERANCE = 1e-10


def solve_non_negative(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that minimize the norm of ``matrix @ weights - target``."""
    column_norms = np.linalg.norm(matrix, axis=0)
    columns = matrix / column_norms
    weights = np.zeros(columns.shape[1])
    residual = target
    residual_norm = np.linalg.norm(target)
    while residual_norm > EXACT_FIT_TOLERANCE:
        gains = np.where(weights > 0, 0.0, residual @ columns / residual_norm)
        if gains.max() <= MIN_GAIN:
            break
        new_weights = _refit_active_set(
            columns, target, weights, entering=gains.argmax()
        )
        residual = target - columns @ new_weights
        if np.linalg.norm(residual) >= residual_norm:
            break
        weights = new_weights
        residual_norm = np.linalg.norm(residual)
    return weights / column_norms


def _refit_active_set(
    columns: np.ndarray, target: np.ndarray, weights: np.ndarray, entering: int
) -> np.ndarray:
    """Step towards the active set's unconstrained optimum, dropping columns whose weight hits 0."""
    active = np.union1d(np.flatnonzero(weights), entering)
    current = weights[active]
    while True:
        optimum = np.linalg.lstsq(columns[:, active], target)[0]
        infeasible = np.flatnonzero(optimum < 0)
        if not infeasible.size:
            break
        step_sizes = current[infeasible] / (current[infeasible] - optimum[infeasible])
        current = np.maximum(current + step_sizes.min() * (optimum - current), 0.0)
        leaving = infeasible[step_sizes.argmin()]
        active = np.delete(active, leaving)
        current = np.delete(current, leaving)
    result = np.zeros_like(weights)
    result[active] = optimum
    return result
