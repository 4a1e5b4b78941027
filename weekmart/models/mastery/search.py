"""Optimise the four knowledge-tracing parameters in few passes over the data.

A search is a generator that yields candidate parameters, one set per row, and is sent their
log-likelihoods. This lets the caller run many searches in lockstep and evaluate them all in one pass.
"""

from __future__ import annotations

from collections.abc import Generator
from itertools import combinations, product

import numpy as np

# Bounds and initial grid values for p_start, p_learn, p_guess and p_slip.
LOWER_BOUNDS = np.array([0.001, 0.001, 0.001, 0.001])
UPPER_BOUNDS = np.array([0.999, 0.999, 0.5, 0.5])
STARTING_VALUES = (
    (0.1, 0.5, 0.9),
    (0.002, 0.03, 0.3),
    (0.1, 0.25, 0.45),
    (0.1, 0.3, 0.48),
)

# In addition to the Newton steps, each iteration perturbs one parameter at a time by this amount.
PERTURBATION = 0.01
MAX_ITERATIONS = 200

# Each iteration tries a large, a medium and a small step, using these multiples of the current damping.
_DAMPING_MULTIPLIERS = (1, 1e3, 3e4)
_DAMPING_UPDATE_FACTOR = 30

# The finite-difference spacing and the maximum change to an angle per step, both in radians.
_FINITE_DIFFERENCE_STEP = 1e-4
_MAX_STEP_SIZE = 0.6

Search = Generator[np.ndarray, np.ndarray, tuple[np.ndarray, float]]


def newton_search(tolerance: float) -> Search:
    """Take damped Newton steps from the best grid points; return the parameters and their log-likelihood.

    The search converges when neither a Newton step nor a perturbation gains more than ``tolerance``.
    """
    grid = np.array(list(product(*STARTING_VALUES)))
    grid_scores = yield grid
    trials = grid[np.argsort(-grid_scores)[: len(_DAMPING_MULTIPLIERS)]]
    points, scores, damping = None, [-np.inf], tolerance
    for _ in range(MAX_ITERATIONS):
        trial_points = np.array([_build_evaluation_points(trial) for trial in trials])
        trial_scores = (yield trial_points.reshape(-1, len(LOWER_BOUNDS))).reshape(
            len(trials), -1
        )
        best_idx = trial_scores[:, 0].argmax()
        if trial_scores[best_idx, 0] > scores[0]:
            points, scores = trial_points[best_idx], trial_scores[best_idx]
            damping = max(damping / _DAMPING_UPDATE_FACTOR, tolerance)
        else:
            damping *= _DAMPING_UPDATE_FACTOR
        steps, gains = zip(
            *(
                _newton_step(scores, damping * factor)
                for factor in _DAMPING_MULTIPLIERS
            ),
            strict=True,
        )
        perturbation_improves = scores.max() - scores[0] > tolerance
        if gains[0] <= tolerance and not perturbation_improves:
            return points[0], scores[0]
        trials = [_from_angles(_to_angles(points[0]) + step) for step in steps]
        if perturbation_improves:
            trials.append(points[scores.argmax()])
    raise RuntimeError(f"the fit did not settle in {MAX_ITERATIONS} passes")


def _from_angles(angles: np.ndarray) -> np.ndarray:
    """Convert angles to parameters. Angles are unconstrained and turn a boundary maximum into an interior one."""
    return np.clip(
        LOWER_BOUNDS + (UPPER_BOUNDS - LOWER_BOUNDS) * np.sin(angles) ** 2,
        LOWER_BOUNDS,
        UPPER_BOUNDS,
    )


def _to_angles(parameters: np.ndarray) -> np.ndarray:
    return np.arcsin(
        np.sqrt((parameters - LOWER_BOUNDS) / (UPPER_BOUNDS - LOWER_BOUNDS))
    )


def _build_evaluation_points(parameters: np.ndarray) -> np.ndarray:
    """Return the point, its finite-difference neighbours for ``_newton_step``, and its perturbations."""
    axes = np.eye(4)
    offsets = np.vstack(
        [axes, -axes, [axes[i] + axes[j] for i, j in combinations(range(4), 2)]]
    )
    neighbours = _from_angles(
        _to_angles(parameters) + _FINITE_DIFFERENCE_STEP * offsets
    )
    return np.vstack(
        [
            parameters,
            neighbours,
            np.clip(
                parameters + PERTURBATION * offsets[:8], LOWER_BOUNDS, UPPER_BOUNDS
            ),
        ]
    )


def _newton_step(scores: np.ndarray, damping: float) -> tuple[np.ndarray, float]:
    """Return an ascent step in angles and its predicted gain, given log-likelihoods at ``_build_evaluation_points``."""
    centre = scores[0]
    forward = scores[1:5]
    backward = scores[5:9]
    gradient = (forward - backward) / (2 * _FINITE_DIFFERENCE_STEP)
    hessian = np.diag(forward + backward - 2 * centre)
    for (i, j), forward_ij in zip(combinations(range(4), 2), scores[9:15], strict=True):
        hessian[i, j] = hessian[j, i] = forward_ij - forward[i] - forward[j] + centre
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / _FINITE_DIFFERENCE_STEP**2)
    step = eigenvectors @ (gradient @ eigenvectors / (np.abs(eigenvalues) + damping))
    return step / max(1, np.abs(step).max() / _MAX_STEP_SIZE), gradient @ step / 2
