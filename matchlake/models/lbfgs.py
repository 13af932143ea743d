"""Distributed L-BFGS for convex losses with too many weights to fit on one machine.

MLlib stores a model's coefficients in a single array. Here they stay in a DataFrame alongside the
gradient and the recent update history, since L-BFGS only needs dot products of those columns
(Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce", 2014).
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from matchlake.operators.reuse import (
    materialize,
    hint_sort_merge_join,
    release_materialized,
)

# Number of past updates used to approximate the inverse Hessian.
HISTORY_SIZE = 6
MAX_PASSES = 1_000

# Maps ``id`` and ``weight`` to each id's ``loss`` contribution, ``gradient`` and ``curvature``.
LossTermsFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _OptimizerState:
    """The weights at one iteration, with the aggregates needed to compute the next step.

    The ``moves`` and ``turns`` columns are arrays of recent weight and gradient deltas (``s`` and
    ``y`` in L-BFGS notation), newest first. ``steepest`` is the max absolute gradient. The
    ``*_by_*`` fields hold dot products; ``turns_by_*`` are weighted by the inverse curvature.
    """

    weights: DataFrame
    loss: float
    steepest: float
    moves_by_gradient: np.ndarray
    turns_by_gradient: np.ndarray
    moves_by_turns: np.ndarray
    turns_by_turns: np.ndarray


def _evaluate(
    loss_fn: LossTermsFn, weights: DataFrame, move: str, depth: int
) -> _OptimizerState:
    """Add the SQL expression ``move`` to the weights and evaluate the loss in one pass over the data.

    The last ``depth`` updates are kept as history.
    """
    stepped = weights.selectExpr(
        "id",
        "penalty",
        f"weight + {move} AS weight",
        f"slice(array_prepend(moves, {move}), 1, {depth}) AS moves",
        "turns AS old_turns",
        "gradient AS old_gradient",
    )
    gradient = "gradient + penalty * weight"
    updated = stepped.join(
        hint_sort_merge_join(loss_fn(stepped.select("id", "weight"))), "id"
    ).selectExpr(
        "id",
        "penalty",
        "weight",
        "moves",
        "loss + penalty * weight * weight / 2 AS loss",
        f"{gradient} AS gradient",
        "curvature + penalty AS curvature",
        f"slice(array_prepend(old_turns, {gradient} - old_gradient), 1, {depth}) AS turns",
    )
    left = [f"moves[{i}]" for i in range(depth)] + [
        f"turns[{i}] / curvature" for i in range(depth)
    ]
    right = ["gradient"] + [f"turns[{i}]" for i in range(depth)]
    dot_products = ", ".join(f"sum({a} * {b})" for a in left for b in right)
    materialized = materialize(updated)
    # Aggregate after the write: as observed metrics, every task would return all these sums
    # along with their expressions.
    totals = materialized.selectExpr(
        "sum(loss) AS loss",
        "max(abs(gradient)) AS steepest",
        f"cast(array({dot_products}) AS array<double>) AS products",
    ).first()
    s_products, y_products = np.array(totals["products"]).reshape(2, depth, depth + 1)
    return _OptimizerState(
        materialized,
        totals["loss"] or 0.0,
        totals["steepest"] or 0.0,
        moves_by_gradient=s_products[:, 0],
        turns_by_gradient=y_products[:, 0],
        moves_by_turns=s_products[:, 1:],
        turns_by_turns=y_products[:, 1:],
    )


def _linear_combination(array_col: str, coefficients: np.ndarray) -> str:
    return " + ".join(
        f"{array_col}[{i}] * {coef}D" for i, coef in enumerate(coefficients)
    )


def _ascent_direction(state: _OptimizerState) -> str:
    """Return the negated L-BFGS direction as SQL, solving the two-loop recursion as two triangular systems."""
    if not len(state.moves_by_gradient):
        return "gradient / curvature / 2"
    sy_lower = np.tril(state.moves_by_turns)
    scale = sy_lower[0, 0] / state.turns_by_turns[0, 0]
    y_coefs = np.linalg.solve(sy_lower, state.moves_by_gradient)
    y_dot_residual = scale * (state.turns_by_gradient - state.turns_by_turns @ y_coefs)
    s_coefs = np.linalg.solve(
        sy_lower.T, sy_lower.diagonal() * y_coefs - y_dot_residual
    )
    residual = f"gradient - ({_linear_combination('turns', y_coefs)})"
    return (
        f"{scale}D * ({residual}) / curvature + {_linear_combination('moves', s_coefs)}"
    )


def minimize(
    loss_fn: LossTermsFn, parameters: DataFrame, tolerance: float
) -> DataFrame:
    """Return each parameter's ``id`` and ``weight`` once the max absolute gradient is within ``tolerance``.

    The objective is the loss from ``loss_fn`` plus an L2 term of ``penalty * weight**2 / 2`` per
    parameter.
    """
    initial_weights = parameters.selectExpr(
        "id",
        "penalty",
        "0D AS weight",
        "0D AS gradient",
        "array(0D) AS moves",
        "moves AS turns",
    )
    state = _evaluate(loss_fn, initial_weights, move="0D", depth=0)
    step_size = 1.0
    for _ in range(MAX_PASSES):
        if state.steepest <= tolerance:
            return state.weights.select("id", "weight")
        depth = min(len(state.moves_by_gradient) + 1, HISTORY_SIZE)
        candidate = _evaluate(
            loss_fn,
            state.weights,
            f"-{step_size}D * ({_ascent_direction(state)})",
            depth,
        )
        # Allow for rounding error in the summed loss, which exceeds the true change near the minimum.
        if candidate.loss <= state.loss * (1 + 1e-12):
            release_materialized(state.weights)
            state, step_size = candidate, 1.0
        else:
            release_materialized(candidate.weights)
            step_size /= 2
    raise RuntimeError(f"The fit did not converge in {MAX_PASSES} passes")
