"""Estimate each hero's effect on the odds of winning, controlling for the other nine picks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.kernels import to_dense_matrix
from matchlake.functions.metrics import count_wins
from matchlake.models.lbfgs import minimize
from matchlake.models.roster import collect_roster, sum_blocks
from matchlake.operators.merge import union_all
from matchlake.operators.reuse import (
    materialize,
    materialize_with_metrics,
    hint_sort_merge_join,
    release_materialized,
)

# Convergence threshold on the max absolute gradient; the L2 penalty keeps weight error about as small.
TOLERANCE = 1e-3
MAX_PASSES = 200


def _encode_hero_picks(player_facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute ``picks`` and ``edge`` (radiant minus dire picks) per decided match and hero."""
    return (
        player_facts.filter("hero_id > 0 AND win_flag IS NOT NULL")
        .groupBy("match_id", "hero_id")
        .agg(F.count("*").alias("picks"), count_wins().alias("wins"))
        .join(matches.select("match_id", "radiant_win").dropna(), "match_id")
        .withColumn("edge", F.expr("(2 * wins - picks) * if(radiant_win, 1, -1)"))
    )


def _compute_loss_terms(
    drafts: DataFrame, roster: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularized log loss, its gradient and its Hessian in one pass over the drafts."""

    def compute_batch_terms(batch: pa.RecordBatch) -> np.ndarray:
        features = np.column_stack(
            [np.ones(len(batch)), to_dense_matrix(batch, roster)]
        )
        sign = np.where(batch["radiant_win"].to_numpy(zero_copy_only=False), 1, -1)
        margin = sign * (features @ weights)
        error_prob = (1 - np.tanh(margin / 2)) / 2
        hessian = (features.T * (error_prob * (1 - error_prob))) @ features
        return np.hstack(
            [
                np.logaddexp(0, -margin).sum(),
                -(sign * error_prob) @ features,
                hessian.flat,
            ]
        )

    dim = len(weights)
    loss, gradient, hessian = np.split(
        sum_blocks(drafts, compute_batch_terms, 1 + dim + dim**2), [1, 1 + dim]
    )
    penalty_mask = np.arange(dim) > 0
    return (
        loss[0] + (penalty_mask * weights**2).sum() / 2,
        gradient + penalty_mask * weights,
        hessian.reshape(dim, dim) + np.diag(penalty_mask),
    )


def _fit_newton(drafts: DataFrame, roster: np.ndarray) -> np.ndarray:
    """Fit the intercept and hero weights using Newton's method with step halving.

    With so few weights this takes about five passes, whereas a first-order method can take hundreds.
    """
    weights = step = np.zeros(1 + len(roster))
    best_loss = np.inf
    for _ in range(MAX_PASSES):
        loss, gradient, hessian = _compute_loss_terms(drafts, roster, weights + step)
        # Allow for rounding error in the summed loss, which exceeds the true change near the minimum.
        if loss <= best_loss * (1 + 1e-12):
            weights = weights + step
            best_loss = loss
            step = -np.linalg.solve(hessian, gradient)
            if np.abs(gradient).max() < TOLERANCE:
                return weights + step
        else:
            step = step / 2
    raise RuntimeError(f"Hero effects did not converge in {MAX_PASSES} passes")


def _fit_dense_weights(hero_picks: DataFrame, roster: np.ndarray) -> DataFrame:
    drafts = materialize(
        hero_picks.groupBy("match_id", "radiant_win")
        .agg(F.collect_list(F.struct("hero_id", "edge")).alias("draft"))
        .selectExpr("radiant_win", "draft.hero_id AS heroes", "draft.edge AS weights")
    )
    weights = pa.table({"id": roster, "weight": _fit_newton(drafts, roster)[1:]})
    return hero_picks.sparkSession.createDataFrame(weights)


def _fit_sparse_weights(hero_picks: DataFrame) -> DataFrame:
    """Fit the same model using joins, which scales to any number of heroes. The intercept has id 0."""
    intercepts = hero_picks.selectExpr(
        "match_id", "radiant_win", "0L AS hero_id", "1L AS edge"
    )
    features = materialize(
        union_all([hero_picks, intercepts.distinct()]).selectExpr(
            "match_id", "hero_id AS id", "edge * if(radiant_win, 1, -1) AS winning_edge"
        )
    )
    margins = features.limit(0)

    def compute_loss_terms(weights: DataFrame) -> DataFrame:
        nonlocal margins
        release_materialized(margins)
        margin = F.expr("sum(winning_edge * weight) AS margin")
        weighted = features.join(hint_sort_merge_join(weights), "id")
        margins = materialize(weighted.groupBy("match_id").agg(margin))
        match_loss = "greatest(-margin, 0) + log1p(exp(-abs(margin)))"
        return (
            features.join(hint_sort_merge_join(margins), "match_id")
            .selectExpr("*", "(1 - tanh(margin / 2)) / 2 AS miss")
            .groupBy("id")
            .agg(
                F.expr(f"sum(if(id = 0, {match_loss}, 0)) AS loss"),
                F.expr("-sum(winning_edge * miss) AS gradient"),
                F.expr("sum(pow(winning_edge, 2) * miss * (1 - miss)) AS curvature"),
            )
        )

    parameters = features.selectExpr("id", "int(id != 0) AS penalty").distinct()
    return minimize(compute_loss_terms, parameters, TOLERANCE)


def fit_hero_effects(player_facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate each hero's odds ratio: the factor by which it multiplies its side's odds of winning.

    Fits a logistic regression with one example per match, encoding a hero as +1 on radiant and -1
    on dire. Hero weights have an L2 penalty of ``weight**2 / 2``; the intercept (radiant's
    advantage) is not penalized. The result is empty unless each side has won at least once.
    """
    hero_picks, metrics = materialize_with_metrics(
        _encode_hero_picks(player_facts, matches),
        has_both="min(radiant_win) != max(radiant_win)",
    )
    pick_counts = hero_picks.groupBy("hero_id").agg(F.sum("picks").alias("picks"))
    if not metrics["has_both"]:
        return pick_counts.withColumn("odds_ratio", F.lit(1.0)).limit(0)
    roster = collect_roster(hero_picks)
    weights = (
        _fit_sparse_weights(hero_picks)
        if roster is None
        else _fit_dense_weights(hero_picks, roster)
    )
    return pick_counts.join(
        weights.selectExpr("id AS hero_id", "exp(weight) AS odds_ratio"), "hero_id"
    )
