"""Tests that compare deterministic ratings and regressions with NumPy reference implementations."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from matchlake.plans.models import (
    draft_hero_effects,
    team_elo_ratings,
    team_pagerank,
    team_strength_fit,
)
from tests.support.builders import write_tables
from tests.support.checks import collect_sorted, table, join_match_column


def read_match_results(data_dir):
    """Yield (winner, loser, start_time) for each decided match between two distinct, valid teams."""
    matches = table(data_dir, "match_history").dropna(subset="radiant_win")
    for row in matches.query("0 < radiant_team_id != dire_team_id > 0").itertuples():
        teams = row.radiant_team_id, row.dire_team_id
        yield *(teams if row.radiant_win else reversed(teams)), row.start_time


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Skewed data with two disconnected leagues, an unbeaten team and one pair playing most matches."""
    pairs = (
        [(1, 2)] * 3_000
        + [(2, 3)] * 40
        + [(3, 2)] * 30
        + [(3, 4), (7, 8), (8, 9), (9, 7)]
    )
    matches = [
        {"match_id": i, "start_time": -i * 5_000, "radiant_win": True}
        | {"radiant_team_id": winner, "dire_team_id": loser}
        for i, (winner, loser) in enumerate(pairs)
    ]
    picks = [{"match_id": 0, "account_id": 1, "hero_id": 1, "win_flag": True}]
    output_dir = tmp_path_factory.mktemp("lopsided")
    return write_tables(output_dir, match_history=matches, player_match_history=picks)


@pytest.fixture(params=["sample", "awkward", "lopsided"])
def data_dir(request, samples, awkward_dir, lopsided_dir):
    dataset_dirs = {
        "sample": f"{samples}/sf0.01",
        "awkward": awkward_dir,
        "lopsided": lopsided_dir,
    }
    return dataset_dirs[request.param]


def build_win_matrix(data_dir):
    """Return the sorted team IDs and a matrix where entry (i, j) counts team i's wins over team j."""
    teams = sorted({team for *pair, _ in read_match_results(data_dir) for team in pair})
    wins = np.zeros((len(teams), len(teams)), dtype=int)
    for winner, loser, _ in read_match_results(data_dir):
        wins[teams.index(winner), teams.index(loser)] += 1
    return teams, wins


def fit_ridge_logistic(features, labels, penalties):
    """Fit an L2-regularized logistic regression with Newton's method.

    Minimizes the summed log loss plus half the sum of squared coefficients weighted by ``penalties``.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + penalties * weights
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.diag(penalties)
        weights -= np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-8
    return weights


def test_elo_ratings_match_reference(spark, data_dir):
    results_by_period = defaultdict(list)
    for winner, loser, start_time in read_match_results(data_dir):
        if pd.notna(start_time):
            results_by_period[start_time // 6_048_000 * 6_048_000].append(
                (winner, loser)
            )
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for period in sorted(results_by_period):
        residuals_by_team = defaultdict(list)
        for winner, loser in results_by_period[period]:
            residual = 1 - 1 / (1 + 10 ** ((ratings[loser] - ratings[winner]) / 400))
            residuals_by_team[winner].append(residual)
            residuals_by_team[loser].append(-residual)
        for team, residuals in residuals_by_team.items():
            ratings[team] += 100 * np.mean(residuals)
            expected.append(
                (team, period, len(residuals), pytest.approx(ratings[team], rel=1e-12))
            )
    assert collect_sorted(team_elo_ratings(spark, data_dir)) == sorted(expected)


def test_pagerank_matches_reference(spark, data_dir):
    teams, wins = build_win_matrix(data_dir)
    losses, scores = wins.sum(axis=0), np.full(len(teams), 1 / len(teams))
    transition_matrix = np.where(
        losses > 0, wins / np.maximum(losses, 1), 1 / len(teams)
    )
    for _ in range(20):
        scores = 0.15 / len(teams) + 0.85 * transition_matrix @ scores
    approx_scores = [pytest.approx(score, rel=1e-11) for score in scores]
    assert collect_sorted(team_pagerank(spark, data_dir)) == list(
        zip(teams, wins.sum(1), losses, approx_scores)
    )


def test_strength_fit_matches_reference(spark, data_dir):
    teams, wins = build_win_matrix(data_dir)
    winners, losers = np.nonzero(wins)
    one_hot = np.eye(len(teams))
    features = np.repeat(
        one_hot[winners] - one_hot[losers], wins[winners, losers], axis=0
    )
    strengths = np.exp(fit_ridge_logistic(features, 1, np.ones(len(teams))))
    approx_strengths = [pytest.approx(strength, rel=0.0101) for strength in strengths]
    expected = list(
        zip(teams, wins.sum(0) + wins.sum(1), wins.sum(1), approx_strengths)
    )
    assert collect_sorted(team_strength_fit(spark, data_dir)) == expected


@pytest.mark.usefixtures("either_roster_size")
def test_draft_effects_match_reference(spark, data_dir):
    facts = join_match_column(data_dir, "player_match_history", "radiant_win").dropna(
        subset="win_flag"
    )
    picks = facts.assign(edge=np.where(facts.win_flag == facts.radiant_win, 1, -1))
    picks = picks.query("hero_id > 0")
    expected = []
    if picks.radiant_win.nunique() == 2:
        pick_matrix = picks.pivot_table(
            "edge", "match_id", "hero_id", "sum", fill_value=0
        )
        labels = picks.groupby("match_id").radiant_win.first().to_numpy(float)
        features = np.column_stack([np.ones(len(pick_matrix)), pick_matrix])
        _, *odds_ratios = np.exp(
            fit_ridge_logistic(features, labels, np.arange(features.shape[1]) > 0)
        )
        approx_ratios = [pytest.approx(ratio, rel=0.005) for ratio in odds_ratios]
        expected = list(
            zip(pick_matrix.columns, picks.groupby("hero_id").size(), approx_ratios)
        )
    assert collect_sorted(draft_hero_effects(spark, data_dir)) == expected
