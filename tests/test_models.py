"""Tests for the ML models on held-out matches and on sparse or degenerate training data."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from matchlake.models.forecasts import DEFAULT_DURATION
from matchlake.models import similarity
from matchlake.models.similarity import find_similar_accounts
from matchlake.models.suggestions import suggested_heroes
from matchlake.models.styles import STYLE_FEATURES
from matchlake.plans.defaults import TRAINING_CUTOFF
from matchlake.plans.models import (
    estimate_missing_hero_damage,
    player_style_clusters,
    predict_match_duration,
    predict_match_winner,
    recommend_heroes,
)
from matchlake.sources.tables import read_table
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_tables
from tests.support.checks import collect_sorted, table

OUTCOME_COLUMNS = ["duration", "first_blood_time", "team_fights", "hero_damage"]


def build_tables_with_altered_outcomes(columns: list[str]) -> dict[str, list[dict]]:
    """Return the edge-case tables with results flipped and ``columns`` overwritten from the cutoff on."""
    tables = generate_edge_case_tables()
    for row in tables["match_history"] + tables["player_match_history"]:
        if (row["start_time"] or 0) >= TRAINING_CUTOFF:
            row.update(
                {
                    name: not row[name]
                    for name in ("radiant_win", "win_flag")
                    if name in row
                }
            )
            row.update({name: 77 for name in columns if name in row})
    return tables


def test_win_probability_auc_exceeds_threshold_on_holdout(spark, samples):
    predictions = predict_match_winner(spark, f"{samples}/sf0.1").dropna().toPandas()
    wins = predictions.radiant_win.sum()
    losses = (~predictions.radiant_win).sum()
    rank_sum = predictions.p_radiant_win.rank()[predictions.radiant_win].sum()
    assert (rank_sum - wins * (wins + 1) / 2) / (wins * losses) > 0.66


def test_duration_predictions_beat_median_baseline(spark, samples):
    matches = table(f"{samples}/sf0.1", "match_history").query("duration > 0")
    median = matches[matches.start_time < TRAINING_CUTOFF].duration.median()
    predictions = (
        predict_match_duration(spark, f"{samples}/sf0.1")
        .where("duration > 0")
        .toPandas()
    )
    mae = (predictions.predicted_duration - predictions.duration).abs().mean()
    assert mae < 0.8 * (predictions.duration - median).abs().mean()


def test_damage_estimates_beat_mean_baseline(spark, samples):
    facts = table(f"{samples}/sf0.01", "player_match_history")
    training = facts[(facts.start_time < TRAINING_CUTOFF) & (facts.hero_damage > 0)]
    estimates = estimate_missing_hero_damage(spark, f"{samples}/sf0.01").toPandas()
    assert len(estimates) == len(facts) - len(training)
    labeled = estimates[~estimates.was_missing]
    mse = ((labeled.estimated_damage - labeled.hero_damage) ** 2).mean()
    assert mse < 0.4 * ((training.hero_damage.mean() - labeled.hero_damage) ** 2).mean()


@pytest.mark.parametrize(
    ("job", "columns", "figures", "is_sound"),
    [
        (
            predict_match_winner,
            ["p_radiant_win"],
            [*OUTCOME_COLUMNS, "kills"],
            lambda p: 0 < p < 1,
        ),
        (
            predict_match_duration,
            ["predicted_duration"],
            [*OUTCOME_COLUMNS, "kills"],
            lambda s: s > 0,
        ),
        (
            estimate_missing_hero_damage,
            ["estimated_damage"],
            OUTCOME_COLUMNS,
            lambda d: d >= 0,
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, tmp_path, awkward_dir, job, columns, figures, is_sound
):
    altered_dir = write_tables(tmp_path, **build_tables_with_altered_outcomes(figures))
    predictions = collect_sorted(job(spark, awkward_dir), "match_id", *columns)
    assert predictions == collect_sorted(job(spark, altered_dir), "match_id", *columns)
    assert all(math.isfinite(value) and is_sound(value) for _, value in predictions)
    if job is not estimate_missing_hero_damage:
        holdout = table(awkward_dir, "match_history").query(
            f"start_time >= {TRAINING_CUTOFF}"
        )
        assert [match_id for match_id, _ in predictions] == sorted(holdout.match_id)


@pytest.mark.parametrize("earlier_games", [0, 1, 2])
def test_predictions_with_minimal_training_data(spark, tmp_path, earlier_games):
    base_row = {"account_id": 1, "start_time": 0, "duration": 600, "hero_damage": 50}
    matches = [
        {"match_id": i, "radiant_win": i > 0, **base_row} for i in range(earlier_games)
    ]
    matches.append({"match_id": 9, "account_id": 1, "start_time": TRAINING_CUTOFF})
    data_dir = write_tables(
        tmp_path, match_history=matches, player_match_history=matches
    )
    expected_duration, expected_damage = (
        (600, 50) if earlier_games else (DEFAULT_DURATION, 0)
    )
    assert collect_sorted(predict_match_winner(spark, data_dir)) == [(9, None, 0.5)]
    durations = collect_sorted(predict_match_duration(spark, data_dir))
    assert durations == [(9, None, pytest.approx(expected_duration, 1e-3))]
    assert collect_sorted(estimate_missing_hero_damage(spark, data_dir)) == [
        (9, 1, None, True, expected_damage)
    ]


def test_style_clusters_have_low_within_cluster_variance(spark, samples):
    facts = table(f"{samples}/sf0.01", "player_match_history").dropna(
        subset=STYLE_FEATURES
    )
    by_account = facts.groupby("account_id")[STYLE_FEATURES]
    means = by_account.mean()[by_account.size() >= 5]
    points = (means - means.mean()) / means.std(ddof=0)
    styles = (
        player_style_clusters(spark, f"{samples}/sf0.01")
        .toPandas()
        .set_index("account_id")
    )
    assert styles.matches.to_dict() == by_account.size()[means.index].to_dict()
    labels = styles["style"][points.index].to_numpy()
    centroids = points.groupby(labels).mean().loc[range(5)].to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.97
    assert (
        distances[np.arange(len(labels)), labels].sum()
        < 0.26 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_players_with_identical_features_share_a_cluster(spark, tmp_path, kinds):
    facts = [
        dict.fromkeys(STYLE_FEATURES, 1 + (match_id == 0))
        | {"match_id": match_id, "account_id": account_id, "kills": account_id % kinds}
        for account_id in range(12)
        for match_id in range(7)
    ]
    styles_df = player_style_clusters(
        spark, write_tables(tmp_path, player_match_history=facts)
    )
    assert (
        len({(row.account_id % kinds, row.style) for row in styles_df.collect()})
        == kinds
    )


def assert_near_optimal_neighbours(
    neighbours_df: DataFrame, facts: pd.DataFrame
) -> None:
    picks = facts[facts.hero_id > 0]
    pick_counts = pd.crosstab(picks.account_id, picks.hero_id)
    pick_counts = pick_counts[pick_counts.sum(axis=1) >= 20]
    unit_vectors = pick_counts.to_numpy() / np.linalg.norm(
        pick_counts, axis=1, keepdims=True
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)
    pairs = neighbours_df.toPandas()
    pair_indices = tuple(
        map(pick_counts.index.get_indexer, (pairs.account_id, pairs.similar_account_id))
    )
    assert pairs.similarity.to_numpy() == pytest.approx(
        cosines[pair_indices], abs=1e-12
    )
    assert pairs.similarity.min() > 0 and pairs.account_id.value_counts().max() <= 5
    assert not pairs.duplicated(["account_id", "similar_account_id"]).any()
    assert pairs.similarity.sum() >= 0.97 * np.sort(cosines)[:, -5:].sum()


def test_similar_accounts_with_small_block_size(spark, samples):
    data_dir = f"{samples}/sf0.1"
    neighbours_df = find_similar_accounts(
        read_table(spark, data_dir, "player_match_history"), block_size=8
    )
    assert_near_optimal_neighbours(
        neighbours_df, table(data_dir, "player_match_history")
    )


def test_similar_accounts_with_duplicate_hero_pools_and_an_outlier(spark, tmp_path):
    hero_pools = [[1]] * 300 + [[2, 3], [2, 3, 3], [1, 2], [2**40], [0, None]]
    facts = [
        {
            "match_id": match_id,
            "account_id": account_id,
            "hero_id": pool[match_id % len(pool)],
        }
        for account_id, pool in enumerate(hero_pools)
        for match_id in range(20)
    ]
    data_dir = write_tables(tmp_path, player_match_history=facts)
    neighbours_df = find_similar_accounts(
        read_table(spark, data_dir, "player_match_history"), block_size=32
    )
    assert_near_optimal_neighbours(
        neighbours_df, table(data_dir, "player_match_history")
    )


def get_recommendations_and_picks(spark, data_dir):
    """Return the recommended heroes per account, the training picks and the holdout picks.

    Also asserts that each account's recommendations are complete and contain only unplayed heroes.
    """
    picks = table(data_dir, "player_match_history").query("hero_id > 0")
    training = picks[picks.start_time < TRAINING_CUTOFF]
    recommendations = defaultdict(list)
    for account_id, rank, hero_id in collect_sorted(recommend_heroes(spark, data_dir)):
        recommendations[account_id].append(hero_id)
        assert rank == len(recommendations[account_id])
    for account_id, played in training.groupby("account_id").hero_id:
        unplayed = (
            set(training.hero_id.unique()) - set(played) if len(played) >= 5 else set()
        )
        assert len(unplayed & set(recommendations[account_id])) == len(
            recommendations[account_id]
        )
        assert len(recommendations[account_id]) == min(5, len(unplayed))
    return recommendations, training, picks[picks.start_time >= TRAINING_CUTOFF]


def test_recommendations_beat_popularity_baseline(spark, samples):
    recommendations, training, holdout = get_recommendations_and_picks(
        spark, f"{samples}/sf0.01"
    )
    holdout_picks = set(zip(holdout.account_id, holdout.hero_id))
    by_popularity = training.hero_id.value_counts().index
    hits = baseline_hits = 0
    for account_id, played in training.groupby("account_id").hero_id:
        baseline = by_popularity.difference(played, sort=False)[
            : len(recommendations[account_id])
        ]
        hits += sum(
            (account_id, hero_id) in holdout_picks
            for hero_id in recommendations[account_id]
        )
        baseline_hits += sum(
            (account_id, hero_id) in holdout_picks for hero_id in baseline
        )
    assert hits > 4 * baseline_hits > 0


def test_fewer_recommendations_when_few_heroes_are_unplayed(spark, awkward_dir):
    recommendations, _, _ = get_recommendations_and_picks(spark, awkward_dir)
    assert 0 < max(map(len, recommendations.values())) < 5


def test_outlier_hero_ids_on_other_accounts_do_not_affect_recommendations(
    spark, samples
):
    facts_df = read_table(spark, f"{samples}/sf0.01", "player_match_history")
    outliers_df = spark.range(2_000).selectExpr(
        "-1 - id div 5 AS account_id", "id + 1000000 AS hero_id", "0 AS start_time"
    )
    result_df = suggested_heroes(
        facts_df.unionByName(outliers_df, allowMissingColumns=True), TRAINING_CUTOFF
    )
    assert collect_sorted(result_df.where("account_id > 0")) == collect_sorted(
        suggested_heroes(facts_df, TRAINING_CUTOFF)
    )
    assert result_df.where("account_id < 0 AND hero_id < 1000000").count() == 400 * 5


def test_similar_accounts_are_found_when_max_passes_is_zero(
    spark, samples, monkeypatch
):
    monkeypatch.setattr(similarity, "MAX_PASSES", 0)
    data_dir = f"{samples}/sf0.01"
    neighbours_df = find_similar_accounts(
        read_table(spark, data_dir, "player_match_history"), block_size=4
    )
    assert_near_optimal_neighbours(
        neighbours_df, table(data_dir, "player_match_history")
    )
