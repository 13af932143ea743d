"""Jobs that fit a model to the stored tables and apply it."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.models import drafts, forecasts, ratings, similarity, styles, suggestions
from matchlake.plans.defaults import TRAINING_CUTOFF
from matchlake.plans.inputs import read_history

_MATCHES = "match_history"
_PLAYER_FACTS = "player_match_history"


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating after every ten-week period in which it played."""
    return ratings.compute_elo_ratings(*read_history(spark, data_dir, _MATCHES))


def team_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an opponent-adjusted strength rating for each team from all match results."""
    return ratings.fit_strengths(*read_history(spark, data_dir, _MATCHES))


def team_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by PageRank, so that wins over highly ranked teams count for more."""
    return ratings.compute_pagerank(*read_history(spark, data_dir, _MATCHES))


def draft_hero_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hero's effect on the odds of winning, controlling for the other picks."""
    return drafts.fit_hero_effects(
        *read_history(spark, data_dir, _PLAYER_FACTS, _MATCHES)
    )


def predict_match_winner(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Train on matches before the cutoff and predict the Radiant win probability of the rest."""
    tables = read_history(spark, data_dir, _MATCHES, _PLAYER_FACTS)
    return forecasts.predict_win_probabilities(*tables, cutoff)


def predict_match_duration(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Train on matches before the cutoff and predict the duration of the rest."""
    tables = read_history(spark, data_dir, _MATCHES, _PLAYER_FACTS)
    return forecasts.predict_durations(*tables, cutoff)


def estimate_missing_hero_damage(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing hero damage, which is stored as 0, from the player's other metrics."""
    return forecasts.estimate_hero_damage(
        *read_history(spark, data_dir, _PLAYER_FACTS), cutoff
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five playing styles by their average metrics."""
    return styles.cluster_playing_styles(*read_history(spark, data_dir, _PLAYER_FACTS))


def similar_players(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find possible substitutes for each regular player by hero pool similarity."""
    return similarity.find_similar_accounts(
        *read_history(spark, data_dir, _PLAYER_FACTS), count
    )


def recommend_heroes(
    spark: SparkSession, data_dir: str, cutoff: int = TRAINING_CUTOFF, count: int = 5
) -> DataFrame:
    """Recommend heroes that each player has not yet played, based on all players' picks."""
    (player_facts,) = read_history(spark, data_dir, _PLAYER_FACTS)
    return suggestions.suggested_heroes(player_facts, cutoff, count)
