"""Jobs that report on all teams, players and heroes from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import estimates, heroes, networks, players, teams
from matchlake.plans.defaults import TRACKED_TEAM_ID
from matchlake.plans.inputs import read_history
from matchlake.warehouse.store import open_warehouse

_MATCHES = "match_history"
_TEAM_FACTS = "team_match_history"
_PLAYER_FACTS = "player_match_history"


def top_players_per_team(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each team's top accounts by average KDA."""
    tables = read_history(spark, data_dir, _PLAYER_FACTS, "known_players")
    return teams.get_top_accounts_per_team(*tables, count)


def best_hero_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top hero by win rate, among those it picked at least five times."""
    return teams.get_top_hero_per_team(
        *read_history(spark, data_dir, _PLAYER_FACTS, "known_heroes")
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record for every pair of teams that have played each other."""
    return teams.compute_head_to_head(*read_history(spark, data_dir, _MATCHES))


def team_form_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's trailing ten-week win rate and rest time before every match."""
    return teams.compute_pre_match_form(
        *read_history(spark, data_dir, _TEAM_FACTS, _MATCHES)
    )


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest winning and losing streaks and its current streak."""
    return teams.compute_streaks(*read_history(spark, data_dir, _TEAM_FACTS, _MATCHES))


def match_series(
    spark: SparkSession, data_dir: str, gap: int = teams.SERIES_GAP_SECONDS
) -> DataFrame:
    """Group consecutive matches between the same two teams into series, each with its winner."""
    return teams.group_matches_into_series(
        *read_history(spark, data_dir, _MATCHES), gap
    )


def lineup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match counts and performance for each team's five-player lineups."""
    return teams.compute_lineup_stats(*read_history(spark, data_dir, _PLAYER_FACTS))


def side_and_pace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Radiant advantage, duration, first blood and team fights by patch and game mode."""
    return teams.compute_side_and_pace_stats(*read_history(spark, data_dir, _MATCHES))


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's career: matches, wins, teams, KDA, objectives and main hero."""
    return players.compute_career_stats(
        *read_history(spark, data_dir, _PLAYER_FACTS, "known_players")
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's team history from their matches."""
    return players.compute_team_stints(*read_history(spark, data_dir, _PLAYER_FACTS))


def player_rolling_kda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's ten-match rolling average KDA and flag personal records."""
    return players.compute_rolling_kda(*read_history(spark, data_dir, _PLAYER_FACTS))


def player_share_of_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's share of their team's kills and gold."""
    return players.compute_team_shares(
        *read_history(spark, data_dir, _PLAYER_FACTS, _TEAM_FACTS)
    )


def performance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches in which a player's kill rate was a high outlier for the hero."""
    return estimates.find_kill_rate_outliers(
        *read_history(spark, data_dir, _PLAYER_FACTS, _MATCHES)
    )


def hero_patch_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's pick rate and win rate per patch, with the previous patch's win rate."""
    tables = read_history(spark, data_dir, _PLAYER_FACTS, _MATCHES, "known_heroes")
    return heroes.compute_patch_trends(*tables)


def hero_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates for hero pairs that play on the same side."""
    return heroes.compute_hero_synergy(*read_history(spark, data_dir, _PLAYER_FACTS))


def hero_counters(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the opposing heroes against which each hero has the lowest win rate."""
    return heroes.find_hero_counters(
        *read_history(spark, data_dir, _PLAYER_FACTS), count
    )


def hero_item_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and win rate of each hero's end-of-match items."""
    return heroes.compute_item_stats(*read_history(spark, data_dir, _PLAYER_FACTS))


def frequent_item_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hero's frequent itemsets of any size, with their win rates."""
    return heroes.find_frequent_builds(*read_history(spark, data_dir, _PLAYER_FACTS))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return networks.find_teammate_components(
        *read_history(spark, data_dir, _PLAYER_FACTS)
    )


def teammate_distance(
    spark: SparkSession, data_dir: str, team_id: int = TRACKED_TEAM_ID
) -> DataFrame:
    """Compute each player's distance in hops from a team's players in the teammate graph."""
    return networks.compute_distances_from_team(
        *read_history(spark, data_dir, _PLAYER_FACTS), team_id
    )


def approx_players_per_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that played each hero in each patch."""
    return estimates.estimate_players_per_hero(
        *read_history(spark, data_dir, _PLAYER_FACTS, _MATCHES)
    )


def approx_active_players(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and ten-week active accounts from sketches saved to ``weekly_players``."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    warehouse.declare({"weekly_players": estimates.WEEKLY_SKETCH_SCHEMA})
    sketches = estimates.build_weekly_player_sketches(
        *read_history(spark, data_dir, _PLAYER_FACTS)
    )
    active = estimates.estimate_active_players(
        warehouse.replace("weekly_players", sketches), weeks=10
    )
    return active.withColumnRenamed("trailing_players", "ten_week_players")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match duration quantiles for each team."""
    return estimates.estimate_duration_quantiles(
        *read_history(spark, data_dir, _TEAM_FACTS, _MATCHES)
    )


def approx_hero_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player fact's gold-per-minute percentile among all matches on that hero."""
    return estimates.estimate_gold_percentiles(
        *read_history(spark, data_dir, _PLAYER_FACTS, _MATCHES)
    )


def approx_signature_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the player-hero pairs that account for at least 0.1% of all picks."""
    return estimates.find_frequent_picks(*read_history(spark, data_dir, _PLAYER_FACTS))
