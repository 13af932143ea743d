"""Jobs that run the standard analytics queries, for the tracked team and for all teams."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import questions
from matchlake.functions.times import FORM_WEEKS
from matchlake.plans.defaults import REPORT_TIME, TRACKED_TEAM_ID
from matchlake.plans.inputs import read_history

_TEAM_TABLES = "known_teams", "team_match_history", "match_history"
_PLAYER_TABLES = "player_match_history", "known_players"


def team_win_rate(
    spark: SparkSession,
    data_dir: str,
    team_id: int | None = TRACKED_TEAM_ID,
    as_of: int | None = REPORT_TIME,
    weeks: int = FORM_WEEKS,
) -> DataFrame:
    """Compute a team's win rate over the last ``weeks`` weeks. An ``as_of`` of None means now."""
    tables = read_history(spark, data_dir, *_TEAM_TABLES)
    return questions.compute_recent_win_rate(*tables, team_id, as_of, weeks)


def team_win_rate_all(
    spark: SparkSession,
    data_dir: str,
    as_of: int | None = REPORT_TIME,
    weeks: int = FORM_WEEKS,
) -> DataFrame:
    """Compute every team's win rate over the last ``weeks`` weeks."""
    return team_win_rate(spark, data_dir, None, as_of, weeks)


def avg_match_duration(
    spark: SparkSession, data_dir: str, team_id: int | None = TRACKED_TEAM_ID
) -> DataFrame:
    """Compute a team's average match duration in minutes."""
    return questions.compute_average_duration(
        *read_history(spark, data_dir, *_TEAM_TABLES), team_id
    )


def avg_match_duration_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every team's average match duration in minutes, longest first."""
    return avg_match_duration(spark, data_dir, team_id=None)


def top_players_by_kda(
    spark: SparkSession,
    data_dir: str,
    team_id: int | None = TRACKED_TEAM_ID,
    count: int = 3,
) -> DataFrame:
    """Return a team's top players by average kills and assists per death (KDA)."""
    tables = read_history(spark, data_dir, *_PLAYER_TABLES)
    return questions.get_top_players(*tables, count, team_id).drop("matches_played")


def top_players_by_kda_all(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top players across all teams by average KDA."""
    return top_players_by_kda(spark, data_dir, None, count)


def player_leaderboard(
    spark: SparkSession, data_dir: str, count: int = 10, min_matches: int = 6
) -> DataFrame:
    """Return the top players by average KDA among those with at least ``min_matches`` matches."""
    tables = read_history(spark, data_dir, *_PLAYER_TABLES)
    return questions.get_top_players(*tables, count, min_matches=min_matches)


def hero_win_rates(
    spark: SparkSession,
    data_dir: str,
    team_id: int | None = TRACKED_TEAM_ID,
    min_picks: int = questions.MIN_GAMES,
) -> DataFrame:
    """Compute win rates for heroes a team picked at least ``min_picks`` times, highest first."""
    tables = read_history(spark, data_dir, "player_match_history", "known_heroes")
    return questions.compute_hero_win_rates(*tables, team_id, min_picks)


def hero_win_rates_all(
    spark: SparkSession, data_dir: str, min_picks: int = questions.MIN_GAMES
) -> DataFrame:
    """Compute win rates for all heroes picked at least ``min_picks`` times, highest first."""
    return hero_win_rates(spark, data_dir, None, min_picks)
