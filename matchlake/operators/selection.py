"""Incremental selection: which listed matches each team should load next.

The load state is derived from the match table on every run and joined to the listings, so any
number of teams can be processed at once and no state is stored outside the warehouse.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.facts import get_team_appearances
from matchlake.operators.keys import with_exists_flag, anti_join

# Maximum matches per team and run: initial load (no stored matches) and incremental load.
INITIAL_BATCH_LIMIT = 50
INCREMENTAL_BATCH_LIMIT = 3

# Status values for a listed match.
NEW = "New"
ALREADY_EXISTS = "Already exists"
TOO_OLD = "Too old"


def with_load_state(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the stored match count, high-water mark, load mode and batch limit of each row's team."""
    team_state = (
        get_team_appearances(matches)
        .groupBy("team_id")
        .agg(
            F.count("*").alias("stored_matches"),
            F.max("start_time").alias("high_water_mark"),
        )
    )
    is_initial = F.col("stored_matches") == 0
    load_mode = F.when(is_initial, "initial").otherwise("incremental")
    batch_limit = F.when(is_initial, INITIAL_BATCH_LIMIT).otherwise(
        INCREMENTAL_BATCH_LIMIT
    )
    return (
        df.join(team_state, "team_id", "left")
        .fillna(0, ["stored_matches", "high_water_mark"])
        .withColumns({"load_mode": load_mode, "batch_limit": batch_limit})
    )


def classify_listed_matches(
    listings: DataFrame, matches: DataFrame, backfill: bool = False
) -> DataFrame:
    """Add each listed match's ``status`` and its team's load state.

    A match is new if it isn't stored and starts strictly after its team's high-water mark.
    ``backfill`` ignores the high-water mark, picking up matches skipped by an earlier capped run.
    """
    is_eligible = F.lit(backfill) | (F.col("start_time") > F.col("high_water_mark"))
    status = (
        F.when(F.col("is_stored"), ALREADY_EXISTS)
        .when(is_eligible, NEW)
        .otherwise(TOO_OLD)
    )
    flagged = with_exists_flag(
        with_load_state(listings, matches), matches, "match_id", "is_stored"
    )
    return flagged.withColumn("status", status).drop("is_stored")


def select_next_batch(
    listings: DataFrame,
    matches: DataFrame,
    *,
    match_limit: int | None = None,
    oldest_first: bool = False,
    backfill: bool = False,
) -> DataFrame:
    """Return each team's next new matches, ranked in ``pick``, with its backlog in ``waiting``.

    ``match_limit`` defaults to the team's batch limit. Ties are broken by list position. Each
    team's window partition is bounded by the listing depth.
    """
    limit = F.col("batch_limit") if match_limit is None else F.lit(match_limit)
    team_window = Window.partitionBy("team_id")
    time_order = F.asc("start_time") if oldest_first else F.desc("start_time")
    return (
        classify_listed_matches(listings, matches, backfill)
        .filter(F.col("status") == NEW)
        .withColumns(
            {
                "pick": F.row_number().over(
                    team_window.orderBy(time_order, "list_position")
                ),
                "waiting": F.greatest(F.count("*").over(team_window) - limit, F.lit(0)),
            }
        )
        .filter(F.col("pick") <= limit)
        .select("team_id", "match_id", "pick", "start_time", "waiting")
    )


def find_missing_matches(
    listings: DataFrame, matches: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return listed matches not yet stored, marked ``load`` if a document landed, else ``refetch``."""
    listed_matches = (
        listings.dropna(subset="start_time")
        .groupBy("match_id")
        .agg(
            F.min("start_time").alias("start_time"),
            F.count_distinct("team_id").alias("listing_teams"),
        )
    )
    missing = anti_join(listed_matches, matches, "match_id")
    joined = missing.join(documents.select("match_id", "fetch_id"), "match_id", "left")
    return joined.withColumn(
        "action", F.when(F.isnull("fetch_id"), "refetch").otherwise("load")
    )
