"""Build match, team and player facts from parsed match documents without a shuffle.

Builders whose rows can violate a key constraint return all rows, with a rejection ``reason`` that
is null for valid ones. ``fetch_id`` and ``list_position`` trace a rejected row to its source.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.metrics import (
    estimated_gold_spent,
    is_identified,
    is_on_side,
    objective_kills,
    player_kda,
)
from matchlake.operators.keys import with_exists_flag
from matchlake.schemas import ITEM_SLOTS, STORED_SCHEMAS

SIDES = ["radiant", "dire"]
SIDE_SIZE = 5

# Player columns that default to 0 when missing from the document. The others stay null.
ZERO_FILL_COLUMNS = [
    "tower_kills",
    "ancient_kills",
    "roshan_kills",
    "hero_damage",
    "actions_per_minute",
    *ITEM_SLOTS,
]

# Maps each team total to the player metric it sums.
SIDE_TOTALS = {
    "total_assists": "assists",
    "gold_earned": "total_gold",
    "xp_earned": "total_xp",
}


def filter_accepted(candidates: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping the audit columns."""
    return candidates.filter("reason IS NULL").drop(
        "fetch_id", "list_position", "reason"
    )


def build_match_facts(matches: DataFrame) -> DataFrame:
    """Build one fact row per match document, including its team fight count."""
    renamed = matches.withColumnRenamed("teamfights", "team_fights")
    return renamed.selectExpr(*STORED_SCHEMAS["match_history"])


def _side_result(side: str) -> str:
    won = "radiant_win" if side == "radiant" else "NOT radiant_win"
    return f"{side}_team_id AS team_id, {won} AS win_flag"


def explode_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into radiant and dire rows with ``side``, ``team_id`` and ``win_flag``."""
    sides = ", ".join(
        f"struct('{side}' AS side, {_side_result(side)})" for side in SIDES
    )
    return matches.selectExpr("*", f"inline(array({sides}))")


def get_team_appearances(matches: DataFrame) -> DataFrame:
    """Return one row per match and non-null team id; a team on both sides counts as radiant."""
    is_duplicate = "side = 'dire' AND team_id <=> radiant_team_id"
    return explode_sides(matches).filter(
        f"team_id IS NOT NULL AND NOT ({is_duplicate})"
    )


def _side_total(side: str, metric: str) -> str:
    # Zip individual fields so that nested schema pruning applies to the players array.
    side_value = f"if({is_on_side(side, 'slot')}, ifnull(value, 0), 0)"
    values = f"zip_with(players.player_slot, players.{metric}, (slot, value) -> {side_value})"
    return f"ifnull(aggregate({values}, 0L, (total, value) -> total + value), 0L)"


def _side_facts(side: str, opponent: str) -> str:
    totals = [
        f"{_side_total(side, metric)} AS {total}"
        for total, metric in SIDE_TOTALS.items()
    ]
    return f"""struct(
        {SIDES.index(side) + 1} AS list_position,
        {_side_result(side)},
        {side}_score AS total_kills,
        {opponent}_score AS total_deaths,
        {", ".join(totals)},
        tower_status_{side} AS tower_kills,
        barracks_status_{side} AS roshan_kills
    )"""


def with_team_metrics(team_facts: DataFrame) -> DataFrame:
    """Add the derived ``gold_spent`` column to the team facts."""
    return team_facts.withColumn("gold_spent", estimated_gold_spent())


def build_team_fact_candidates(matches: DataFrame) -> DataFrame:
    """Build one row per side with a positive team id.

    If a team is on both sides, its dire row is rejected. Totals cover all of the side's players,
    including anonymous ones. Despite their names, ``tower_kills`` and ``roshan_kills`` hold the
    side's own tower and barracks bitmasks.
    """
    sides = f"array({_side_facts('radiant', 'dire')}, {_side_facts('dire', 'radiant')})"
    reason = "if(list_position = 2 AND team_id = radiant_team_id, 'team_on_both_sides', NULL)"
    return with_team_metrics(
        matches.selectExpr(
            "match_id", "fetch_id", "radiant_team_id", f"inline({sides})"
        )
        .filter("team_id > 0")
        .withColumn("reason", F.expr(reason))
        .drop("radiant_team_id")
    )


def with_player_metrics(player_facts: DataFrame) -> DataFrame:
    """Add the derived columns to the player facts."""
    return player_facts.withColumns(
        {
            "kda": player_kda(),
            "objectives": objective_kills(),
            "hero_kills": F.col("kills"),
        }
    )


def explode_identified_players(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-anonymous player entry, with ``list_position`` and ``extra_cols``."""
    return (
        matches.selectExpr(*extra_cols, "posexplode(players) AS (offset, entry)")
        .selectExpr(*extra_cols, "entry.*", "offset + 1 AS list_position")
        .filter(is_identified())
    )


def player_fact_candidates(matches: DataFrame, heroes: DataFrame) -> DataFrame:
    """Build one row per identified player entry.

    An account's entries after its first in a match are rejected, as are entries with a non-null
    hero id that is not in ``heroes``. An entry without a slot counts as dire.
    """
    side_results = [f"struct({_side_result(side)}) AS {side}" for side in SIDES]
    enriched = matches.selectExpr("*", *side_results, "players.account_id AS roster")
    entries = explode_identified_players(
        enriched, "match_id", "fetch_id", "start_time", *SIDES, "roster"
    )
    reason = """CASE
        WHEN array_position(roster, account_id) < list_position THEN 'repeated_account'
        WHEN hero_id IS NOT NULL AND NOT hero_is_known THEN 'unknown_hero'
    END"""
    return with_player_metrics(
        with_exists_flag(entries, heroes, "hero_id", "hero_is_known")
        .selectExpr("*", f"if({is_on_side('radiant')}, radiant, dire) AS side")
        .selectExpr(
            "*",
            "side.*",
            "actions_per_min AS actions_per_minute",
            f"{reason} AS reason",
        )
        .selectExpr(
            *STORED_SCHEMAS["player_match_history"],
            "fetch_id",
            "list_position",
            "reason",
        )
        .fillna(0, ZERO_FILL_COLUMNS)
    )


def sparse_match_totals(matches: DataFrame, player_facts: DataFrame) -> DataFrame:
    """Build fallback team rows for matches with at most ``SIDE_SIZE`` identified players.

    Both sides get the same sums over all of the match's player rows. Gold spent and Roshan kills
    are set to 0 rather than estimated.
    """
    totals = (
        player_facts.groupBy("match_id")
        .agg(
            F.sum("kills").alias("total_kills"),
            F.sum("deaths").alias("total_deaths"),
            *[F.sum(metric).alias(total) for total, metric in SIDE_TOTALS.items()],
            F.sum("tower_kills").alias("tower_kills"),
            F.count("*").alias("player_rows"),
        )
        .filter(F.col("player_rows") <= SIDE_SIZE)
    )
    zero = F.lit(0).cast("bigint")
    return explode_sides(matches.join(totals, "match_id")).select(
        "match_id",
        "side",
        "team_id",
        "total_kills",
        "total_deaths",
        "total_assists",
        "gold_earned",
        zero.alias("gold_spent"),
        "xp_earned",
        "tower_kills",
        zero.alias("roshan_kills"),
        "win_flag",
    )
