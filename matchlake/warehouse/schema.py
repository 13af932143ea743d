"""Schemas for the warehouse's staging, star, quarantine and auxiliary tables."""

from matchlake.operators.dimensions import TEAM_TOTALS
from matchlake.schemas import STORED_SCHEMAS, TEAM_STATISTICS_SCHEMA, columns
from matchlake.sources.layouts import MATCH, PLAYER, TEAM

TEAM_FACTS = "fact_team_match_stats"
PLAYER_FACTS = "fact_player_match_stats"
FACT_TABLES = ["fact_matches", TEAM_FACTS, PLAYER_FACTS]

ARRIVAL_SCHEMA = columns("batch_id bigint, landed_as string, fetch_id bigint")

# Staging stores typed columns alongside the raw JSON, so that each document is parsed only
# once. ``staged_in`` is the warehouse version that added the row.
_STAGING_COMMON_SCHEMA = ARRIVAL_SCHEMA | columns("raw_json string, staged_in bigint")

STAGING_SCHEMAS = {
    "stg_matches": MATCH.columns
    | columns("has_personaname array<boolean>, has_name array<boolean>")
    | _STAGING_COMMON_SCHEMA,
    # Stub profiles have only the names from a match entry, and record that match's id and start time.
    "stg_players": PLAYER.columns
    | columns("match_id bigint, start_time bigint")
    | _STAGING_COMMON_SCHEMA,
    "stg_teams": TEAM.columns | _STAGING_COMMON_SCHEMA,
    "stg_heroes": ARRIVAL_SCHEMA | columns("list_position int, raw_json string"),
}

# Maps each document key column to its staging table.
STAGING_TABLES = {
    "match_id": "stg_matches",
    "team_id": "stg_teams",
    "account_id": "stg_players",
}

STAR_SCHEMAS = {
    "dim_players": STORED_SCHEMAS["known_players"],
    "dim_heroes": STORED_SCHEMAS["known_heroes"],
    "dim_teams": STORED_SCHEMAS["known_teams"] | TEAM_STATISTICS_SCHEMA,
    "fact_matches": STORED_SCHEMAS["match_history"],
    "fact_team_match_stats": STORED_SCHEMAS["team_match_history"]
    | columns(
        "total_assists bigint, gold_earned bigint, xp_earned bigint, gold_spent bigint"
    ),
    "fact_player_match_stats": STORED_SCHEMAS["player_match_history"]
    | columns("kda double, objectives bigint, hero_kills int"),
}

QUARANTINE_SCHEMAS = {
    "rejected_payloads": columns(
        """source string, fetch_id bigint, batch_id bigint, team_id bigint, reason string,
        raw_json string"""
    ),
    "rejected_rows": columns(
        "table_name string, fetch_id bigint, list_position int, reason string, row_json string"
    ),
}

# Documents for heroes released after the staged hero list, and running totals for team statistics.
AUXILIARY_SCHEMAS = {
    "added_heroes": STAGING_SCHEMAS["stg_heroes"],
    "team_totals": dict.fromkeys(["team_id", *TEAM_TOTALS], "bigint"),
}

# Maps each star table to the stored table that holds its historical data.
STORED_TABLE_NAMES = {
    "dim_players": "known_players",
    "dim_heroes": "known_heroes",
    "dim_teams": "known_teams",
    "fact_matches": "match_history",
    "fact_team_match_stats": "team_match_history",
    "fact_player_match_stats": "player_match_history",
}
