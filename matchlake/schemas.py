"""Explicit schemas for the input tables. Schema inference is never used."""

ColumnTypes = dict[str, str]


def columns(ddl: str) -> ColumnTypes:
    """Parse ``"name type, name type"`` into an ordered mapping from column name to Spark type."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(schema: ColumnTypes) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


ITEM_SLOTS = [f"item_{slot}" for slot in range(6)]

# ``landed_as`` is a sort key for text file records, which have no request number. It orders them by
# file timestamp and path. The column is optional in Parquet files.
_FETCH_METADATA_DDL = (
    "fetch_id bigint, batch_id bigint, fetched_at timestamp_ntz, landed_as string"
)

# Raw API responses. ``team_id`` is the team that the request was made for.
LANDING_SCHEMAS = {
    "match_payloads": columns(
        f"{_FETCH_METADATA_DDL}, team_id bigint, raw_json string"
    ),
    "listing_payloads": columns(
        f"{_FETCH_METADATA_DDL}, team_id bigint, raw_json string"
    ),
    "team_payloads": columns(f"{_FETCH_METADATA_DDL}, raw_json string"),
    "player_payloads": columns(f"{_FETCH_METADATA_DDL}, raw_json string"),
    "hero_payloads": columns(f"{_FETCH_METADATA_DDL}, raw_json string"),
}

# Historical star schema tables written by earlier loads, without derived columns.
STORED_SCHEMAS = {
    "match_history": columns(
        """match_id bigint, start_time bigint, duration int, game_mode int,
        radiant_team_id bigint, dire_team_id bigint, first_blood_time int, team_fights int,
        radiant_win boolean, version int, patch int"""
    ),
    "team_match_history": columns(
        """match_id bigint, team_id bigint, total_kills int, total_deaths int, total_assists int,
        gold_earned int, xp_earned int, tower_kills int, roshan_kills int, win_flag boolean"""
    ),
    "player_match_history": columns(
        """match_id bigint, account_id bigint, hero_id bigint, start_time bigint, team_id bigint,
        win_flag boolean, kills int, deaths int, assists int, total_gold int, total_xp int,
        tower_kills int, ancient_kills int, roshan_kills int, hero_damage int,
        actions_per_minute int"""
    )
    | dict.fromkeys(ITEM_SLOTS, "int"),
    "known_players": columns(
        """account_id bigint, player_name string, is_pro boolean, last_login timestamp_ntz,
        full_history_time timestamp_ntz, country_code string, last_match_time timestamp_ntz,
        profileurl string"""
    ),
    "known_teams": columns("team_id bigint, team_name string, region string"),
    "known_heroes": columns("hero_id bigint, hero_name string, hero_main_role string"),
}

DELETE_REQUESTS_SCHEMA = columns(
    """request_id bigint, requested_at timestamp_ntz, match_id bigint, account_id bigint,
    team_id bigint, hero_id bigint"""
)

INPUT_SCHEMAS = {
    **LANDING_SCHEMAS,
    **STORED_SCHEMAS,
    "delete_requests": DELETE_REQUESTS_SCHEMA,
}

TEAM_STATISTICS_SCHEMA = columns(
    """total_matches bigint, win_count bigint, loss_count bigint, avg_match_gold bigint,
    avg_match_xp bigint, avg_match_kills bigint, avg_match_deaths bigint, avg_match_kda double"""
)
