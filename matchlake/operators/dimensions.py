"""Build the hero, player and team dimensions, and discover new players and teams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.metrics import is_identified
from matchlake.functions.rounding import round_scaled_ratio
from matchlake.functions.times import epoch_to_timestamp
from matchlake.operators.facts import explode_identified_players, get_team_appearances
from matchlake.operators.keys import first_per_key, anti_join
from matchlake.schemas import TEAM_STATISTICS_SCHEMA
from matchlake.sources.documents import ARRIVAL_ORDER
from matchlake.sources.hero_lists import parse_hero_fields
from matchlake.sources.layouts import BIGINT

# Defaults for a name key missing from a match entry, a null player name, an unnamed team
# (the prefix is followed by its id), and the region, which the source doesn't provide.
MISSING_NAME = "Unknown"
UNNAMED_PLAYER = "Unknown Player"
TEAM_NAME_PREFIX = "Team "
UNKNOWN_REGION = "unknown"

# The team fact column for each average, and the additive aggregates used for incremental updates.
_AVERAGED_COLUMNS = {
    "gold": "gold_earned",
    "xp": "xp_earned",
    "kills": "total_kills",
    "deaths": "total_deaths",
    "assists": "total_assists",
}
TEAM_TOTALS = {
    "total_matches": "count(*)",
    "win_count": "count_if(win_flag)",
    "loss_count": "count_if(NOT win_flag)",
    **{
        f"{metric}_sum": f"sum({column})"
        for metric, column in _AVERAGED_COLUMNS.items()
    },
    **{
        f"{metric}_count": f"count({column})"
        for metric, column in _AVERAGED_COLUMNS.items()
    },
}


def build_hero_candidates(documents: DataFrame) -> DataFrame:
    """Build a dimension row per document of a single hero list.

    Rows with a missing, invalid or duplicate id get a rejection ``reason``.
    """
    return (
        parse_hero_fields(documents)
        .withColumn("hero_id", F.expr(BIGINT.convert("id_text")))
        .selectExpr(
            "hero_id",
            "localized_name AS hero_name",
            "primary_attr AS hero_main_role",
            "fetch_id",
            "list_position",
            """CASE
                WHEN id_text IS NULL THEN 'no_key'
                WHEN hero_id IS NULL THEN 'bad_value'
                WHEN list_position > min(list_position) OVER (PARTITION BY hero_id)
                    THEN 'repeated_hero'
            END AS reason""",
            "raw_json",
        )
    )


def filter_identified_profiles(profiles: DataFrame) -> DataFrame:
    """Return the player documents of non-anonymous accounts."""
    return profiles.filter(is_identified())


def player_rows(profiles: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a dimension row per identified player document, passing ``extra_cols`` through."""
    return filter_identified_profiles(profiles).select(
        "account_id",
        F.coalesce("personaname", F.lit(UNNAMED_PLAYER)).alias("player_name"),
        "is_pro",
        F.col("loccountrycode").alias("country_code"),
        "profileurl",
        *[
            epoch_to_timestamp(F.col(time_col)).alias(time_col)
            for time_col in ("last_login", "full_history_time", "last_match_time")
        ],
        *extra_cols,
    )


def with_name_key_flags(matches: DataFrame) -> DataFrame:
    """Add boolean arrays that flag which player entries contain each name key.

    Typed fields can't distinguish a missing key from a JSON null, so names are parsed as variants.
    """
    schema = "players array<struct<personaname: variant, name: variant>>"
    flag_exprs = [
        f"transform(names.{key}, value -> value IS NOT NULL) AS has_{key}"
        for key in ("personaname", "name")
    ]
    parsed = matches.selectExpr(
        "*", f"from_json(raw_json, '{schema}').players AS names"
    )
    return parsed.selectExpr("*", *flag_exprs).drop("names")


def get_first_seen_names(matches: DataFrame, oldest_first: bool = False) -> DataFrame:
    """Return each account's names from its first entry in load order.

    Requires the columns added by ``with_name_key_flags``. A batch is loaded newest match first
    unless ``oldest_first`` is set. A missing ``personaname`` key defaults to ``MISSING_NAME`` and a
    missing ``name`` to the persona name; explicit nulls are preserved.
    """
    entries = explode_identified_players(
        matches, "match_id", "start_time", *ARRIVAL_ORDER, "has_personaname", "has_name"
    )
    personaname = (
        f"if(element_at(has_personaname, list_position), personaname, '{MISSING_NAME}')"
    )
    name = f"if(element_at(has_name, list_position), name, {personaname})"
    named = entries.withColumns(
        {"personaname": F.expr(personaname), "name": F.expr(name)}
    )
    by_time = (
        F.asc_nulls_last("start_time")
        if oldest_first
        else F.desc_nulls_last("start_time")
    )
    first_seen = first_per_key(
        named, ["account_id"], ["batch_id", by_time, "match_id", "list_position"]
    )
    return first_seen.select(
        "account_id", "match_id", "start_time", "personaname", "name", *ARRIVAL_ORDER
    )


def stub_profile_json() -> Column:
    """Build a minimal player document for an account known only from a match entry."""
    profile = F.struct("account_id", "personaname", "name").alias("profile")
    return F.to_json(F.struct(profile), {"ignoreNullFields": "false"})


def get_distinct_team_ids(matches: DataFrame) -> DataFrame:
    """Return the distinct non-null team ids on either side of the matches, including 0."""
    return get_team_appearances(matches).select("team_id").distinct()


def find_missing_teams(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Find non-zero team ids missing from ``teams``, with their match count and first batch."""
    referenced_teams = (
        get_team_appearances(matches)
        .filter(F.col("team_id") != 0)
        .groupBy("team_id")
        .agg(F.count("*").alias("matches"), F.min("batch_id").alias("first_batch_id"))
    )
    return anti_join(referenced_teams, teams, "team_id")


def build_team_rows(
    team_ids: DataFrame, documents: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Build a dimension row per team id.

    The name comes from the team's document, falling back to ``stored`` and then to a placeholder.
    """
    fallback = F.concat(F.lit(TEAM_NAME_PREFIX), F.col("team_id").cast("string"))
    named = team_ids.join(documents.select("team_id", "name"), "team_id", "left")
    if stored is not None:
        named = named.join(stored.select("team_id", "team_name"), "team_id", "left")
        fallback = F.coalesce("team_name", fallback)
    region = F.lit(UNKNOWN_REGION).alias("region")
    return named.select(
        "team_id", F.coalesce("name", fallback).alias("team_name"), region
    )


def team_totals(team_facts: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Aggregate facts into per-team sums and counts, adding the ``earlier`` totals if given."""
    totals = team_facts.groupBy("team_id").agg(
        *[F.expr(sql).alias(name) for name, sql in TEAM_TOTALS.items()]
    )
    if earlier is None:
        return totals
    combined = earlier.unionByName(totals)
    return combined.groupBy("team_id").agg(
        *[F.sum(name).alias(name) for name in TEAM_TOTALS]
    )


def compute_team_statistics(totals: DataFrame) -> DataFrame:
    """Compute each team's match counts and averages from the output of ``team_totals``.

    Averages are rounded to two decimal places and then again to integers. KDA is a ratio of the
    two-decimal averages, or just the average kills when the average deaths is zero.
    """
    hundredths = totals.withColumns(
        {
            metric: round_scaled_ratio(f"{metric}_sum", f"{metric}_count", 100)
            for metric in _AVERAGED_COLUMNS
        }
    )
    kda = F.expr("if(deaths = 0, kills / 100, (kills + assists) / deaths)")
    rounded_avgs = {
        f"avg_match_{metric}": round_scaled_ratio(metric, "100")
        for metric in _AVERAGED_COLUMNS
    }
    averaged = hundredths.withColumns(rounded_avgs | {"avg_match_kda": kda})
    return averaged.selectExpr("team_id", *TEAM_STATISTICS_SCHEMA)


def with_team_statistics(teams: DataFrame, team_facts: DataFrame) -> DataFrame:
    """Recompute the teams' statistics from ``team_facts``; teams without facts get nulls."""
    return with_statistics_from_totals(teams, team_totals(team_facts))


def with_statistics_from_totals(teams: DataFrame, totals: DataFrame) -> DataFrame:
    """Recompute the teams' statistics from ``totals``; teams without totals get nulls."""
    return teams.drop(*TEAM_STATISTICS_SCHEMA).join(
        compute_team_statistics(totals), "team_id", "left"
    )
