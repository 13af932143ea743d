"""Data quality checks on raw payloads before they are loaded into the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.metrics import is_identified, is_on_side
from matchlake.functions.strict_json import parse_object_array, parse_json_strict
from matchlake.operators.dimensions import filter_identified_profiles
from matchlake.operators.facts import SIDE_SIZE
from matchlake.operators.integrity import find_primary_key_violations
from matchlake.operators.keys import anti_join
from matchlake.operators.lookups import join_lookups
from matchlake.operators.merge import union_all, update_matched
from matchlake.operators.reuse import broadcast_if_small, materialize
from matchlake.operators.sequences import preceding_frame
from matchlake.sources.documents import (
    ARRIVAL_ORDER,
    parse_and_validate,
    deduplicate_documents,
    parse_unique_documents,
    parse_documents,
)
from matchlake.sources.layouts import MATCH, PLAYER, TEAM, DocumentKind

# Match fields that should never change between fetches.
IMMUTABLE_FIELDS = [
    "start_time",
    "duration",
    "radiant_team_id",
    "dire_team_id",
    "radiant_win",
]


def find_invalid_values(payloads: DataFrame, kind: DocumentKind) -> DataFrame:
    """Count the values that don't match their declared type, per fetch and field."""
    return (
        parse_and_validate(payloads, kind)
        .filter(F.size("bad_fields") > 0)
        .select("fetch_id", "bad_fields")
        .distinct()
        .select("fetch_id", F.explode("bad_fields").alias("field"))
        .groupBy(F.lit(kind.name).alias("source"), "fetch_id", "field")
        .agg(F.count("*").alias("occurrences"))
    )


def _find_key_violations(
    kind: str, df: DataFrame, key: str, second_key: str | None = None
) -> DataFrame:
    second_id = F.col(second_key) if second_key else F.lit(None).cast("bigint")
    return find_primary_key_violations(
        df, [key, second_key] if second_key else [key]
    ).select(
        F.lit(kind).alias("kind"),
        F.col(key).alias("key_id"),
        second_id.alias("second_id"),
        "copies",
    )


def find_duplicate_keys(
    match_payloads: DataFrame, team_payloads: DataFrame, player_payloads: DataFrame
) -> DataFrame:
    """Find keys fetched more than once, and teams or accounts duplicated within a match."""
    matches = materialize(
        parse_documents(match_payloads, MATCH).select(
            "match_id",
            *ARRIVAL_ORDER,
            F.array("radiant_team_id", "dire_team_id").alias("teams"),
            F.col("players.account_id").alias("accounts"),
        )
    )
    sources = [
        (MATCH, matches),
        (TEAM, parse_documents(team_payloads, TEAM)),
        (PLAYER, filter_identified_profiles(parse_documents(player_payloads, PLAYER))),
    ]
    fetch_duplicates = [
        _find_key_violations(
            kind.name, documents.select(kind.key, "fetch_id").distinct(), kind.key
        )
        for kind, documents in sources
    ]
    participant_ids = {
        "match_team": F.expr("filter(teams, id -> id > 0)"),
        "match_player": F.expr(f"filter(accounts, id -> {is_identified('id')})"),
    }
    deduplicated = deduplicate_documents(matches, MATCH)
    participant_duplicates = [
        _find_key_violations(
            kind,
            deduplicated.select("match_id", F.explode(ids).alias("id")),
            "match_id",
            "id",
        )
        for kind, ids in participant_ids.items()
    ]
    return union_all(fetch_duplicates + participant_duplicates)


def find_invalid_rosters(match_payloads: DataFrame) -> DataFrame:
    """Find matches that aren't 5v5 with ten distinct heroes and no duplicate accounts."""
    slots = "players.player_slot"
    accounts = f"filter(players.account_id, id -> {is_identified('id')})"
    arrays = {
        "entries": slots,
        "radiant_entries": f"filter({slots}, slot -> {is_on_side('radiant', 'slot')})",
        "dire_entries": f"filter({slots}, slot -> {is_on_side('dire', 'slot')})",
        "heroes": "array_distinct(array_compact(players.hero_id))",
        "anonymous_entries": f"filter(players.account_id, id -> {is_identified('id')} IS NOT TRUE)",
        "accounts": f"array_distinct({accounts})",
    }
    counts = [
        f"ifnull(array_size({values}), 0) AS {name}" for name, values in arrays.items()
    ]
    rosters = parse_documents(match_payloads, MATCH).selectExpr(
        "match_id", *ARRIVAL_ORDER, *counts
    )
    is_valid = f"""
        radiant_entries = {SIDE_SIZE} AND dire_entries = {SIDE_SIZE} AND entries = {2 * SIDE_SIZE}
        AND heroes = entries AND accounts + anonymous_entries = entries"""
    return (
        deduplicate_documents(rosters, MATCH)
        .filter(f"NOT ({is_valid})")
        .drop(*ARRIVAL_ORDER)
    )


def find_resend_conflicts(match_payloads: DataFrame, matches: DataFrame) -> DataFrame:
    """Find the immutable fields in which a fetch differs from the stored match.

    A match that isn't stored yet is compared with its first fetched copy.
    """
    documents = parse_documents(match_payloads, MATCH)
    incoming = materialize(
        documents.select("match_id", *ARRIVAL_ORDER, *IMMUTABLE_FIELDS).distinct()
    )
    stored = matches.select("match_id", *IMMUTABLE_FIELDS)
    baseline = update_matched(
        deduplicate_documents(incoming, MATCH), stored, ["match_id"]
    )
    lookup = materialize(
        baseline.select("match_id", F.struct(*IMMUTABLE_FIELDS).alias("kept"))
    )
    comparisons = [
        F.struct(
            F.lit(field).alias("field"),
            "match_id",
            F.col(f"kept.{field}").cast("string").alias("kept_value"),
            F.col(field).cast("string").alias("sent_value"),
        )
        for field in IMMUTABLE_FIELDS
    ]
    return (
        join_lookups(incoming, ["fetch_id"], {"match_id": lookup})
        .select("fetch_id", F.inline(F.array(*comparisons)))
        .filter(~F.equal_null("kept_value", "sent_value"))
    )


def _key_lists(level: str, fields: str) -> str:
    """Return SQL for a struct of a JSON object's level, its keys and its null-valued keys."""
    return f"""struct(
        '{level}' AS level,
        array_distinct(map_keys({fields})) AS keys,
        map_keys(map_filter({fields}, (key, value) -> value IS NULL)) AS null_keys
    )"""


def _extract_json_keys(match_payloads: DataFrame) -> DataFrame:
    """Extract the JSON keys of the match object and player objects in each distinct fetch."""
    map_type = "map<string, string>"
    # The first parse fails if any element isn't an object; fall back to parsing each element.
    players = f"""coalesce(
        {parse_json_strict("raw_json", f"struct<players: array<{map_type}>>")}.players,
        CASE WHEN {parse_json_strict("raw_json", "struct<players: array<string>>")} IS NOT NULL
            THEN {parse_object_array("fields.players", map_type)}
        END,
        array()
    )"""
    objects = f"""array_prepend(
        transform(array_compact({players}), entry -> {_key_lists("player", "entry")}),
        {_key_lists("match", "fields")}
    )"""
    fields = f"explode(array({parse_json_strict('raw_json', map_type)})) AS fields"
    return (
        match_payloads.selectExpr("*", fields)
        .filter("fields IS NOT NULL")
        .selectExpr("batch_id", "fetch_id", f"{objects} AS objects")
        .distinct()
        .selectExpr("batch_id", "inline(objects)")
    )


def profile_json_keys(match_payloads: DataFrame) -> DataFrame:
    """Count, per batch, the match and player objects where each key is present, null or missing."""
    # Append a null sentinel key to every object, so its count is the total number of objects.
    counts = materialize(
        _extract_json_keys(match_payloads)
        .withColumn(
            "key_name", F.explode(F.array_append("keys", F.lit(None).cast("string")))
        )
        .groupBy("batch_id", "level", "key_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.array_contains("null_keys", F.col("key_name"))).alias(
                "null_values"
            ),
        )
    )
    totals = counts.filter(F.isnull("key_name")).select(
        "batch_id", "level", F.col("present").alias("objects")
    )
    return (
        counts.dropna(subset="key_name")
        .join(totals, ["batch_id", "level"])
        .withColumn("missing", F.col("objects") - F.col("present"))
        .drop("objects")
    )


def find_late_arrivals(match_payloads: DataFrame, matches: DataFrame) -> DataFrame:
    """Count, per batch, the new matches that a strict watermark across all teams would drop."""
    incoming = parse_unique_documents(match_payloads, MATCH)
    new_matches = materialize(
        anti_join(incoming, matches, "match_id").select("batch_id", "start_time")
    )
    # One row per batch. The stored matches form a batch with a null id, which sorts first.
    latest = (
        union_all([new_matches, matches.select("start_time")])
        .groupBy("batch_id")
        .agg(F.max("start_time").alias("latest"))
    )
    watermark = F.coalesce(
        F.max("latest").over(preceding_frame(Window.orderBy("batch_id"))), F.lit(0)
    )
    watermarks = broadcast_if_small(latest.select("batch_id", watermark.alias("mark")))
    lateness = F.when(
        F.col("start_time") <= F.col("mark"), F.col("mark") - F.col("start_time")
    )
    return (
        new_matches.join(watermarks, "batch_id")
        .groupBy("batch_id", "mark")
        .agg(
            F.count("*").alias("new_matches"),
            F.count_if(F.isnull("start_time")).alias("untimed"),
            F.count(lateness).alias("late"),
            F.max(lateness).alias("max_seconds_behind"),
        )
    )
