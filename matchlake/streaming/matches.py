"""Streaming jobs that load match documents into the fact tables and team standings.

Matches are deduplicated by keeping the first valid payload. Deduplication uses a persisted table
of keys rather than streaming state, because a watermark would drop matches that arrive years late.
An earlier payload that arrives out of order supersedes the later one, so the result does not
depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.rounding import percentage
from matchlake.operators.facts import get_team_appearances
from matchlake.operators.integrity import find_pending_matches
from matchlake.operators.keys import prefilter_history, semi_join
from matchlake.operators.merge import union_all
from matchlake.operators.reuse import materialize
from matchlake.schemas import columns
from matchlake.sources.documents import (
    ARRIVAL_ORDER,
    DEDUP_KEY,
    extract_raw_keys,
    parse_unique_documents,
    deduplicate_classified,
    classify_payloads,
)
from matchlake.sources.layouts import MATCH
from matchlake.streaming.increments import run_available_increments
from matchlake.warehouse import corrections
from matchlake.warehouse.loads import (
    DIMENSIONS_LOADED_MARKER,
    FACTS_LOADED_MARKER,
    read_pending_rows,
    load_facts,
    load_star,
)
from matchlake.warehouse.quarantine import route_payloads
from matchlake.warehouse.staging import with_staging_columns, read_staged_since
from matchlake.warehouse.store import Warehouse

STANDINGS_SCHEMA = columns(
    """team_id bigint, matches bigint, new_matches bigint, wins bigint, losses bigint,
    win_rate double"""
)
COUNTED_MATCHES_SCHEMA = columns(
    """match_id bigint, batch_id bigint, landed_as string, fetch_id bigint, radiant_team_id bigint,
    dire_team_id bigint, radiant_win boolean"""
)


def _find_new_or_earlier_rows(
    existing_df: DataFrame, incoming_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return incoming rows that are new or precede the existing row for their key.

    The ``displaced`` column holds the fetch id of the superseded row, if any.
    """
    arrival_expr = f"struct({', '.join(ARRIVAL_ORDER)})"
    return (
        incoming_df.join(
            existing_df.selectExpr(*keys, f"{arrival_expr} AS kept"), keys, "left"
        )
        .filter(f"kept IS NULL OR {arrival_expr} < kept")
        .selectExpr("* EXCEPT (kept)", "kept.fetch_id AS displaced")
    )


def stream_facts(
    payloads: DataFrame,
    warehouse: Warehouse,
    stored_matches: DataFrame,
    dimensions: bool = False,
) -> None:
    """Stage streamed match payloads and load the three fact tables, skipping ``stored_matches``.

    With ``dimensions``, each micro-batch also adds its players and teams and updates statistics.
    """

    def load_facts_and_dimensions() -> None:
        with warehouse.transaction():
            pending_matches = read_pending_rows(
                warehouse, "stg_matches", DIMENSIONS_LOADED_MARKER
            )
            corrections.retract_superseded_discoveries(warehouse, pending_matches)
            load_star(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_keys = extract_raw_keys(batch_df, MATCH)
        stored_keys = prefilter_history(
            stored_matches.select("match_id"), batch_keys, "match_id"
        )
        staged_df = prefilter_history(
            warehouse.read("stg_matches"), batch_keys, "match_id"
        )
        existing_df = staged_df.withColumns(
            {"is_valid": F.lit(True), "slot": F.col("match_id")}
        )
        upserts = _find_new_or_earlier_rows(
            existing_df,
            deduplicate_classified(classify_payloads(batch_df, MATCH)),
            DEDUP_KEY,
        )
        route_payloads(
            warehouse,
            with_staging_columns(warehouse, upserts, MATCH),
            MATCH,
            "stg_matches",
            stored_keys,
        )
        newly_staged_df = read_staged_since(
            warehouse, "stg_matches", warehouse.next_version
        )
        superseded_df = semi_join(staged_df, newly_staged_df, "match_id").select(
            *COUNTED_MATCHES_SCHEMA
        )
        if not superseded_df.isEmpty():
            superseded_df = materialize(superseded_df)
            corrections.retract_matches(warehouse, superseded_df, superseded_df)
            corrections.retract_discoveries(warehouse, superseded_df)
        if dimensions:
            load_facts_and_dimensions()
        else:
            load_facts(warehouse)

    run_available_increments(payloads, warehouse, "facts", process_batch)
    if dimensions and warehouse.progress(
        DIMENSIONS_LOADED_MARKER
    ) != warehouse.progress(FACTS_LOADED_MARKER):
        load_facts_and_dimensions()


def _compute_team_deltas(team_rows: DataFrame, weight: int, is_new: bool) -> DataFrame:
    """Convert each team row to a standings delta. A ``weight`` of -1 retracts the row."""
    return team_rows.selectExpr(
        "team_id",
        f"{weight} AS matches",
        f"{weight if is_new else 0} AS new_matches",
        f"if(win_flag, {weight}, 0) AS wins",
        f"if(NOT win_flag, {weight}, 0) AS losses",
    )


def _compute_match_deltas(matches: DataFrame, weight: int) -> DataFrame:
    return _compute_team_deltas(
        get_team_appearances(matches).filter(F.col("team_id") > 0), weight, is_new=True
    )


def _aggregate_standings(*partial_counts: DataFrame) -> DataFrame:
    count_cols = ["matches", "new_matches", "wins", "losses"]
    return (
        union_all(partial_counts)
        .groupBy("team_id")
        .agg(*[F.sum(column).alias(column) for column in count_cols])
        .filter(F.col("matches") > 0)
        .withColumn("win_rate", percentage("wins", "matches"))
    )


def stream_standings(
    payloads: DataFrame, warehouse: Warehouse, team_facts: DataFrame
) -> DataFrame:
    """Incrementally update ``team_standings``, initializing it from the stored ``team_facts``."""
    warehouse.declare(
        {"team_standings": STANDINGS_SCHEMA, "counted_matches": COUNTED_MATCHES_SCHEMA}
    )
    if warehouse.is_blank("team_standings"):
        warehouse.replace(
            "team_standings",
            _aggregate_standings(_compute_team_deltas(team_facts, 1, is_new=False)),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        counted_matches = warehouse.read("counted_matches")
        standings = warehouse.read("team_standings")
        batch_keys = extract_raw_keys(batch_df, MATCH)
        unique_matches = parse_unique_documents(batch_df, MATCH).select(
            *COUNTED_MATCHES_SCHEMA
        )
        pending_matches = find_pending_matches(
            unique_matches, prefilter_history(team_facts, batch_keys, "match_id")
        )
        upserts = _find_new_or_earlier_rows(
            prefilter_history(counted_matches, batch_keys, "match_id"),
            pending_matches,
            ["match_id"],
        )
        upserts = warehouse.append("counted_matches", upserts)
        deltas = [_compute_match_deltas(upserts, 1)]
        superseded_fetch_ids = upserts.select(
            F.col("displaced").alias("fetch_id")
        ).dropna()
        if not superseded_fetch_ids.isEmpty():
            deltas.append(
                _compute_match_deltas(
                    semi_join(counted_matches, superseded_fetch_ids, "fetch_id"), -1
                )
            )
            warehouse.remove("counted_matches", superseded_fetch_ids)
        warehouse.replace("team_standings", _aggregate_standings(standings, *deltas))

    run_available_increments(payloads, warehouse, "team_standings", process_batch)
    return warehouse.read("team_standings")
