"""Teammate graph analysis. An edge connects two accounts that played a match on the same team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.questions import filter_by_team
from matchlake.operators.graphs import connected_components, group_distances
from matchlake.operators.lookups import join_lookups
from matchlake.operators.reuse import materialize

# This key order co-locates a team's consecutive lineups, which tend to share players.
_SIDE_KEYS = ["team_id", "match_id"]


def _select_side_members(player_facts: DataFrame) -> DataFrame:
    return player_facts.filter(F.col("team_id") > 0).select(*_SIDE_KEYS, "account_id")


def _deduplicate_sides(members: DataFrame) -> DataFrame:
    """Keep one side per team and distinct lineup, with the minimum account id as its ``anchor``.

    Most lineups repeat, and repeats add no new edges. Lineups are compared by a 128-bit hash.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "account_id")).alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    return (
        members.groupBy(*_SIDE_KEYS)
        .agg(F.min("account_id").alias("anchor"), *hashes)
        .groupBy("team_id", "anchor", "hash_1", "hash_2")
        .agg(F.min("match_id").alias("match_id"))
        .select(*_SIDE_KEYS, "anchor")
    )


def _get_lineup_members(player_facts: DataFrame) -> DataFrame:
    members = _select_side_members(player_facts)
    return members.join(_deduplicate_sides(members), _SIDE_KEYS)


def _get_account_nodes(player_facts: DataFrame) -> DataFrame:
    return player_facts.select(F.col("account_id").alias("node")).distinct()


def find_teammate_components(player_facts: DataFrame) -> DataFrame:
    """Return each account's connected component, with its minimum account id as ``scene_id``."""
    # Linking each member to one anchor gives the same connectivity as linking every pair.
    edges = (
        _get_lineup_members(player_facts).select("account_id", "anchor").toDF("a", "b")
    )
    labelled = materialize(
        _get_account_nodes(player_facts)
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("account_id"),
            F.coalesce("label", "node").alias("label"),
        )
    )
    components = labelled.groupBy("label").agg(
        F.min("account_id").alias("scene_id"), F.count("*").alias("scene_size")
    )
    return join_lookups(
        labelled, ["account_id"], {"label": materialize(components)}
    ).drop("label")


def compute_distances_from_team(player_facts: DataFrame, team_id: int) -> DataFrame:
    """Return each account's hop count to the team's nearest player, or null if unreachable."""
    members = _get_lineup_members(player_facts).select(
        *_SIDE_KEYS, F.col("account_id").alias("node")
    )
    source_nodes = _get_account_nodes(filter_by_team(player_facts, team_id))
    distances = group_distances(materialize(members), _SIDE_KEYS, source_nodes)
    return (
        _get_account_nodes(player_facts)
        .join(distances, "node", "left")
        .select("node", "distance", "origin")
        .toDF("account_id", "distance", "nearest_origin")
    )
