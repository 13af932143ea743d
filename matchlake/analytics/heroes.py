"""Reports on heroes, hero pairs and items.

Pairs are generated in tiles, so even a skewed match with thousands of heroes is distributed across
tasks. Builds are enumerated from each player's six item slots. Counts are aggregated map-side, so
each task shuffles only one row per distinct pair or build.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.analytics.questions import MIN_GAMES
from matchlake.functions.metrics import count_wins, held_items, win_percentage
from matchlake.functions.rounding import percentage
from matchlake.operators.keys import semi_join, top_n_per_key
from matchlake.operators.pairs import explode_pairs
from matchlake.operators.reuse import (
    broadcast_if_small,
    materialize,
    release_materialized,
)
from matchlake.schemas import ITEM_SLOTS


def compute_patch_trends(
    player_facts: DataFrame, matches: DataFrame, heroes: DataFrame
) -> DataFrame:
    """Return each hero's pick rate, win rate, previous win rate and in-role pick rank per patch."""
    match_patches = matches.select("match_id", "patch").dropna()
    hero_stats = (
        player_facts.groupBy("match_id", "hero_id")
        .agg(F.count("*").alias("picks"), count_wins().alias("wins"))
        .join(match_patches, "match_id")
        .groupBy("patch", "hero_id")
        .agg(
            F.sum("picks").alias("picks"),
            F.count("*").alias("matches"),
            percentage("sum(wins)", "sum(picks)").alias("win_rate"),
        )
    )
    hero_window = Window.partitionBy("hero_id").orderBy("patch")
    role_window = Window.partitionBy("patch", "hero_main_role").orderBy(F.desc("picks"))
    return (
        hero_stats.join(heroes, "hero_id")
        .join(match_patches.groupBy("patch").count(), "patch")
        .select(
            "patch",
            "hero_id",
            "hero_main_role",
            "picks",
            percentage("matches", "count").alias("pick_rate"),
            "win_rate",
            F.lag("win_rate").over(hero_window).alias("previous_win_rate"),
            F.rank().over(role_window).alias("role_rank"),
        )
    )


def _build_draft_sides(player_facts: DataFrame, min_games: int) -> DataFrame:
    """Return ``win_flag`` and distinct ``allies`` and ``opponents`` per side of a decided match.

    A hero id that appears on fewer than ``min_games`` sides cannot be in a pair with that many
    games, so infrequent ids are pruned first to keep the arrays small.
    """
    hero_id = F.col("hero_id")
    is_win = F.col("win_flag")
    valid_picks = player_facts.filter((hero_id > 0) & is_win.isNotNull()).select(
        "match_id", is_win, hero_id
    )
    picks = materialize(valid_picks.distinct())
    frequent_heroes = (
        picks.groupBy("hero_id").count().filter(F.col("count") >= min_games)
    )
    drafts = materialize(
        semi_join(picks, broadcast_if_small(frequent_heroes), "hero_id")
        .groupBy("match_id")
        .agg(
            F.collect_list(F.when(is_win, hero_id)).alias("winners"),
            F.collect_list(F.when(~is_win, hero_id)).alias("losers"),
        )
    )
    release_materialized(picks)
    sides = F.stack(
        F.lit(2), F.lit(True), "winners", "losers", F.lit(False), "losers", "winners"
    )
    return drafts.select(sides.alias("win_flag", "allies", "opponents"))


def compute_hero_synergy(
    player_facts: DataFrame, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return each allied hero pair's win rate and ``lift`` over the two heroes' mean win rate."""
    sides = _build_draft_sides(player_facts, min_games)
    allies = sides.selectExpr("win_flag", "allies AS hero_a", "allies AS hero_b")
    # Keep self-pairs, which provide each hero's individual stats.
    pair_stats = materialize(
        explode_pairs(allies, "hero_a", "hero_b")
        .filter(F.col("hero_a") <= F.col("hero_b"))
        .groupBy("hero_a", "hero_b")
        .agg(F.count("*").alias("games"), count_wins().alias("wins"))
    )
    is_self_pair = F.col("hero_a") == F.col("hero_b")
    win_ratio = F.col("wins") / F.col("games")
    hero_stats = pair_stats.filter(is_self_pair)
    return (
        pair_stats.filter(~is_self_pair & (F.col("games") >= min_games))
        .join(hero_stats.select("hero_a", win_ratio.alias("share_a")), "hero_a")
        .join(hero_stats.select("hero_b", win_ratio.alias("share_b")), "hero_b")
        .select(
            *pair_stats.columns,
            percentage("wins", "games").alias("win_rate"),
            F.try_divide(win_ratio, (F.col("share_a") + F.col("share_b")) / 2).alias(
                "lift"
            ),
        )
    )


def find_hero_counters(
    player_facts: DataFrame, top_n: int = 5, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return the ``top_n`` opposing heroes against which each hero has the lowest win rate."""
    sides = _build_draft_sides(player_facts, min_games).toDF(
        "win_flag", "hero_id", "opponent_id"
    )
    matchup_stats = (
        explode_pairs(sides, "hero_id", "opponent_id")
        .filter(F.col("hero_id") != F.col("opponent_id"))
        .groupBy("hero_id", "opponent_id")
        .agg(
            F.count("*").alias("games"),
            count_wins().alias("wins"),
            win_percentage().alias("win_rate"),
        )
        .filter(F.col("games") >= min_games)
    )
    counters = top_n_per_key(
        matchup_stats, ["hero_id"], ["win_rate", F.desc("games"), "opponent_id"], top_n
    )
    return counters.select(
        "hero_id", "place", "opponent_id", "games", "wins", "win_rate"
    )


def _select_inventories(player_facts: DataFrame) -> DataFrame:
    valid_picks = player_facts.filter(F.col("hero_id") > 0)
    return valid_picks.select("hero_id", "win_flag", held_items().alias("items"))


def _count_items(inventories: DataFrame) -> DataFrame:
    """Count ``holders`` and ``wins`` per hero and item, and join the hero's total ``games``."""
    games_per_hero = inventories.groupBy("hero_id").agg(F.count("*").alias("games"))
    return (
        inventories.withColumn("item_code", F.explode("items"))
        .groupBy("hero_id", "item_code")
        .agg(F.count("*").alias("holders"), count_wins().alias("wins"))
        .join(games_per_hero, "hero_id")
    )


def compute_item_stats(
    player_facts: DataFrame, min_holders: int = MIN_GAMES
) -> DataFrame:
    """Return the end-of-match hold rate and the win rate for each hero and item."""
    holders = F.col("holders")
    return (
        _count_items(_select_inventories(player_facts))
        .filter(holders >= min_holders)
        .select(
            "hero_id",
            "item_code",
            holders,
            percentage("holders", "games").alias("hold_rate"),
            percentage("wins", "holders").alias("win_rate"),
        )
    )


def find_frequent_builds(
    player_facts: DataFrame, min_holders: int = MIN_GAMES, min_support_pct: int = 5
) -> DataFrame:
    """Return each hero's frequent itemsets of two or more items, with holder and win counts.

    An itemset can only be frequent if all of its items are (the Apriori property), so infrequent
    items are pruned first and identical inventories are aggregated. Subsets of the remaining items
    are enumerated as bitmasks.
    """
    holders = F.col("holders")
    is_frequent = (holders >= min_holders) & (
        holders * 100 >= F.col("games") * min_support_pct
    )
    inventories = _select_inventories(player_facts)
    frequent_items = broadcast_if_small(
        _count_items(inventories)
        .filter(is_frequent)
        .groupBy("hero_id", "games")
        .agg(F.collect_list("item_code").alias("common_items"))
    )
    baskets = (
        inventories.join(frequent_items, "hero_id")
        .withColumn("items", F.sort_array(F.array_intersect("items", "common_items")))
        .groupBy("hero_id", "games", "items")
        .agg(F.count("*").alias("holders"), count_wins().alias("wins"))
    )
    subset_items = [
        F.when(F.getbit("mask", F.lit(slot)) == 1, F.get("items", slot).cast("string"))
        for slot in range(len(ITEM_SLOTS))
    ]
    masks = F.sequence(F.lit(0), F.pow(2, F.size("items")).cast("int") - 1)
    return (
        baskets.withColumn("mask", F.explode(masks))
        .withColumns(
            {
                "build": F.concat_ws(",", *subset_items),
                "build_size": F.bit_count("mask"),
            }
        )
        .filter(F.col("build_size") >= 2)
        .groupBy("hero_id", "games", "build", "build_size")
        .agg(F.sum(holders).alias("holders"), F.sum("wins").alias("wins"))
        .filter(is_frequent)
        .drop("games")
    )
