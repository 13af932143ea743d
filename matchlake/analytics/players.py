"""Reports on individual accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.metrics import (
    count_wins,
    kda_hundredths,
    mean_kda,
    objective_kills,
)
from matchlake.operators.keys import first_per_key
from matchlake.operators.sequences import (
    BLOCK_COLUMN,
    MATCH_ORDER,
    cross_block_window,
    preceding_frame,
    partition_into_blocks,
    find_streaks,
    with_carry_over,
    within_block_window,
)

# Default window size for the rolling KDA, in matches.
ROLLING_KDA_MATCHES = 10


def compute_career_stats(player_facts: DataFrame, players: DataFrame) -> DataFrame:
    """Return each account's matches, wins, teams, mean KDA, objectives and most played hero."""
    account_team_stats = (
        player_facts.withColumn("kda", kda_hundredths())
        .groupBy("account_id", "team_id")
        .agg(
            F.count("*").alias("matches"),
            count_wins().alias("wins"),
            F.sum("kda").alias("kda"),
            F.count("kda").alias("rated"),
            F.sum(objective_kills()).alias("objectives"),
            F.max("start_time").alias("last_start_time"),
        )
    )
    totals = account_team_stats.groupBy("account_id").agg(
        *[F.sum(column).alias(column) for column in ("matches", "wins", "objectives")],
        F.count_if(F.col("team_id") > 0).alias("teams"),
        mean_kda("sum(kda)", "sum(rated)").alias("avg_kda"),
        F.max("last_start_time").alias("last_start_time"),
    )
    sort_order = [F.desc("picks"), "hero_id"]
    main_heroes = first_per_key(
        count_hero_picks(player_facts), ["account_id"], sort_order
    )
    return (
        totals.join(main_heroes, "account_id", "left")
        .join(players, "account_id", "left")
        .select(
            "account_id",
            "player_name",
            "matches",
            "wins",
            "teams",
            "avg_kda",
            "objectives",
            F.col("hero_id").alias("main_hero_id"),
            "last_start_time",
        )
    )


def count_hero_picks(player_facts: DataFrame) -> DataFrame:
    """Count picks per account and hero."""
    valid_picks = player_facts.filter(F.col("hero_id") > 0)
    return valid_picks.groupBy("account_id", "hero_id").agg(F.count("*").alias("picks"))


def compute_team_stints(player_facts: DataFrame) -> DataFrame:
    """Group each account's consecutive games for one team into stints, even a single game."""
    games = player_facts.filter(F.col("team_id") > 0).dropna(subset="start_time")
    return find_streaks(games, "account_id", "team_id").select(
        "account_id",
        F.col("run").cast("int").alias("stint"),
        "team_id",
        "matches",
        "first_start_time",
        "last_start_time",
        F.col("next_value").alias("next_team_id"),
        F.col("next_start_time").alias("valid_to"),
    )


def compute_rolling_kda(
    player_facts: DataFrame, window_size: int = ROLLING_KDA_MATCHES
) -> DataFrame:
    """Return the mean KDA over the last ``window_size`` games and a personal-best flag per game.

    Games without a start time or KDA are excluded. An account's history may span several blocks,
    so each block carries over the maximum KDA and the most recent KDAs (newest first) from earlier
    blocks to complete the window frames of its first rows.
    """
    key = "account_id"
    kda = F.col("kda")
    lookback = window_size - 1
    valid_games = player_facts.dropna(
        subset=["start_time", "kills", "deaths", "assists"]
    )
    valid_games = valid_games.select(key, *MATCH_ORDER, kda_hundredths().alias("kda"))
    blocks = partition_into_blocks(valid_games, key, MATCH_ORDER)
    row_window = within_block_window(key, MATCH_ORDER)
    block_window = cross_block_window(key)

    recency_rank = F.row_number().over(
        within_block_window(key, [F.desc(column) for column in MATCH_ORDER])
    )
    latest_kdas = F.collect_list(
        F.when(F.col("age") <= lookback, F.struct("age", "kda"))
    )
    block_summaries = (
        blocks.border_rows.withColumn("age", recency_rank)
        .groupBy(key, BLOCK_COLUMN)
        .agg(F.max(kda).alias("best"), F.sort_array(latest_kdas).kda.alias("latest"))
    )
    prior_block_kdas = F.reverse(
        F.collect_list("latest").over(block_window.rowsBetween(-window_size, -1))
    )
    carry_over_df = with_carry_over(
        blocks.rows,
        key,
        block_summaries,
        best_before=F.max("best").over(preceding_frame(block_window)),
        latest_before=F.slice(F.flatten(prior_block_kdas), 1, lookback),
    )

    rolling_frame = row_window.rowsBetween(-lookback, 0)
    partial_totals = carry_over_df.withColumns(
        {
            "total": F.sum(kda).over(rolling_frame),
            "games": F.least(F.row_number().over(row_window), F.lit(window_size)),
            "record": F.greatest(
                F.max(kda).over(preceding_frame(row_window)), "best_before"
            ),
        }
    )
    prior_kdas_sql = f"slice(ifnull(latest_before, array()), 1, {window_size} - games)"
    total_sql = (
        f"aggregate({prior_kdas_sql}, total, (subtotal, value) -> subtotal + value)"
    )
    rolling_totals = partial_totals.withColumns(
        {"total": F.expr(total_sql), "games": F.expr(f"games + size({prior_kdas_sql})")}
    )
    return rolling_totals.select(
        key,
        "match_id",
        (kda / 100).alias("kda"),
        mean_kda("total", "games").alias("rolling_kda"),
        (F.isnull("record") | (kda > F.col("record"))).alias("personal_best"),
    )


def compute_team_shares(player_facts: DataFrame, team_facts: DataFrame) -> DataFrame:
    """Return kill participation and gold share per team and account.

    Each ratio only includes games where both the player and team values are non-null.
    """
    ratio_operands = {
        "kill_participation": (
            F.col("kills").cast("bigint") + F.col("assists"),
            F.col("total_kills"),
        ),
        "gold_share": (F.col("total_gold"), F.col("gold_earned")),
    }
    ratios = [
        F.try_divide(
            F.sum(F.when(team_value.isNotNull(), player_value)),
            F.sum(F.when(player_value.isNotNull(), team_value)),
        ).alias(name)
        for name, (player_value, team_value) in ratio_operands.items()
    ]
    joined = player_facts.join(team_facts, ["match_id", "team_id"])
    return joined.groupBy("team_id", "account_id").agg(
        F.count("*").alias("matches"), *ratios
    )
