"""Tumbling, sliding and session windows over fact streams. Late data is never dropped.

Windows are computed on epoch seconds. Without a watermark, streaming state is never evicted, so it
is only used where it is bounded: one row per day and hero. Windows per team or account grow with
the data and are stored in tables instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.metrics import count_wins
from matchlake.functions.rounding import percentage
from matchlake.functions.times import DAY, FORM_WEEKS, HOUR, WEEK, period_start
from matchlake.operators.facts import get_team_appearances
from matchlake.operators.sequences import merge_overlapping_spans, sessionize
from matchlake.streaming.increments import aggregate_incrementally
from matchlake.warehouse.store import Warehouse

# Maximum gap between the start times of consecutive matches in one player session.
SESSION_GAP = 2 * HOUR

# A year of daily counts is about 50,000 rows, so more state stores would only add overhead.
DAILY_STATE_PARTITIONS = 8


def _match_count_aggregates() -> list[Column]:
    return [F.count("*").alias("matches"), count_wins().alias("wins")]


def _merge_count_aggregates(agg_fn: Callable[[str], Column]) -> list[Column]:
    return [agg_fn(column).alias(column) for column in ("matches", "wins")]


def stream_daily_picks(
    player_facts: DataFrame, warehouse: Warehouse, heroes: DataFrame
) -> DataFrame:
    """Count each known hero's picks and wins per UTC day of match start."""
    day_start = period_start(F.col("start_time"), DAY)
    picks = player_facts.dropna(subset=["start_time", "hero_id"]).withColumn(
        "day_start", day_start
    )
    keys = ["day_start", "hero_id"]
    daily_counts = aggregate_incrementally(
        picks.groupBy(*keys).agg(*_match_count_aggregates()),
        warehouse,
        "daily_hero_picks",
        # Update mode emits a key's running counts whenever they grow, so the max is the latest.
        merge=lambda updates: updates.groupBy(*keys).agg(
            *_merge_count_aggregates(F.max)
        ),
        state_partitions=DAILY_STATE_PARTITIONS,
    )
    return daily_counts.join(heroes, "hero_id").select(
        "day_start", "hero_id", "hero_name", F.col("matches").alias("picks"), "wins"
    )


def stream_win_rates(
    matches: DataFrame, warehouse: Warehouse, window_weeks: int = FORM_WEEKS
) -> DataFrame:
    """Compute each team's win rate over windows of ``window_weeks`` weeks that slide by one week.

    The stream stores weekly counts, which are expanded into sliding windows only on read.
    """
    appearances = get_team_appearances(matches.dropna(subset="start_time")).filter(
        F.col("team_id") > 0
    )
    appearances = appearances.withColumn(
        "week_start", period_start(F.col("start_time"), WEEK)
    )
    keys = ["team_id", "week_start"]
    weekly_counts = aggregate_incrementally(
        appearances.select(*keys, "win_flag"),
        warehouse,
        "weekly_team_results",
        summarize=lambda batch_df: batch_df.groupBy(*keys).agg(
            *_match_count_aggregates()
        ),
        merge=lambda summaries: summaries.groupBy(*keys).agg(
            *_merge_count_aggregates(F.sum)
        ),
    )
    return (
        weekly_counts.withColumn(
            "weeks_in", F.explode(F.lit(list(range(window_weeks))))
        )
        .groupBy(
            "team_id",
            (F.col("week_start") - F.col("weeks_in") * WEEK).alias("window_start"),
        )
        .agg(
            F.sum("matches").alias("matches"),
            percentage("sum(wins)", "sum(matches)").alias("win_rate"),
        )
    )


def stream_sessions(
    player_facts: DataFrame, warehouse: Warehouse, gap: int = SESSION_GAP
) -> DataFrame:
    """Sessionize each account's matches. A late-arriving match can merge two sessions into one."""
    sessions = aggregate_incrementally(
        player_facts.select("account_id", "start_time", "win_flag").dropna(
            subset="start_time"
        ),
        warehouse,
        "player_sessions",
        summarize=lambda batch_df: sessionize(
            batch_df, ["account_id"], gap, _match_count_aggregates()
        ),
        merge=lambda spans: merge_overlapping_spans(
            spans, ["account_id"], gap, _merge_count_aggregates(F.sum)
        ),
    )
    return sessions.withColumnsRenamed(
        {"span_start": "session_start", "span_end": "session_end"}
    )
