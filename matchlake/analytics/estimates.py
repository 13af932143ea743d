"""Sketches and other aggregations that use bounded state per group, regardless of group size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.metrics import per_minute
from matchlake.functions.times import FORM_WEEKS, WEEK, period_start
from matchlake.operators.reuse import broadcast_if_small
from matchlake.schemas import columns

# A HyperLogLog sketch of 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

# The rank error of an approximate quantile is at most group size / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Percentile ranks are discretized into 2**7 bins.
PERCENTILE_BITS = 7

# The first pass of the frequent-pair search counts rows in 2**16 hash buckets.
BUCKET_BITS = 16

WEEKLY_SKETCH_SCHEMA = columns("week_start bigint, player_rows bigint, accounts binary")


def estimate_players_per_hero(player_facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the exact pick count and approximate distinct account count per patch and hero."""
    approx_accounts = F.hll_sketch_estimate(F.hll_sketch_agg("account_id", SKETCH_BITS))
    return (
        player_facts.filter(F.col("hero_id") > 0)
        .join(matches.select("match_id", "patch").dropna(), "match_id")
        .groupBy("patch", "hero_id")
        .agg(F.count("*").alias("picks"), approx_accounts.alias("players"))
    )


def build_weekly_player_sketches(player_facts: DataFrame) -> DataFrame:
    """Return each week's row count and a mergeable HyperLogLog sketch of its ``accounts``."""
    return (
        player_facts.dropna(subset="start_time")
        .groupBy(period_start(F.col("start_time"), WEEK).alias("week_start"))
        .agg(
            F.count("*").alias("player_rows"),
            F.hll_sketch_agg("account_id", SKETCH_BITS).alias("accounts"),
        )
    )


def estimate_active_players(sketches: DataFrame, weeks: int = FORM_WEEKS) -> DataFrame:
    """Estimate active accounts per week and over the trailing ``weeks`` from weekly sketches."""
    is_current_week = F.col("weeks_later") == 0
    return (
        sketches.withColumn("weeks_later", F.explode(F.lit(list(range(weeks)))))
        .groupBy(
            (F.col("week_start") + F.col("weeks_later") * WEEK).alias("week_start")
        )
        .agg(
            F.sum(F.when(is_current_week, F.col("player_rows"))).alias("player_rows"),
            F.sum(F.when(is_current_week, F.hll_sketch_estimate("accounts"))).alias(
                "week_players"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias(
                "trailing_players"
            ),
        )
        .dropna(subset="player_rows")
    )


def estimate_duration_quantiles(team_facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of match duration for each team."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        "duration", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        team_facts.join(matches.select("match_id", "duration").dropna(), "match_id")
        .groupBy("team_id")
        .agg(
            F.count("*").alias("matches"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def _compute_per_minute_rates(
    player_facts: DataFrame, matches: DataFrame, metric_col: str, rate_col: str
) -> DataFrame:
    """Compute ``metric_col`` per minute for rows with a valid hero, metric and match duration."""
    return (
        player_facts.filter(F.col("hero_id") > 0)
        .dropna(subset=metric_col)
        .join(matches.filter(F.col("duration") > 0), "match_id")
        .select(
            "match_id", "account_id", "hero_id", per_minute(metric_col).alias(rate_col)
        )
    )


def estimate_gold_percentiles(player_facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the percentile rank (0 to 1) of each game's gold per minute, per hero.

    Avoids a per-hero sort by running a binary search over the hero's approximate quantiles. The
    result is accurate to about one percentile.
    """
    rates = _compute_per_minute_rates(
        player_facts, matches, "total_gold", "gold_per_minute"
    )
    num_bins = 2**PERCENTILE_BITS
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins))})"
    )
    bin_edges = rates.groupBy("hero_id").agg(
        F.percentile_approx("gold_per_minute", probabilities, QUANTILE_ACCURACY).alias(
            "cuts"
        )
    )
    binned = rates.join(broadcast_if_small(bin_edges), "hero_id").withColumn(
        "grade", F.lit(0)
    )
    for bit in reversed(range(PERCENTILE_BITS)):
        next_bin = F.col("grade") + 2**bit
        meets_edge = F.col("gold_per_minute") >= F.element_at("cuts", next_bin)
        binned = binned.withColumn(
            "grade", F.when(meets_edge, next_bin).otherwise(F.col("grade"))
        )
    return binned.select(
        *rates.columns, ((F.col("grade") + 0.5) / num_bins).alias("percentile")
    )


def find_kill_rate_outliers(
    player_facts: DataFrame, matches: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return games whose per-hero z-score for kills per minute exceeds ``threshold``."""
    rates = _compute_per_minute_rates(
        player_facts, matches, "kills", "kills_per_minute"
    )
    rate = F.col("kills_per_minute")
    # Floating-point error can give constant values a non-zero stddev, so compare min and max.
    stddev = F.when(F.min(rate) < F.max(rate), F.stddev_pop(rate))
    hero_stats = rates.groupBy("hero_id").agg(
        F.avg(rate).alias("mean"), stddev.alias("deviation")
    )
    z_score = F.try_divide(rate - F.col("mean"), F.col("deviation"))
    outliers = rates.join(broadcast_if_small(hero_stats), "hero_id").filter(
        z_score > threshold
    )
    return outliers.select(*rates.columns, z_score.alias("z_score"))


def find_frequent_picks(
    player_facts: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Return the (account, hero) pairs that make up at least ``1 / inverse_support`` of all picks.

    Counting every pair would shuffle nearly the whole table, so this uses the two-pass PCY
    algorithm (Park, Chen and Yu, 1995). The first pass counts rows per hash bucket. Frequent pairs
    can only occur in frequent buckets, of which there are at most ``inverse_support``, and the
    second pass computes exact counts for the pairs in those buckets.
    """
    bucket = F.shiftright(F.xxhash64("account_id", "hero_id"), 64 - BUCKET_BITS)
    picks = player_facts.filter(F.col("hero_id") > 0).withColumn("bucket", bucket)
    is_frequent = F.col("picks") * inverse_support >= F.col("total_picks")
    frequent_buckets = (
        picks.groupBy("bucket")
        .agg(F.count("*").alias("picks"))
        .withColumn("total_picks", F.sum("picks").over(Window.partitionBy()))
        .filter(is_frequent)
        .drop("picks")
    )
    return (
        picks.join(F.broadcast(frequent_buckets), "bucket")
        .groupBy("account_id", "hero_id")
        .agg(F.count("*").alias("picks"), F.max("total_picks").alias("total_picks"))
        .filter(is_frequent)
    )
