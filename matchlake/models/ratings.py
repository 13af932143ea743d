"""Team ratings adjusted for opponent strength.

Matches are aggregated once per pair of teams. Each iteration then joins that table to a table with
one row per team and collects only a few totals to the driver, so any number of teams is supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.teams import meetings
from matchlake.functions.times import FORM_WEEKS, WEEK, period_start
from matchlake.models.lbfgs import minimize
from matchlake.operators.merge import union_all
from matchlake.operators.reuse import (
    materialize,
    materialize_with_metrics,
    hint_sort_merge_join,
    release_materialized,
)
from matchlake.schemas import columns
from matchlake.sources.tables import empty_table

# Elo: the initial rating, the rating difference for 10:1 odds, and the maximum change per period.
ELO_START = 1500
ELO_SCALE = 400
ELO_K_FACTOR = 100

PAGERANK_DAMPING = 0.85
PAGERANK_STEPS = 20


def aggregate_pair_results(matches: DataFrame, *group_cols: Column) -> DataFrame:
    """Count each team's decided ``matches`` and ``wins`` against each ``opponent_id``."""
    both_directions = F.stack(F.lit(2), "team_a", "team_b", "team_b", "team_a")
    return (
        meetings(matches)
        .dropna(subset="winner")
        .select("*", both_directions.alias("team_id", "opponent_id"))
        .groupBy(*group_cols, "team_id", "opponent_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("winner") == F.col("team_id")).alias("wins"),
        )
    )


def with_rating_diff(pairs: DataFrame, teams: DataFrame, rating_col: str) -> DataFrame:
    """Add ``lead``, the team's rating minus its opponent's. Missing ratings default to 0."""
    ratings = hint_sort_merge_join(teams.selectExpr("team_id", rating_col))
    # Join on the opponent last so a hot team's rows stay spread across partitions for the next aggregation.
    return (
        pairs.join(ratings.toDF("team_id", "own"), "team_id", "left")
        .join(ratings.toDF("opponent_id", "opposing"), "opponent_id", "left")
        .selectExpr(*pairs.columns, "ifnull(own, 0) - ifnull(opposing, 0) AS lead")
    )


def compute_elo_ratings(
    matches: DataFrame, period: int = FORM_WEEKS * WEEK
) -> DataFrame:
    """Compute each team's Elo rating after every rating period in which it played.

    All ratings are updated together at the end of a period, in proportion to each team's mean
    difference between actual and expected score.
    """
    period_col = period_start(F.col("start_time"), period).alias("period_start")
    results = aggregate_pair_results(matches.dropna(subset="start_time"), period_col)
    results, metrics = materialize_with_metrics(
        results.sortWithinPartitions("period_start"),
        periods="collect_set(period_start)",
    )
    expected_score = f"1 / (1 + pow(10, -lead / {ELO_SCALE}))"
    rating_delta = (
        f"{ELO_K_FACTOR} * sum(wins - matches * {expected_score}) / sum(matches)"
    )
    agg_exprs = [
        F.max("period_start").alias("period_start"),
        F.sum("matches").alias("matches"),
        F.expr(f"ifnull(sum(gain), 0) + ifnull({rating_delta}, 0) AS gain"),
    ]
    state_schema = columns(
        "team_id bigint, period_start bigint, matches bigint, gain double"
    )
    history = [empty_table(matches.sparkSession, state_schema)]
    for current_period in sorted(metrics["periods"]):
        previous = history[-1].select("team_id", "gain")
        period_results = with_rating_diff(
            results.filter(f"period_start = {current_period}"), previous, "gain"
        )
        history.append(
            materialize(
                union_all([previous, period_results]).groupBy("team_id").agg(*agg_exprs)
            )
        )
    active = union_all(history).dropna(subset="matches")
    return active.withColumn("rating", ELO_START + F.col("gain")).drop("gain")


def fit_strengths(matches: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Fit a Bradley-Terry model, where a team's ``strength`` is its odds of beating an average team.

    Log-strengths have an L2 penalty, so the max absolute gradient also bounds the error of each
    one. The default ``tolerance`` is therefore accurate to about 1%.
    """
    results = materialize(aggregate_pair_results(matches))
    # Join each pair only once, then unpivot it into one row per team.
    pairs = results.filter("team_id < opponent_id")
    both_directions = "stack(2, team_id, wins, lead, opponent_id, matches - wins, -lead) AS (id, wins, lead)"

    def compute_loss_terms(weights: DataFrame) -> DataFrame:
        return (
            with_rating_diff(pairs, weights.toDF("team_id", "weight"), "weight")
            .selectExpr("matches", both_directions)
            .selectExpr("*", "1 / (1 + exp(-lead)) AS chance")
            .groupBy("id")
            .agg(
                F.expr("sum(wins * log1p(exp(-lead))) AS loss"),
                F.expr("sum(matches * chance - wins) AS gradient"),
                F.expr("sum(matches * chance * (1 - chance)) AS curvature"),
            )
        )

    team_totals = results.groupBy("team_id").agg(
        F.sum("matches").alias("matches"), F.sum("wins").alias("wins")
    )
    fitted = minimize(
        compute_loss_terms,
        team_totals.selectExpr("team_id AS id", "1 AS penalty"),
        tolerance,
    )
    strengths = fitted.selectExpr("id AS team_id", "exp(weight) AS strength")
    return team_totals.join(hint_sort_merge_join(strengths), "team_id")


def compute_pagerank(
    matches: DataFrame,
    num_iterations: int = PAGERANK_STEPS,
    damping: float = PAGERANK_DAMPING,
) -> DataFrame:
    """Compute PageRank over a graph with edges from loser to winner, weighted by number of losses.

    Unbeaten teams are dangling nodes whose score is spread evenly over all teams, so the scores
    always sum to 1.
    """
    results = materialize(
        aggregate_pair_results(matches).withColumn("losses", F.expr("matches - wins"))
    )
    team_totals = results.groupBy("team_id").agg(
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        F.lit(0.0).alias("received"),
    )
    team_totals, counts = materialize_with_metrics(
        team_totals, teams="count(*)", unbeaten="count_if(losses = 0)"
    )
    edges = results.filter("losses > 0").selectExpr(
        "team_id", "opponent_id", "losses AS lost"
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("wins", "losses", "received")]

    # A team's score is the contributions from the teams it beat plus a uniform base score.
    team_count = max(counts["teams"], 1)
    ranks = team_totals
    base_score = 1 / team_count
    dangling_received = 0.0
    for _ in range(num_iterations):
        contributions = edges.join(ranks, "team_id").selectExpr(
            "opponent_id AS team_id",
            f"{damping}D * (received + {base_score}D) * lost / losses AS received",
        )
        dangling_mass = dangling_received + counts["unbeaten"] * base_score
        base_score = (1 - damping + damping * dangling_mass) / team_count
        previous_ranks = ranks
        ranks, metrics = materialize_with_metrics(
            union_all([team_totals, contributions]).groupBy("team_id").agg(*agg_exprs),
            unbeaten_received="sum(if(losses = 0, received, 0))",
        )
        if previous_ranks is not team_totals:
            release_materialized(previous_ranks)
        dangling_received = metrics["unbeaten_received"] or 0.0
    return ranks.withColumn("score", F.col("received") + base_score).drop("received")
