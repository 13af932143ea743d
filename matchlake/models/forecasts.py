"""Forecasts for matches starting at or after a cutoff, trained on the matches before it.

Forecasts use only what is known before a match starts: teams, heroes and game mode. Each of these
factors is target-encoded as its smoothed mean effect in earlier matches, and a regression fits one
weight per kind of factor. The model size is therefore independent of the number of teams.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.facts import explode_sides
from matchlake.operators.merge import union_all
from matchlake.operators.reuse import broadcast_if_small, materialize

FACTOR_KINDS = ["team", "hero", "mode"]

# Smoothing pseudo-count: each effect is shrunk as if this many extra matches showed zero effect.
PRIOR_MATCHES = 10

# Fallback duration, in seconds, when there are no training matches.
DEFAULT_DURATION = 2_400

# Log-durations are scaled by this and rounded, so that their sums don't depend on row order.
_LOG_SCALE = 10_000


def fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: list[Column],
) -> Column:
    """Fit a linear model to the examples' ``label`` and return its score as a column expression."""
    vectors = examples.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = estimator.fit(vectors)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _extract_factors(
    matches: DataFrame, player_facts: DataFrame, by_side: bool
) -> DataFrame:
    """Return one row per match and factor. With ``by_side``, dire factors have a ``sign`` of -1."""

    def side_indicator(side: str) -> Column:
        return F.col("team_id").eqNullSafe(F.col(f"{side}_team_id")).cast("int")

    def select_factor(df: DataFrame, kind: str, column: str, sign: Column) -> DataFrame:
        selected = df.select(
            "match_id", "label", F.lit(kind), F.col(column).cast("bigint"), sign
        )
        return selected.toDF("match_id", "label", "kind", "factor", "sign")

    sign = side_indicator("radiant") - side_indicator("dire") if by_side else F.lit(1)
    picks = player_facts.filter(F.col("hero_id") > 0).select(
        "match_id", "team_id", "hero_id"
    )
    match_picks = picks.distinct().join(matches, "match_id")
    return union_all(
        [
            select_factor(
                explode_sides(matches).filter(F.col("team_id") > 0),
                "team",
                "team_id",
                sign,
            ),
            select_factor(match_picks, "hero", "hero_id", sign).distinct(),
            select_factor(matches, "mode", "game_mode", F.lit(1)),
        ]
    )


def _target_encode(
    matches: DataFrame, player_facts: DataFrame, label_mean: float, by_side: bool
) -> DataFrame:
    """Return each match's ``label`` and the summed target encoding of each kind of factor.

    Training matches use leave-one-out encoding to prevent target leakage, which would make the
    regression overweight these features on new matches.
    """
    factors = materialize(_extract_factors(matches, player_facts, by_side))
    sign, label = F.col("sign"), F.col("label")
    factor_stats = (
        factors.dropna(subset="label")
        .groupBy("kind", "factor")
        .agg(
            (F.sum(sign * label) - F.sum(sign) * label_mean).alias("excess"),
            F.count("*").alias("seen"),
        )
    )
    other_count = F.col("seen") - label.isNotNull().cast("int")
    effect = (F.col("excess") - F.zeroifnull(sign * (label - label_mean))) / (
        other_count + PRIOR_MATCHES
    )
    return materialize(
        factors.join(broadcast_if_small(factor_stats), ["kind", "factor"], "left")
        .withColumn("effect", F.zeroifnull(sign * effect))
        .groupBy("match_id", "label")
        .agg(
            *[
                F.sum(
                    F.when(F.col("kind") == kind, F.col("effect")).otherwise(0)
                ).alias(kind)
                for kind in FACTOR_KINDS
            ]
        )
    )


def _label_matches(
    matches: DataFrame, cutoff: int, label: Column
) -> tuple[DataFrame, float | None]:
    """Return matches that have a start time, with ``label`` null from the cutoff on, and the label mean."""
    train_label = F.when(F.col("start_time") < cutoff, label.cast("double"))
    labelled = matches.dropna(subset="start_time").withColumn("label", train_label)
    return labelled, labelled.agg(F.avg("label")).first()[0]


def _fit_and_score(
    estimator: LinearRegression | LogisticRegression, encoded: DataFrame
) -> DataFrame:
    score = fit_linear_score(
        estimator, encoded.dropna(subset="label"), list(map(F.col, FACTOR_KINDS))
    )
    return encoded.select("match_id", score.alias("score"))


def predict_win_probabilities(
    matches: DataFrame, player_facts: DataFrame, cutoff: int
) -> DataFrame:
    """Predict the radiant win probability of each match at or after ``cutoff`` (epoch seconds).

    Falls back to 0.5 unless the training matches include both outcomes.
    """
    labelled, label_mean = _label_matches(matches, cutoff, F.col("radiant_win"))
    test_matches = matches.filter(F.col("start_time") >= cutoff)
    if label_mean is not None and 0 < label_mean < 1:
        encoded = _target_encode(labelled, player_facts, label_mean, by_side=True)
        scored = test_matches.join(
            _fit_and_score(LogisticRegression(regParam=1e-3), encoded), "match_id"
        )
    else:
        scored = test_matches.withColumn("score", F.lit(0.0))
    probability = F.round(1 / (1 + F.exp(-F.col("score"))), 6)
    clipped = F.least(F.greatest(probability, F.lit(1e-6)), F.lit(1 - 1e-6))
    return scored.select("match_id", "radiant_win", clipped.alias("p_radiant_win"))


def predict_durations(
    matches: DataFrame, player_facts: DataFrame, cutoff: int
) -> DataFrame:
    """Predict the duration, in seconds, of each match at or after ``cutoff`` (epoch seconds).

    The model is fitted to log-durations, so effects are multiplicative and predictions approximate
    the median.
    """
    labelled, label_mean = _label_matches(
        matches, cutoff, F.rint(F.log("duration") * _LOG_SCALE)
    )
    test_matches = matches.filter(F.col("start_time") >= cutoff)
    seconds = F.lit(float(DEFAULT_DURATION))
    if label_mean is not None:
        encoded = _target_encode(labelled, player_facts, label_mean, by_side=False)
        test_matches = test_matches.join(
            _fit_and_score(LinearRegression(regParam=1.0), encoded), "match_id"
        )
        seconds = F.least(F.exp(F.col("score") / _LOG_SCALE), F.lit(2.0**31))
    clipped = F.round(F.greatest(seconds, F.lit(1.0)), 2)
    return test_matches.select(
        "match_id", "duration", clipped.alias("predicted_duration")
    )


def estimate_hero_damage(player_facts: DataFrame, cutoff: int) -> DataFrame:
    """Train on rows with recorded hero damage before ``cutoff`` and estimate it for all other rows.

    Uses a linear regression on the row's other stats, imputing missing ones with the training mean.
    """
    feature_cols = ["kills", "deaths", "assists", "total_gold", "total_xp"]
    is_recorded = F.coalesce(F.col("hero_damage") > 0, F.lit(False))
    is_train = is_recorded & F.coalesce(F.col("start_time") < cutoff, F.lit(False))
    examples = player_facts.filter(is_train).withColumn("label", F.col("hero_damage"))
    count, *means = examples.agg(F.count("*"), *map(F.avg, feature_cols)).first()
    features = [
        F.coalesce(name, F.lit(mean or 0.0)) for name, mean in zip(feature_cols, means)
    ]
    estimator = LinearRegression(regParam=1.0)
    score = fit_linear_score(estimator, examples, features) if count else F.lit(0.0)
    return player_facts.filter(~is_train).select(
        "match_id",
        "account_id",
        "hero_damage",
        (~is_recorded).alias("was_missing"),
        F.greatest(F.rint(score), F.lit(0.0)).alias("estimated_damage"),
    )
