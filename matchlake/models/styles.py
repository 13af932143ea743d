"""Cluster accounts into playing styles by their average match statistics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.questions import MIN_GAMES
from matchlake.operators.reuse import materialize_with_metrics

STYLE_FEATURES = ["kills", "deaths", "assists", "total_gold", "total_xp", "hero_damage"]


def cluster_playing_styles(
    player_facts: DataFrame,
    num_styles: int = 5,
    min_matches: int = MIN_GAMES,
    num_runs: int = 2,
) -> DataFrame:
    """Assign a zero-based ``style`` cluster id to each account with at least ``min_matches``.

    Rows with a null feature are ignored. K-means runs ``num_runs`` times on the standardized
    feature means, and the model with the lowest training cost is used.
    """
    means = (
        player_facts.dropna(subset=STYLE_FEATURES)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("matches"),
            *[F.avg(name).alias(name) for name in STYLE_FEATURES],
        )
        .filter(F.col("matches") >= min_matches)
    )
    # Distances are translation-invariant, so the features need scaling but not centring.
    accounts, stddevs = materialize_with_metrics(
        means, **{name: f"stddev_pop({name})" for name in STYLE_FEATURES}
    )
    scaled_cols = [
        F.col(name) / stddevs[name] for name in STYLE_FEATURES if stddevs[name]
    ]
    if not scaled_cols:
        return accounts.select("account_id", "matches", F.lit(0).alias("style"))
    features = accounts.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    models = [
        KMeans(
            k=num_styles, seed=seed, tol=0.02, maxIter=50, predictionCol="style"
        ).fit(features)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select("account_id", "matches", "style")
