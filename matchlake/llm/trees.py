"""Histogram-based gradient-boosted trees for binary classification, scored as one SQL expression.

Each tree level takes one aggregation of gradients by node, feature and bin (Chen and Guestrin,
2016). Only those sums are collected to the driver, and no Python runs on the executors.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matchlake.operators.reuse import materialize_with_metrics, release_materialized

# The L2 penalty on leaf values, and the minimum gain required to split a node.
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass
class Tree:
    """A decision tree with heap-indexed nodes: rows with ``feature <= threshold`` go from ``n`` to ``2n``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        """Build SQL that evaluates ``leaf_sql`` for the leaf a row reaches. Nulls go to the right child."""
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_sql, 2 * node)
        right = self.sql(leaf_sql, 2 * node + 1)
        return f"if({feature} <= {threshold!r}D, {left}, {right})"


@dataclass
class BoostedTrees:
    """A tree ensemble whose log odds of label 1 are ``bias`` plus one leaf value from each tree."""

    bias: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the probability of label 1, computed from the feature columns used in training."""
        tree_exprs = [
            tree.sql(lambda node: f"{tree.values[node]!r}D") for tree in self.trees
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.bias!r}D', *tree_exprs])})))"
        )


def _bin_features(
    examples: DataFrame, features: Sequence[str], num_bins: int
) -> DataFrame:
    """Round each feature up to its quantile bin's upper edge and ``count`` the distinct examples."""
    probabilities = [i / num_bins for i in range(1, num_bins)]
    quantiles = examples.agg(
        *(F.percentile(name, probabilities) for name in features)
    ).first()

    def build_bin_expr(name: str, edges: list[float] | None) -> str:
        when_clauses = "".join(
            f"WHEN {name} <= {edge!r}D THEN {edge!r}D "
            for edge in sorted(set(edges or [0.0]))
        )
        return f"CASE {when_clauses}ELSE double('inf') END AS {name}"

    binned = examples.selectExpr("label", *map(build_bin_expr, features, quantiles))
    return binned.groupBy("label", *features).count()


def _structure_score(gradient: float, hessian: float) -> float:
    return gradient**2 / (hessian + _L2_PENALTY)


def _enumerate_splits(feature_idx: int, bins: Sequence[Row]) -> Iterable[tuple]:
    """Yield a node's candidate splits on one feature as (gain, feature, threshold, left sums, right sums)."""
    total = sum(row.gradient for row in bins), sum(row.curvature for row in bins)
    left = 0.0, 0.0
    for row in bins[:-1]:
        left = left[0] + row.gradient, left[1] + row.curvature
        right = total[0] - left[0], total[1] - left[1]
        gain = (
            _structure_score(*left)
            + _structure_score(*right)
            - _structure_score(*total)
        )
        # Round so that floating-point summation order cannot break ties between equal splits.
        yield round(gain, 6), feature_idx, row.cut, left, right


def _grow_tree(
    residuals: DataFrame, features: Sequence[str], max_depth: int, learning_rate: float
) -> Tree:
    tree = Tree()
    explode_expr = f"posexplode(array({', '.join(features)})) AS (feature, cut)"
    for level in range(max_depth):
        level_rows = residuals.selectExpr("*", f"{tree.sql(str)} AS node").filter(
            f"node >= {2**level}"
        )
        exploded = level_rows.selectExpr("node", "gradient", "curvature", explode_expr)
        bin_sums = exploded.groupBy("node", "feature", "cut").agg(
            F.sum("gradient").alias("gradient"), F.sum("curvature").alias("curvature")
        )
        histograms = defaultdict(list)
        candidates = defaultdict(list)
        for row in sorted(bin_sums.collect()):
            histograms[row.node, row.feature].append(row)
        for (node, feature_idx), bins in histograms.items():
            candidates[node] += [
                split
                for split in _enumerate_splits(feature_idx, bins)
                if split[0] >= _MIN_GAIN
            ]
        if not any(candidates.values()):
            break
        for node in filter(candidates.get, candidates):
            _, feature_idx, threshold, *child_sums = max(candidates[node])
            tree.splits[node] = features[feature_idx], threshold
            for child, (gradient, hessian) in enumerate(child_sums, 2 * node):
                tree.values[child] = round(
                    -learning_rate * gradient / (hessian + _L2_PENALTY), 6
                )
    return tree


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    trees: int = 10,
    max_depth: int = 3,
    learning_rate: float = 0.5,
    num_bins: int = 32,
) -> BoostedTrees:
    """Fit boosted trees to the 0/1 ``label`` from numeric columns. With no examples, the model predicts 0.5."""
    binned, totals = materialize_with_metrics(
        _bin_features(examples, features, num_bins),
        ones="ifnull(sum(label * count), 0)",
        total="ifnull(sum(count), 0)",
    )
    model = BoostedTrees(
        math.log((totals["ones"] + 1) / (totals["total"] - totals["ones"] + 1))
    )
    for _ in range(trees):
        residuals = binned.withColumn("chance", model.probability()).selectExpr(
            *features,
            "count * (chance - label) AS gradient",
            "count * chance * (1 - chance) AS curvature",
        )
        tree = _grow_tree(residuals, features, max_depth, learning_rate)
        if not tree.splits:
            break
        model.trees.append(tree)
    release_materialized(binned)
    return model
