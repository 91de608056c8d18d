"""Random forest (Breiman, 2001) training and inference in pure Spark SQL.

All trees are trained together, one level per query, and only each node's best split is collected.
The model is a few constant arrays, traversed by one small expression regardless of forest size.
"""

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    col,
    explode,
    lit,
    sequence,
    split,
    struct,
)

from afterbell.functions.sql import summarize
from afterbell.llm.columns import with_struct_fields
from afterbell.session import cached

_LEAF_THRESHOLD = 2**31 - 1
# The probability that an example appears at most 0, 1, 2... times in a bootstrap sample.
_POISSON_CDF = [
    sum(math.exp(-1) / math.factorial(k) for k in range(n + 1)) for n in range(7)
]


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array that is sent to the JVM as one string and constant-folded into a literal."""
    return split(lit(json.dumps(values)[1:-1]), ", ").cast(f"array<{element_type}>")


@dataclass
class Forest:
    """A random forest stored as parallel lists of node attributes, with the roots first.

    A node routes an example to ``child``, or to ``child + 1`` if the feature value exceeds the
    threshold. A leaf is its own child. ``share`` is the fraction of a node's training examples
    that were positive.
    """

    trees: int
    depth: int = 0
    feature: list[int] = field(default_factory=list)
    threshold: list[int] = field(default_factory=list)
    child: list[int] = field(default_factory=list)
    share: list[float] = field(default_factory=list)

    def add_leaf(self, positive_rate: float) -> int:
        """Append a leaf and return its node index."""
        self.feature.append(0)
        self.threshold.append(_LEAF_THRESHOLD)
        self.child.append(len(self.share))
        self.share.append(positive_rate)
        return self.child[-1]

    def leaf_of(self, features: Column, tree: Column) -> Column:
        """Return the index of the leaf that an array of integer features reaches in ``tree``."""
        feature, threshold, child = (
            _array_literal(values, "int")
            for values in (self.feature, self.threshold, self.child)
        )

        def descend(node: Column, _: Column) -> Column:
            return child[node] + (features[feature[node]] > threshold[node]).cast("int")

        return aggregate(array_repeat(lit(0), self.depth), tree, descend)

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability, averaged over the leaf reached in each tree."""
        positive_rates = _array_literal(self.share, "double")
        total = aggregate(
            sequence(lit(0), lit(self.trees - 1)),
            lit(0.0),
            lambda acc, tree: acc + positive_rates[self.leaf_of(features, tree)],
        )
        return total / self.trees


def _bootstrap(examples: DataFrame, num_trees: int) -> DataFrame:
    """Draw a Poisson bootstrap sample per tree, with each example's draw count as ``weight``."""
    uniform_expr = "pmod(xxhash64(draw_key, tree), 1000000) / 1000000"
    weight_expr = " + ".join(
        f"int({uniform_expr} >= {cutoff}D)" for cutoff in _POISSON_CDF
    )
    replicated = examples.withColumn(
        "tree", explode(sequence(lit(0), lit(num_trees - 1)))
    )
    samples = replicated.selectExpr(
        "tree", "features", "label", f"{weight_expr} AS weight"
    )
    return samples.where("weight > 0").repartition("tree")


def _find_best_splits(
    samples: DataFrame, forest: Forest, frontier_start: int, min_leaf_size: int
) -> list[Row]:
    """Find each frontier node's split with the lowest Gini impurity in a random feature subset."""
    assigned = with_struct_fields(
        samples, struct(forest.leaf_of(samples.features, samples.tree)), ["node"]
    )
    feature_values = assigned.where(col("node") >= frontier_start).selectExpr(
        "tree",
        "node",
        "label",
        "weight",
        "posexplode(features) AS (feature, threshold)",
    )
    counts = summarize(
        feature_values,
        ["tree", "node", "feature", "threshold"],
        n="sum(weight)",
        positive="sum(IF(label, weight, 0))",
    )
    feature_window = Window.partitionBy("tree", "node", "feature")
    cumulative_window = feature_window.orderBy("threshold")
    splits = counts.withColumns(
        {
            "n_low": F.sum("n").over(cumulative_window),
            "low": F.sum("positive").over(cumulative_window),
            "n_high": F.sum("n").over(feature_window)
            - F.sum("n").over(cumulative_window),
            "high": F.sum("positive").over(feature_window)
            - F.sum("positive").over(cumulative_window),
        }
    ).where(f"least(n_low, n_high) >= {min_leaf_size} AND low * n_high != high * n_low")
    # Each node samples each feature with probability 1/3. The remaining features are used only
    # when no sampled feature gives a valid split.
    ranking_expr = """struct(
        pmod(xxhash64(tree, node, feature), 3) > 0 AS withheld,
        low * (1 - low / n_low) + high * (1 - high / n_high) AS impurity,
        feature, threshold, low / n_low AS low, high / n_high AS high)"""
    best_splits = summarize(splits, ["tree", "node"], best=f"min({ranking_expr})")
    return sorted(best_splits.select("node", "best.*").collect())


def train_forest(
    examples: DataFrame, num_trees: int = 24, max_depth: int = 9, min_leaf_size: int = 2
) -> Forest:
    """Train a random forest on a bounded dataset. Each tree's sample must fit in a single task.

    ``examples`` has ``features``, an array of non-null, low-cardinality integers; a boolean
    ``label``; and a ``draw_key`` that seeds the bootstrap sampling. Ties between splits go to the
    first feature and the lowest threshold, so training is deterministic. A forest trained on empty
    input predicts 1.
    """
    forest = Forest(num_trees)
    with cached(_bootstrap(examples, num_trees)) as samples:
        base_rate = samples.agg(avg(col("label").cast("int"))).first()[0]
        for _ in range(num_trees):
            forest.add_leaf(1.0 if base_rate is None else base_rate)
        frontier_start = 0
        while forest.depth < max_depth and frontier_start < len(forest.share):
            splits = _find_best_splits(samples, forest, frontier_start, min_leaf_size)
            frontier_start = len(forest.share)
            for node, _, _, feature, threshold, left_rate, right_rate in splits:
                forest.feature[node], forest.threshold[node] = feature, threshold
                forest.child[node] = forest.add_leaf(left_rate)
                forest.add_leaf(right_rate)
            forest.depth += 1
    return forest
