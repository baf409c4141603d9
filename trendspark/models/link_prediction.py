"""Link prediction for the hero friendship graph."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.graph.network import Graph
from trendspark.graph.pair_score import FEATURES, PairScore
from trendspark.graph.strangers import NonAdjacentPairs
from trendspark.operators.skew import lookup_join
from trendspark.scratch import materialize_measured

_CELLS_PER_UNIT = 8


def is_held_out_edge(one_in: int, seed: int) -> Column:
    """Return a predicate that samples one in ``one_in`` edges by hash, excluding self-loops."""
    is_sampled = F.pmod(F.xxhash64("hero_a", "hero_b", F.lit(seed)), F.lit(one_in)) == 0
    return is_sampled & (F.col("hero_a") != F.col("hero_b"))


@dataclass(frozen=True)
class LinkModel:
    """Logistic regression on a pair's common neighbors (raw and degree-weighted) and degrees."""

    score: PairScore = PairScore()
    intercept: float = -4.0

    @classmethod
    def fit(
        cls, pairs: DataFrame, k: int = 5, holdout_one_in: int = 10, seed: int = 0
    ) -> "LinkModel":
        """Hold out some edges in ``pairs`` and train a model to distinguish them from non-edges.

        Training uses the same kinds of candidates that ``predict`` ranks, including pairs whose
        only common neighbors are hubs.
        """
        is_held_out = is_held_out_edge(holdout_one_in, seed)
        examples, metrics = materialize_measured(
            _build_training_examples(
                Graph.from_pairs(pairs.filter(~is_held_out)),
                pairs.filter(is_held_out),
                k,
            ),
            linked=F.expr("coalesce(sum(count * label), 0D)"),
            pairs=F.expr("coalesce(sum(count), 0L)"),
        )
        if not 0 < metrics["linked"] < metrics["pairs"]:
            return cls()
        regression = LogisticRegression(
            weightCol="count", regParam=1e-5, maxIter=25, tol=1e-4
        )
        # An additional common neighbor must never lower a pair's score.
        regression.setLowerBoundsOnCoefficients(
            Matrices.dense(1, 4, [0, 0, -math.inf, -math.inf])
        )
        model = regression.fit(examples.withColumn("features", array_to_vector("cell")))
        return cls(PairScore(*model.coefficients.toArray().tolist()), model.intercept)

    def predict(self, graph: Graph, k: int = 5) -> DataFrame:
        """Return each hero's ``k`` most likely missing links among all their two-hop neighbors.

        ``probability`` assumes that edges are missing at the holdout rate used in ``fit``.
        """
        top_pairs = NonAdjacentPairs(graph, min_mutual=1).best(k, self.score)
        probability = 1 / (1 + F.exp(-F.col("score") - self.intercept))
        predictions = top_pairs.withColumnRenamed("suggested_id", "friend_id")
        return predictions.withColumn("probability", probability).drop("score")


def _build_training_examples(graph: Graph, held_out: DataFrame, k: int) -> DataFrame:
    """Count non-adjacent candidate pairs by ``label`` and binned feature vector (``cell``)."""
    for hero_col, node_col in (("hero_a", "node"), ("hero_b", "other")):
        held_out = lookup_join(
            held_out,
            graph.nodes.select("hero_id", "node").toDF(hero_col, node_col),
            hero_col,
        )
    positives = held_out.selectExpr("node", "other", "1D AS label")
    bin_exprs = (
        f"rint({_CELLS_PER_UNIT} * {feature}) / {_CELLS_PER_UNIT}"
        for feature in FEATURES
    )
    binned_features = F.expr(f"array({', '.join(bin_exprs)})").alias("cell")
    candidates = NonAdjacentPairs(graph, min_mutual=1).contenders(k, PairScore())
    labelled = candidates.join(positives, ["node", "other"], "left")
    return labelled.groupBy(
        binned_features, F.zeroifnull("label").alias("label")
    ).count()
