"""Gradient-boosted trees: trained by Spark, applied to NumPy arrays.

Training is Spark ML's boosted trees over binned features, so it runs on the
executors however many rows are labelled. For scoring, the trees are
flattened into arrays that tasks walk for a whole batch of rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FlatTrees:
    """All nodes of all trees in one set of arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weights: np.ndarray
    depth: int

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of a feature matrix."""
        rows = np.arange(len(features))
        margin = np.zeros(len(features))
        for root, weight in zip(self.roots, self.weights, strict=True):
            node = np.full(len(features), root)
            for _ in range(self.depth):
                goes_left = features[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            margin += weight * self.value[node]
        return 1 / (1 + np.exp(-2 * margin))


def _flatten(trees, weights, depth: int) -> FlatTrees:
    nodes: list[list[float]] = []

    def add(node) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, node.prediction()])
        if node.getClass().getSimpleName() == "InternalNode":
            nodes[at][0] = node.split().featureIndex()
            nodes[at][1] = node.split().threshold()
            nodes[at][2] = add(node.leftChild())
            nodes[at][3] = add(node.rightChild())
        return at

    roots = [add(tree._java_obj.rootNode()) for tree in trees]
    feature, threshold, left, right, value = map(np.array, zip(*nodes, strict=True))
    whole = lambda x: x.astype(np.int64)
    return FlatTrees(np.array(roots), whole(feature), threshold, whole(left), whole(right), value, np.array(weights), depth)


def train(rows: DataFrame, trees: int = 20, depth: int = 4, seed: int = 7) -> FlatTrees:
    """Fit boosted trees to rows of ``features`` (array of double) and ``label`` (0 or 1).

    Rows without a label are left out. With one kind of label only, every
    score is that label; without labelled rows, every score is one half.
    """
    rows = rows.where("label is not null").select(
        array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")
    )
    rows = rows.persist()
    try:
        kinds = [r.label for r in rows.select("label").distinct().limit(3).collect()]
        if len(kinds) < 2:
            margin = {0.0: -20.0, 1.0: 20.0}.get(kinds[0], 0.0) if kinds else 0.0
            none = np.zeros(1, np.int64)
            return FlatTrees(none, none, np.zeros(1), none, none, np.array([margin]), np.ones(1), 0)
        fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=64, seed=seed).fit(rows)
    finally:
        rows.unpersist()
    return _flatten(fitted.trees, fitted.treeWeights, depth)
