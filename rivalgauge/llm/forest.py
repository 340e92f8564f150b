"""A small array-backed random forest that tasks can evaluate inline while reading texts.

Spark ML's random forest scores DataFrame rows, so its predictions would have to be joined back to
the texts, which would shuffle the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomForest:
    """A binary classifier that stores the nodes of all its trees in parallel arrays.

    A row goes `left` if its `feature` is at most `threshold`. Both children of a leaf point to the
    leaf itself. `share` is the fraction of positive training examples at each node.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.share[nodes].mean(axis=1)


def _find_best_split(features: np.ndarray, labels: np.ndarray) -> tuple[int, float]:
    """Return the column index and threshold that minimize Gini impurity."""
    order = np.argsort(features, axis=0)
    values = np.take_along_axis(features, order, axis=0)
    positives = np.cumsum(labels[order], axis=0)
    sizes = np.arange(1, len(labels))[:, None]
    left = positives[:-1]
    right = positives[-1] - positives[:-1]
    impurity = left * (1 - left / sizes) + right * (1 - right / sizes[::-1])
    impurity[values[:-1] == values[1:]] = np.inf
    split, column = np.unravel_index(np.argmin(impurity), impurity.shape)
    return column, values[split : split + 2, column].mean()


def fit_forest(
    features: np.ndarray, labels: np.ndarray, num_trees: int = 48, max_depth: int = 14
) -> RandomForest:
    """Fit a random forest with a bootstrap sample per tree and a random feature subset per node."""
    rng = np.random.default_rng(0)
    max_features = math.ceil(math.sqrt(features.shape[1]))
    nodes: list[tuple] = []

    def build_tree(sample: np.ndarray, remaining_depth: int) -> int:
        node = len(nodes)
        positive_rate = labels[sample].mean()
        nodes.append((0, 0.0, node, node, positive_rate))
        non_constant = np.flatnonzero(np.ptp(features[sample], axis=0) > 1e-9)
        if remaining_depth and 0 < positive_rate < 1 and len(non_constant):
            candidates = rng.permutation(non_constant)[:max_features]
            column, threshold = _find_best_split(
                features[np.ix_(sample, candidates)], labels[sample]
            )
            goes_left = features[sample, candidates[column]] <= threshold
            if not goes_left.all():
                children = [
                    build_tree(sample[mask], remaining_depth - 1)
                    for mask in (goes_left, ~goes_left)
                ]
                nodes[node] = (candidates[column], threshold, *children, positive_rate)
        return node

    roots = [
        build_tree(rng.integers(len(features), size=len(features)), max_depth)
        for _ in range(num_trees)
    ]
    return RandomForest(np.array(roots), *map(np.array, zip(*nodes)), max_depth)
