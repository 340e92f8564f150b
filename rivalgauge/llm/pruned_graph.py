"""Per-shard nearest-neighbour graph over unit vectors, with robust pruning and greedy search.

Based on Subramanya et al., "DiskANN" (2019). Queries traverse the graph in batches, as flat arrays
of (query, node) pairs, so the search is vectorized with NumPy.
"""

import numpy as np

from rivalgauge.llm.arrays import (
    chunks,
    distinct,
    position_in_run,
    concat_ranges,
    run_start_mask,
)
from rivalgauge.llm.vectors import paired_dot_products, normalize_rows

QUERY_BATCH_SIZE = 64

_NUM_MEDOIDS = 8
_CLUSTERING_PASSES = 6
_BUILDING_PASSES = 2


def fit_spherical_kmeans(
    vectors: np.ndarray, n_clusters: int, merge_from: float
) -> np.ndarray:
    """Return up to `n_clusters` centroids from a few iterations of spherical k-means.

    Centroids with a cosine similarity of at least `merge_from` are merged, so a dense group of
    duplicates is not split across clusters.
    """
    centroids = vectors[np.random.default_rng(0).permutation(len(vectors))[:n_clusters]]
    for _ in range(_CLUSTERING_PASSES):
        centroids = centroids[
            ~np.triu(centroids @ centroids.T >= merge_from, 1).any(axis=0)
        ]
        sums = np.zeros_like(centroids)
        for chunk in chunks(len(vectors), 1024):
            np.add.at(
                sums, np.argmax(vectors[chunk] @ centroids.T, axis=1), vectors[chunk]
            )
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
    return centroids


class Graph:
    """Undirected neighbour graph. A ring through all nodes guarantees connectivity."""

    def __init__(
        self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        self.vectors = vectors.astype(np.float32)
        n_nodes = len(vectors)
        sources = np.append(sources, np.arange(n_nodes))
        targets = np.append(targets, np.roll(np.arange(n_nodes), 1))
        edges = distinct(
            np.append(sources * n_nodes + targets, targets * n_nodes + sources)
        )
        self._targets = edges % n_nodes
        self._offsets = np.searchsorted(edges, np.arange(n_nodes + 1) * n_nodes)
        centroids = fit_spherical_kmeans(self.vectors, _NUM_MEDOIDS, merge_from=1)
        self._medoids = distinct(np.argmax(centroids @ self.vectors.T, axis=1))

    def search(
        self,
        queries: np.ndarray,
        seeds: tuple[np.ndarray, np.ndarray],
        beam_width: int,
        threshold: float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a greedy beam search and return (query, node) pairs, nearest first per query.

        Each query starts at the medoids and its `seeds`, and expands its `beam_width` nearest
        nodes until they converge. The beam grows to keep every node with a cosine similarity of at
        least `threshold`, so range searches are not truncated by the beam width.
        """
        queries = queries.astype(np.float32)
        n_nodes = len(self.vectors)
        entry_points = np.arange(len(queries))[:, None] * n_nodes + self._medoids
        frontier = np.append(entry_points, seeds[0] * n_nodes + seeds[1])
        visited = np.zeros(len(queries) * n_nodes, bool)
        cutoffs = np.full(len(queries), -np.inf, np.float32)
        pairs = np.empty(0, np.int64)
        cosines = np.empty(0, np.float32)
        while len(frontier := distinct(frontier[~visited[frontier]])):
            visited[frontier] = True
            query, node = np.divmod(frontier, n_nodes)
            scores = paired_dot_products(queries, query, self.vectors, node)
            accept = (scores > cutoffs[query]) | (scores >= threshold)
            n_previous = len(pairs)
            pairs = np.append(pairs, frontier[accept])
            cosines = np.append(cosines, scores[accept])
            order = np.argsort(4.0 * (pairs // n_nodes) - cosines, kind="stable")
            pairs, cosines = pairs[order], cosines[order]
            rank = position_in_run(run_start_mask(pairs // n_nodes))
            cutoffs[pairs[rank == beam_width - 1] // n_nodes] = cosines[
                rank == beam_width - 1
            ]
            in_beam = (rank < beam_width) | (cosines >= threshold)
            query, node = np.divmod(pairs[in_beam & (order >= n_previous)], n_nodes)
            pairs, cosines = pairs[in_beam], cosines[in_beam]
            degrees = self._offsets[node + 1] - self._offsets[node]
            neighbours = self._targets[concat_ranges(self._offsets[node], degrees)]
            frontier = np.repeat(query * n_nodes, degrees) + neighbours
        return np.divmod(pairs, n_nodes)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Return a mask selecting up to `degree` of each node's `candidates`, given nearest first.

    A candidate is pruned if a selected neighbour is `alpha` times closer to it than the node is.
    """
    cand_vecs = vectors[candidates]
    node_dists = 1 - np.einsum("nd,ncd->nc", vectors[nodes], cand_vecs)
    occludes = (
        alpha**2 * (1 - cand_vecs @ cand_vecs.transpose(0, 2, 1))
        <= node_dists[:, None, :]
    )
    is_eligible = candidates != nodes[:, None]
    selected = np.zeros(candidates.shape, bool)
    remaining_degree = np.full(len(nodes), degree)
    for rank in range(candidates.shape[1]):
        selected[:, rank] = is_eligible[:, rank] & (remaining_degree > 0)
        remaining_degree -= selected[:, rank]
        is_eligible &= ~(selected[:, rank, None] & occludes[:, rank])
    return selected


def build_edges(
    vectors: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over `vectors` and return its edges as (sources, targets), sorted by source.

    Starting from a random graph, each pass searches for every node's vector and prunes the results.
    """
    nodes = np.arange(len(vectors))
    sources = np.repeat(nodes, degree)
    targets = np.random.default_rng(0).integers(len(nodes), size=len(sources))
    for _ in range(_BUILDING_PASSES):
        graph = Graph(vectors, sources, targets)
        edges = []
        for chunk in chunks(len(nodes), QUERY_BATCH_SIZE):
            batch = nodes[chunk]
            _, neighbours = graph.search(
                vectors[chunk], (batch - chunk.start, batch), 2 * degree
            )
            candidates = neighbours.reshape(len(batch), -1)
            selected = robust_prune(graph.vectors, batch, candidates, degree, alpha)
            edges.append(
                np.stack([np.repeat(batch, selected.sum(axis=1)), candidates[selected]])
            )
        sources, targets = np.concatenate(edges, axis=1)
    return sources, targets
