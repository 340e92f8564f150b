"""Exact maximum inner product search over quantized vectors, using best-first search in M-trees.

Based on Ciaccia, Patella and Zezula, "M-tree: An Efficient Access Method for Similarity Search in
Metric Spaces" (1997), with the metric described in `regions`. The regions are the root's entries,
and each shard is a subtree, bulk-loaded into fixed-size pages. An entry stores its covering radius
and its distance to its page's routing object. With these, the triangle inequality prunes entries
before their distance to a query is computed, and subtrees before they are read.

Scores are exact integers. Floating point is used only for pruning, with a tolerance for rounding
error, so it never affects the results.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rivalgauge.llm.arrays import chunks, run_start_mask
from rivalgauge.llm.regions import (
    ROUNDING_TOLERANCE,
    RegionIndex,
    SearchStrategy,
    cosines_to_distances,
    safe_divisors,
    lift_to_unit_sphere,
)
from rivalgauge.llm.shards import BLOCK_SIZE, SHARD_SIZE, Arrays
from rivalgauge.llm.vectors import (
    SCALE,
    TopKAccumulator,
    integer_matrix,
    quantize_vectors,
    drop_excess_duplicates,
)
from rivalgauge.sources.folders import stored

PAGE_SIZE = 64

_NONE = -1
_LOWEST_SCORE = np.int64(-np.iinfo(np.int64).max)
_QUERY_BATCH_SIZE = 512


class MetricTree(NamedTuple):
    """An M-tree over `vectors`. The last four fields have a row per page and a column per entry.

    Page 0 is the root. An entry's object is a row index into `vectors`, or -1 for an unused slot.
    A routing entry points to a child page whose entire subtree lies within its covering radius;
    a leaf entry has no child.
    """

    ids: np.ndarray
    vectors: np.ndarray
    longest: float
    objects: np.ndarray
    children: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, page_size: int = PAGE_SIZE
    ) -> "MetricTree":
        """Bulk-load a tree top-down, following Ciaccia and Patella (1998)."""
        points, max_norm = lift_to_unit_sphere(vectors)
        queue, pages = [(0, np.arange(len(ids)))], []
        for parent, members in queue:
            objects, children, radii = members, [], []
            if len(members) > page_size:
                objects, groups, radii = zip(
                    *_partition_into_balls(points, members, page_size)
                )
                children = range(len(queue), len(queue) + len(groups))
                queue += zip(objects, groups)
            parent_distances = cosines_to_distances(
                points[list(objects)] @ points[parent]
            )
            pages.append((objects, children, radii, parent_distances))
        fields = [
            np.full((len(pages), page_size), fill) for fill in (_NONE, _NONE, 0.0, 0.0)
        ]
        for page_idx, page in enumerate(pages):
            for field, values in zip(fields, page):
                field[page_idx, : len(values)] = values
        return cls(ids, vectors, max_norm, *fields)

    def search(self, queries: pa.Table, k: int) -> tuple[pa.Table, int]:
        """Return the top `k` matches per query and the number of inner products computed.

        Each query has a priority queue of pages, keyed by a lower bound on their distance. All
        queries pop their nearest page in lockstep, and a query finishes when that page is farther
        away than its k-th best match.
        """
        top_k = TopKAccumulator(queries, k, _LOWEST_SCORE)
        query_vectors = integer_matrix(queries["vector"])
        scales = safe_divisors(np.linalg.norm(query_vectors, axis=1)) * self.longest
        queue = np.full((len(queries), len(self.objects)), np.inf)
        # Distance from each query to each queued page's routing object. The root has none.
        routing_dists = np.full(queue.shape, np.nan)
        queue[:, 0], active, num_computed = 0, np.arange(len(queries)), 0
        while len(active):
            pages = queue.argmin(axis=1)[active]
            search_radii = (
                cosines_to_distances(top_k.scores[active, -1] / scales[active])
                + ROUNDING_TOLERANCE
            )
            in_range = queue[active, pages] <= search_radii
            active = active[in_range]
            pages = pages[in_range]
            search_radii = search_radii[in_range]
            queue[active, pages] = np.inf

            min_dists = np.abs(
                routing_dists[active, pages][:, None] - self.parent_distances[pages]
            )
            is_pruned = min_dists - self.radii[pages] > search_radii[:, None]
            rows, slots = np.nonzero(~is_pruned & (self.objects[pages] != _NONE))
            query_indices = active[rows]
            entries = (pages[rows], slots)
            objects = self.objects[entries]
            children = self.children[entries]
            pairs = query_vectors.take(query_indices, axis=0), self.vectors.take(
                objects, axis=0
            )
            scores = np.einsum("ij,ij->i", *pairs, dtype=np.int64)
            num_computed += len(scores)

            is_leaf = children == _NONE
            is_routing = children != _NONE
            top_k.offer(
                query_indices[is_leaf], self.ids[objects[is_leaf]], scores[is_leaf]
            )
            queued = query_indices[is_routing], children[is_routing]
            routing_dists[queued] = cosines_to_distances(
                scores[is_routing] / scales[queued[0]]
            )
            queue[queued] = routing_dists[queued] - self.radii[entries][is_routing]
        return top_k.found(), num_computed


def _partition_into_balls(
    points: np.ndarray, members: np.ndarray, page_size: int
) -> Iterator[tuple[int, np.ndarray, float]]:
    """Split `members` into at most `page_size` groups, each with a routing object and a radius.

    Seeds are chosen by farthest-first traversal, and each member is assigned to its nearest seed.
    A group with more than half the members is split in two to keep the tree depth logarithmic.
    """
    subset = points[members]
    num_seeds = min(page_size - 1, math.ceil(2 * len(members) / page_size))
    max_cosines = np.full(len(members), -np.inf)
    nearest_seed = np.zeros(len(members), int)
    for seed in range(num_seeds):
        cosines = subset @ subset[max_cosines.argmin()]
        nearest_seed[cosines > max_cosines] = seed
        max_cosines = np.maximum(max_cosines, cosines)
    order = np.lexsort((max_cosines, nearest_seed))
    for cluster in np.split(
        order, np.flatnonzero(run_start_mask(nearest_seed[order]))[1:]
    ):
        for group in np.array_split(
            cluster, 2 if 2 * len(cluster) > len(members) else 1
        ):
            medoid = group[np.argmax(subset[group] @ subset[group].sum(axis=0))]
            yield members[medoid], members[group], cosines_to_distances(
                subset[group] @ subset[medoid]
            ).max()


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = SCALE,
    page_size: int = PAGE_SIZE,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the `k` vectors with the highest integer inner product for each query.

    Each component x is quantized to floor(`scale` * x). The output has `query_id`, a 1-based
    `rank`, the match's integer id and its `score`. Ties go to the smaller id, and the page, shard
    and block sizes do not affect results. A query never matches its own id or a vector of a
    different dimension, and returns fewer than `k` rows if there are too few candidates. Zero and
    empty vectors are included, with a score of 0.

    Rows are excluded if their id or vector is null, a component is null or non-finite, or their
    scaled norm is at least 2^31. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or page_size < 2:
        raise ValueError(
            "a search needs k of at least 1 and pages of at least 2 entries"
        )

    def prepare_vectors(df: DataFrame) -> DataFrame:
        renamed = df.select(col(id_column).cast("bigint"), vector_column).toDF(
            "id", "vector"
        )
        return stored(quantize_vectors(renamed, scale))

    def build_index(shard: pa.Table) -> Arrays:
        retained = drop_excess_duplicates(
            shard["id"].to_numpy(), integer_matrix(shard["vector"]), k
        )
        return MetricTree.of(*retained, page_size)._asdict()

    def search_index(index: Arrays, block: pa.Table) -> pa.Table:
        tree = MetricTree(**index)
        slices = chunks(len(block), _QUERY_BATCH_SIZE)
        return pa.concat_tables(tree.search(block[chunk], k)[0] for chunk in slices)

    strategy = SearchStrategy(
        build_index, search_index, "bigint", shard_size, block_size
    )
    matches = RegionIndex(prepare_vectors(vectors), strategy).best(
        prepare_vectors(queries), k, strategy
    )
    return matches.select("query_id", "rank", col("id").alias(id_column), "score")
