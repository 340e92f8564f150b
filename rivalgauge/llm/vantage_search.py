"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

The trees use the metric described in `regions`. Vectors are first partitioned by a few top-level
vantage points, so that a query can prune whole shards. Each shard's tree is built once and then
searched with blocks of queries. Only a shard's top candidates per query are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, desc, lit, size, xxhash64

from rivalgauge.llm.arrays import chunks
from rivalgauge.llm.regions import (
    ROUNDING_TOLERANCE,
    RegionIndex,
    SearchStrategy,
    cosines_to_distances,
    lift_to_unit_sphere,
)
from rivalgauge.llm.shards import BLOCK_SIZE, SHARD_SIZE, Arrays
from rivalgauge.llm.vectors import (
    TopKAccumulator,
    as_matrix,
    is_valid_vector,
    paired_dot_products,
    drop_excess_duplicates,
)
from rivalgauge.operators.groups import top_rows
from rivalgauge.sources.folders import stored

_FOUND = "query_id bigint, id bigint, score double"
_QUERIES_AT_ONCE = 4096


@dataclass(frozen=True)
class TreeSearchConfig:
    """Search accuracy settings and per-task size limits.

    A subtree is pruned if `factor` times its distance lower bound exceeds the distance to the worst
    neighbour so far: 1 is exact, and higher is faster. A sample of `audit_queries` queries is also
    searched by brute force. If recall on that sample is below `min_recall`, the same trees are
    searched again with factor 1.
    """

    factor: float = 1.25
    leaf_size: int = 128
    shard_size: int = SHARD_SIZE
    block_size: int = BLOCK_SIZE
    audit_queries: int = 256
    min_recall: float = 0.95


class _NeighbourAccumulator(TopKAccumulator):
    """Running top-k candidates for queries that have a `vector` column."""

    def __init__(self, queries: pa.Table, k: int) -> None:
        super().__init__(queries, k, np.float64(-np.inf))
        self.vectors = as_matrix(queries["vector"])
        self.lengths = np.linalg.norm(self.vectors, axis=1)

    def consider(
        self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score all candidates against the queries at these row indices and update their top k."""
        tolerance = (
            ROUNDING_TOLERANCE
            * self.lengths[queries]
            * np.linalg.norm(vectors, axis=1).max()
        )
        is_eligible = (
            self.vectors[queries] @ vectors.T
            >= (self.scores[queries, -1] - tolerance)[:, None]
        )
        rows, columns = np.nonzero(is_eligible)
        rows = queries[rows]
        self.offer(
            rows,
            ids[columns],
            paired_dot_products(self.vectors, rows, vectors, columns),
        )


class VantageTree(NamedTuple):
    """A balanced vantage-point tree over `vectors`, which are stored in leaf order.

    Node n has children 2n and 2n + 1. The first half of its vectors lies within `radii[n]` of
    `vantages[n]`, and the second half lies at least that far away.
    """

    ids: np.ndarray
    vectors: np.ndarray
    longest: float
    leaf_size: int
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> "VantageTree":
        """Build a tree by median-distance splits, with at most `leaf_size` vectors per leaf."""
        (points, max_norm), order = lift_to_unit_sphere(
            vectors.astype(np.float64)
        ), np.arange(len(ids))
        num_nodes = 2 * len(ids) // leaf_size + 2
        vantages = np.zeros((num_nodes, points.shape[1]))
        radii = np.zeros(num_nodes)
        queue = [(1, order)]
        for node, rows in queue:
            if len(rows) > leaf_size:
                node_points, middle = points[rows], len(rows) // 2
                # An outlying vantage point gives the widest spread of distances.
                vantages[node] = node_points[np.argmin(node_points @ node_points[0])]
                distances = cosines_to_distances(node_points @ vantages[node])
                nearest_first = np.argsort(distances, kind="stable")
                rows[:], radii[node] = (
                    rows[nearest_first],
                    distances[nearest_first[middle - 1]],
                )
                queue += (2 * node, rows[:middle]), (2 * node + 1, rows[middle:])
        return cls(ids[order], vectors[order], max_norm, leaf_size, vantages, radii)

    def search(self, queries: pa.Table, k: int, factor: float) -> tuple[pa.Table, int]:
        """Return each query's top `k` neighbours and the number of candidates scored."""
        top_k = _NeighbourAccumulator(queries, k)
        query_points = np.column_stack(
            [top_k.vectors / top_k.lengths[:, None], np.zeros(len(queries))]
        )

        def visit(
            node: int,
            span: range,
            rows: np.ndarray,
            bounds: np.ndarray,
            first_pass: bool,
        ) -> int:
            """Search a subtree and return the number of candidates scored.

            `bounds` are lower bounds on each query's distance to the subtree, or -1 along the path
            to the query's own leaf.
            """
            if first_pass:
                should_visit = bounds < 0
            else:
                kth_distances = cosines_to_distances(
                    top_k.scores[rows, -1] / (top_k.lengths[rows] * self.longest)
                )
                should_visit = factor * (bounds - ROUNDING_TOLERANCE) <= kth_distances
            rows = rows[should_visit]
            bounds = bounds[should_visit]
            if not len(rows):
                return 0
            if len(span) <= self.leaf_size:
                rows = rows if first_pass else rows[bounds >= 0]
                leaf = slice(span.start, span.stop)
                top_k.consider(
                    rows, self.ids[leaf], self.vectors[leaf].astype(np.float64)
                )
                return len(rows) * len(span)
            margins = (
                cosines_to_distances(query_points[rows] @ self.vantages[node])
                - self.radii[node]
            )
            far_bounds = np.maximum(bounds, np.abs(margins))
            middle = len(span) // 2
            inner_bounds, outer_bounds = np.where(
                margins > 0, [far_bounds, bounds], [bounds, far_bounds]
            )
            inner_count = visit(2 * node, span[:middle], rows, inner_bounds, first_pass)
            return inner_count + visit(
                2 * node + 1, span[middle:], rows, outer_bounds, first_pass
            )

        root_args = (
            1,
            range(len(self.ids)),
            np.arange(len(queries)),
            np.full(len(queries), -1.0),
        )
        # Search each query's own leaf first to get a distance threshold for pruning the others.
        num_scored = visit(*root_args, True) + visit(*root_args, False)
        return top_k.found(), num_scored


def _in_trees(k: int, how: TreeSearchConfig, factor: float) -> SearchStrategy:
    def build(shard: pa.Table) -> Arrays:
        vectors = pc.list_flatten(shard["vector"]).to_numpy().reshape(len(shard), -1)
        candidates = drop_excess_duplicates(shard["id"].to_numpy(), vectors, k)
        return VantageTree.of(*candidates, how.leaf_size)._asdict()

    def search(index: Arrays, block: pa.Table) -> pa.Table:
        tree = VantageTree(**index)
        batches = chunks(len(block), _QUERIES_AT_ONCE)
        return pa.concat_tables(
            tree.search(block[batch], k, factor)[0] for batch in batches
        )

    return SearchStrategy(
        build, search, "double", how.shard_size, how.block_size, factor
    )


def _brute_force_neighbours(points: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact neighbours of a small set of queries in one scan of all points."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k_by_dimensions = {
            dimensions: _NeighbourAccumulator(
                queries.filter(pc.field("dimensions") == dimensions), k
            )
            for dimensions in queries["dimensions"].unique().to_pylist()
        }
        for batch in batches:
            for dimensions, top_k in top_k_by_dimensions.items():
                rows = batch.filter(pc.equal(batch["dimensions"], dimensions))
                for chunk in chunks(len(rows), 256):
                    ids = rows["id"][chunk].to_numpy()
                    vectors = as_matrix(rows["vector"][chunk])
                    top_k.consider(np.arange(len(top_k.query_ids)), ids, vectors)
        for top_k in top_k_by_dimensions.values():
            yield from top_k.found().to_batches()

    return top_rows(
        points.mapInArrow(scan_partition, _FOUND),
        ["query_id"],
        [desc("score"), "id"],
        k,
    )


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    hits = results.select("query_id", "id", lit(1.0).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "id"], "left").fillna({"hit": 0.0})
    return joined.agg(coalesce(avg("hit"), lit(1.0))).first()[0]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    how: TreeSearchConfig = TreeSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the approximate top `k` vectors by inner product for each of the `queries`.

    Returns `query_id`, a 1-based `rank`, the neighbour's integer id, its exact `score` in double
    precision, and the search's `audited_recall`. Ties go to the smaller id. A query never matches
    its own id or a vector of another dimension, and gets fewer rows if there are fewer candidates.

    Rows are dropped if their id is null, or their vector is null or zero or has a null or
    non-finite component. Inputs are deduplicated and other columns are ignored. If either input is
    empty, so is the result.
    """
    if how.factor < 1:
        raise ValueError("the pruning factor must be at least 1")

    def prepare_vectors(df: DataFrame) -> DataFrame:
        renamed = df.select(col(id_column).cast("bigint"), vector_column).toDF(
            "id", "vector"
        )
        valid = renamed.filter(col("id").isNotNull() & is_valid_vector(col("vector")))
        return stored(valid.distinct().withColumn("dimensions", size("vector")))

    points = prepare_vectors(vectors)
    valid_queries = prepare_vectors(queries)
    sample = (
        valid_queries.orderBy(xxhash64("id"), "id").limit(how.audit_queries).toArrow()
    )
    ground_truth = _brute_force_neighbours(points, sample, k)
    strategy = _in_trees(k, how, how.factor)
    index = RegionIndex(points, strategy)
    results = stored(index.best(valid_queries, k, strategy))
    recall = _compute_recall(results, ground_truth)
    if recall < how.min_recall:
        results = stored(index.best(valid_queries, k, _in_trees(k, how, factor=1)))
        recall = _compute_recall(results, ground_truth)
    neighbour_id = col("id").alias(id_column)
    return results.select(
        "query_id", "rank", neighbour_id, "score", lit(recall).alias("audited_recall")
    )
