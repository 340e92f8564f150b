"""Utilities for validating embedding columns and converting them to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exists,
    floor,
    forall,
    lit,
    sqrt,
    transform,
)

from rivalgauge.llm.arrays import (
    chunks,
    distinct,
    from_list_array,
    offsets_to_run_ids,
    position_in_run,
    run_start_mask,
)
from rivalgauge.operators.groups import latest

SCALE = 256

# Integer vectors with a norm below this have inner products that fit into 63 bits.
_MAX_INTEGER_VECTOR_NORM = 2.0**31


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite component."""
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return coalesce(
        is_finite & exists(vector, lambda component: component != 0), lit(False)
    )


def l2_norm(vector: Column) -> Column:
    """Return the L2 norm in double precision, or null if the vector or any component is null."""
    doubles = vector.cast("array<double>")
    return sqrt(aggregate(doubles, lit(0.0), lambda acc, x: acc + x * x))


def quantize_vectors(df: DataFrame, scale: float = SCALE) -> DataFrame:
    """Quantize (`id`, `vector`) rows by mapping each component x to floor(`scale` * x).

    Drops rows with a null id or vector, or with a null or non-finite component. Also drops rows
    whose scaled norm reaches 2^31, as their scores could overflow a 64-bit integer. Deduplicates
    by id, keeping the row with the greatest vector.
    """
    vector = col("vector").cast("array<double>")
    is_in_range = l2_norm(vector) * scale < _MAX_INTEGER_VECTOR_NORM
    deduplicated = latest(
        df.filter(col("id").isNotNull() & is_in_range), ["id"], ["vector"]
    )
    return deduplicated.withColumn(
        "vector", transform(vector, lambda value: floor(value * scale))
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Stack one or more vectors of equal dimension as matrix rows, in float64 by default."""
    return pc.list_flatten(vectors).to_numpy().astype(dtype).reshape(len(vectors), -1)


def smallest_int_dtype(max_abs: int) -> np.dtype:
    """Return the smallest signed dtype that holds every integer up to magnitude `max_abs`."""
    return np.min_scalar_type(-int(max_abs) - 1)


def integer_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more integer vectors of equal dimension, in the smallest dtype that fits."""
    matrix = as_matrix(vectors, np.int64)
    return matrix.astype(smallest_int_dtype(np.abs(matrix).max(initial=0)))


def padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncating or zero-padding each to `width` components."""
    values, offsets = from_list_array(vectors)
    rows = offsets_to_run_ids(offsets)
    matrix = np.zeros((len(vectors), width))
    columns = np.arange(len(values)) - offsets[rows]
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit norm, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows.

    Unlike in a matrix product, rounding depends only on the two vectors, so duplicate vectors get
    identical scores.
    """
    dots = np.empty(len(left_rows), left.dtype)
    for chunk in chunks(len(dots), max(1, (1 << 16) // left.shape[1])):
        products = left.take(left_rows[chunk], axis=0)
        products *= right.take(right_rows[chunk], axis=0)
        dots[chunk] = products.sum(axis=1)
    return dots


def drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `k` + 1 smallest ids per distinct vector; no others can be in a query's top `k`."""
    order = np.lexsort((ids, *vectors.T))
    is_run_start = np.append(
        True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)
    )
    keep_indices = np.sort(order[position_in_run(is_run_start) <= k])
    return ids[keep_indices], vectors[keep_indices]


class TopKAccumulator:
    """Running top `k` candidates per query, ordered by descending score and then ascending id.

    Queries have an `id` column and an optional `floor`, the minimum score a candidate must reach.
    """

    def __init__(self, queries: pa.Table, k: int, min_score: np.number) -> None:
        self.query_ids = queries["id"].to_numpy()
        self.scores = np.full((len(queries), k), min_score)
        if "floor" in queries.column_names:
            self.scores[:] = queries["floor"].fill_null(min_score).to_numpy()[:, None]
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.vacant = np.ones(self.scores.shape, bool)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge one candidate per row index in `queries` into the top k, skipping self-matches."""
        is_eligible = (scores >= self.scores[queries, -1]) & (
            ids != self.query_ids[queries]
        )
        affected_rows = distinct(queries[is_eligible])
        k = self.scores.shape[1]
        query_rows = np.append(np.repeat(affected_rows, k), queries[is_eligible])
        ids = np.append(self.ids[affected_rows], ids[is_eligible])
        scores = np.append(self.scores[affected_rows], scores[is_eligible])
        vacant = np.append(
            self.vacant[affected_rows], np.zeros(is_eligible.sum(), bool)
        )
        order = np.lexsort((ids, -scores, vacant, query_rows))
        order = order[position_in_run(run_start_mask(query_rows[order])) < k].reshape(
            -1, k
        )
        self.ids[affected_rows], self.scores[affected_rows] = ids[order], scores[order]
        self.vacant[affected_rows] = vacant[order]

    def found(self) -> pa.Table:
        """Return the `query_id`, `id` and `score` of every retained candidate."""
        rows, slots = np.nonzero(~self.vacant)
        columns = [
            self.query_ids[rows],
            self.ids[rows, slots],
            self.scores[rows, slots],
        ]
        return pa.table(columns, ["query_id", "id", "score"])
