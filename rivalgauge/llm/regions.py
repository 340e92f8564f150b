"""The top level of a metric index for the largest inner products, over any index per shard.

Vectors are divided by the greatest length among them, and one more coordinate brings them all to
length 1. For a query of length 1, the largest inner product is then the smallest Euclidean
distance, for which the triangle inequality holds.

A few vectors are drawn as pivots, and every vector joins the region of the nearest. A query first
searches its own region. The worst of its best there is a score to beat, and it goes on only to the
regions that may hold such a score. The pivots are all that passes through the driver.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, explode, lit, xxhash64

from rivalgauge.llm.arrays import to_list_array, chunks, lengths_to_offsets
from rivalgauge.llm.shards import (
    Arrays,
    balanced_shard_size,
    index_shards,
    visit_shards,
)
from rivalgauge.llm.vectors import padded_matrix, l2_norm
from rivalgauge.operators.groups import top_rows
from rivalgauge.sources.folders import stored

MAX_REGIONS = 1024

# Distances lie between 0 and 2, and rounding changes none by as much as this.
ROUNDING_TOLERANCE = 1e-6

_VECTOR_BATCH_SIZE = 1024


class SearchStrategy(NamedTuple):
    """How shards are indexed and searched.

    `build` indexes a shard. `search` takes an index and a block of queries, each with the `floor`
    that a score must reach, if any, and gives `query_id`, `id` and `score` of each one's best.
    A region is skipped if `factor` times its least possible distance exceeds that of the floor.
    """

    build: Callable[[pa.Table], Arrays]
    search: Callable[[Arrays, pa.Table], pa.Table]
    score_type: str
    shard_size: int
    block_size: int
    factor: float = 1.0


def cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    """The distances between points of length 1 that have these inner products."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def safe_divisors(lengths: np.ndarray) -> np.ndarray:
    """The lengths with 1 for 0, so that a zero query is equally far from everything."""
    return np.where(lengths > 0, lengths, 1)


def _last_coordinates(lengths: np.ndarray, longest: float) -> np.ndarray:
    return np.sqrt(np.maximum(1 - (lengths / longest) ** 2, 0))


def lift_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors as points of length 1, and the length by which they were divided."""
    lengths = np.linalg.norm(vectors, axis=1)
    longest = lengths.max() or 1.0
    return (
        np.column_stack([vectors / longest, _last_coordinates(lengths, longest)]),
        longest,
    )


class _Pivots:
    """The vectors around which the regions lie. Shorter ones are read as padded with zeros."""

    def __init__(self, drawn: pa.Array, longest: float) -> None:
        self.longest = longest
        self.width = int(drawn.value_lengths().to_numpy().max())
        self.vectors = np.unique(padded_matrix(drawn, self.width), axis=0) / longest
        self.lasts = _last_coordinates(np.linalg.norm(self.vectors, axis=1), 1)

    def home(self) -> Column:
        """A point's `region`, and its `distance` from that region's pivot."""

        def nearest(vectors: np.ndarray, lengths: np.ndarray) -> pa.Array:
            lasts = np.outer(_last_coordinates(lengths, self.longest), self.lasts)
            apart = cosines_to_distances(
                vectors / self.longest @ self.vectors.T + lasts
            )
            columns = apart.argmin(axis=1).astype(np.int32), apart.min(axis=1)
            return pa.StructArray.from_arrays(columns, ["region", "distance"])

        return self._applied(nearest, "region int, distance double", "length")

    def regions(self, radii: np.ndarray, factor: float, floor: Column | None) -> Column:
        """A query's own region or, given a `floor`, all others that may hold such a score."""

        def choose(
            vectors: np.ndarray, lengths: np.ndarray, *floors: np.ndarray
        ) -> pa.Array:
            apart = cosines_to_distances(
                vectors / safe_divisors(lengths)[:, None] @ self.vectors.T
            )
            chosen = np.arange(len(radii)) == apart.argmin(axis=1, keepdims=True)
            if floors:
                reach = cosines_to_distances(
                    floors[0] / safe_divisors(lengths) / self.longest
                )[:, None]
                # A point lies within its region's radius, and no nearer to any other pivot.
                least = np.maximum(
                    apart - radii, (apart - apart.min(axis=1, keepdims=True)) / 2
                )
                chosen = ~chosen & (factor * (least - ROUNDING_TOLERANCE) <= reach)
            return to_list_array(
                np.nonzero(chosen)[1].astype(np.int32),
                lengths_to_offsets(chosen.sum(axis=1)),
            )

        lowest = (
            [] if floor is None else [coalesce(floor.cast("double"), lit(-math.inf))]
        )
        return self._applied(choose, "array<int>", "length", *lowest)

    def _applied(
        self, function: Callable, result: str, *numbers: Column | str
    ) -> Column:
        @arrow_udf(result)
        def compare_with_pivots(*columns: pa.Array) -> pa.Array:
            vectors = columns[0]
            rest = [column.to_numpy() for column in columns[1:]]
            answers = [
                function(
                    padded_matrix(vectors[part], self.width),
                    *(each[part] for each in rest),
                )
                for part in chunks(len(vectors), _VECTOR_BATCH_SIZE)
            ]
            return pa.concat_arrays(answers)

        return compare_with_pivots("vector", *numbers)


class RegionIndex:
    """Rows of a distinct `id` and a `vector`, indexed once for any number of searches."""

    def __init__(self, points: DataFrame, how: SearchStrategy) -> None:
        points = _with_dimensions_and_norm(points)
        count, longest = points.agg(F.count("*"), F.max("length")).first()
        size = balanced_shard_size(points, count, how.shard_size)
        regions = min(math.ceil(count / size), MAX_REGIONS)
        drawn = points.orderBy(xxhash64("id"), "id").limit(regions).toArrow()["vector"]
        self._pivots = _Pivots(
            drawn.combine_chunks() if count else pa.array([[0.0]]), longest or 1
        )
        placed = points.withColumn("home", self._pivots.home())
        placed = stored(placed.select("id", "vector", "dimensions", "home.*"))
        self._radii = np.zeros(len(self._pivots.vectors))
        for region, radius in placed.groupBy("region").agg(F.max("distance")).collect():
            self._radii[region] = radius
        self._shards = index_shards(placed, how.build, size)

    def visits(
        self, queries: DataFrame, factor: float, floor: Column | None = None
    ) -> DataFrame:
        """A row per query for its own `region` or, given a `floor`, for each other hopeful one."""
        regions = self._pivots.regions(self._radii, factor, floor)
        routed = stored(
            _with_dimensions_and_norm(queries).withColumn("region", regions)
        )
        return routed.withColumn("region", explode("region"))

    def best(self, queries: DataFrame, k: int, how: SearchStrategy) -> DataFrame:
        """Each query's best `k` by `score` and then by smaller `id`, with their `rank`."""

        def searched(visits: DataFrame) -> DataFrame:
            schema = f"query_id bigint, id bigint, score {how.score_type}"
            return visit_shards(
                self._shards, visits, how.search, schema, how.block_size
            )

        def merged(found: DataFrame) -> DataFrame:
            return top_rows(found, ["query_id"], [desc("score"), "id"], k)

        unbounded = queries.withColumn("floor", lit(None).cast(how.score_type))
        at_home = stored(merged(searched(self.visits(unbounded, how.factor))))
        floors = (
            at_home.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        onward = self.visits(
            queries.join(floors, "id", "left"), how.factor, col("floor")
        )
        return merged(at_home.drop("rank").union(searched(onward)))


def _with_dimensions_and_norm(rows: DataFrame) -> DataFrame:
    vector = col("vector")
    return rows.withColumns({"dimensions": F.size(vector), "length": l2_norm(vector)})
