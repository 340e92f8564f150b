"""Sharded vector search with bounded task sizes.

Vectors and queries each have a `region`, and a query is compared with vectors of the same dimension
in the regions it probes. Within a region, vectors are hash-partitioned by id into shards and
queries into blocks, so a frequent label or a group of duplicates cannot skew a task. Each shard is
indexed once, and the index is checkpointed to shared storage for all blocks and later searches.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from rivalgauge.operators.groups import join_summary, with_rank
from rivalgauge.session import checkpoint

SHARD_SIZE = 32_768
BLOCK_SIZE = 65_536
MERGED_SHARD_BYTES = 16 << 20

Arrays = Mapping[str, np.ndarray]

# Cap on vector components per shard or block, so higher dimensions mean fewer rows in each.
_MAX_COMPONENTS = 1 << 22
_REGION_KEYS = ["dimensions", "region"]
_TILE_KEYS = [*_REGION_KEYS, "shard", "block"]


def balanced_shard_size(points: DataFrame, n_points: int, shard_size: int) -> int:
    """Return a shard size that spreads `n_points` across all cores, capped at `shard_size`."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    return max(1, min(shard_size, math.ceil(n_points / cores)))


def _count_partitions(df: DataFrame, size: int, alias: str) -> DataFrame:
    max_rows = least(lit(size), lit(_MAX_COMPONENTS) / greatest("dimensions", lit(1)))
    return df.groupBy(_REGION_KEYS).agg(
        ceil(count("*") / max_rows).cast("int").alias(alias)
    )


def _hash_partition_id(count_column: str) -> Column:
    return pmod(xxhash64("id"), count_column).cast("int")


def _explode_partition_ids(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))


def index_shards(
    points: DataFrame, build: Callable[[pa.Table], Arrays], shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return one row per shard, with the `index` that `build` creates from its `id`-sorted points.

    `points` must have `id`, `dimensions` and `region` columns.
    """
    group_keys = [*_REGION_KEYS, "shard", "shards"]

    def build_index(shard: pa.Table) -> pa.Table:
        buffer = BytesIO()
        np.savez(buffer, **build(shard.sort_by("id")))
        return shard.select(group_keys)[:1].append_column(
            "index", [[buffer.getvalue()]]
        )

    with_counts = join_summary(
        points, _count_partitions(points, shard_size, "shards"), _REGION_KEYS
    )
    schema = "dimensions int, region int, shard int, shards int, index binary"
    by_shard = with_counts.withColumn("shard", _hash_partition_id("shards")).groupBy(
        group_keys
    )
    return checkpoint(by_shard.applyInArrow(build_index, schema))


def compact_shards(
    shards: DataFrame,
    merge: Callable[[Sequence[Arrays]], Arrays],
    target_bytes: int = MERGED_SHARD_BYTES,
) -> tuple[DataFrame, int]:
    """Compact shards for exhaustive search, returning the merged shards and their region count.

    Shards are assigned round-robin, regardless of region, to groups of about `target_bytes`, or to
    one group per core if that gives more. `merge` combines each group into a single index with its
    own region.
    """
    n_shards, total_bytes = shards.agg(count("*"), F.sum(octet_length("index"))).first()
    cores = shards.sparkSession.sparkContext.defaultParallelism
    n_regions = (
        min(n_shards, max(cores, math.ceil(total_bytes / target_bytes)))
        if n_shards
        else 1
    )
    join_keys = [*_REGION_KEYS, "shard"]
    group_keys = [*_REGION_KEYS, "shard", "shards"]

    def merge_indexes(group: pa.Table) -> pa.Table:
        blobs = group["index"].to_pylist()
        buffer = BytesIO()
        np.savez(buffer, **merge([dict(np.load(BytesIO(blob))) for blob in blobs]))
        return group.select(group_keys)[:1].append_column(
            "index", [[buffer.getvalue()]]
        )

    ranked = with_rank(shards.select(join_keys), ["dimensions"], ["region", "shard"])
    assignment = {"region": col("rank") % n_regions, "shard": lit(0), "shards": lit(1)}
    grouped = shards.join(ranked, join_keys).withColumns(assignment).groupBy(group_keys)
    return checkpoint(grouped.applyInArrow(merge_indexes, shards.schema)), n_regions


def visit_shards(
    shards: DataFrame,
    visits: DataFrame,
    search: Callable[[Arrays, pa.Table], pa.Table],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Run `search` on every (shard index, query block) pair in each region and return all results.

    `visits` holds the queries, with `id`, `dimensions` and `region` columns, and is scanned three
    times.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        index = tile["index"].drop_null()
        block = tile.filter(tile["index"].is_null())
        # Hash partitioning can leave a shard or block empty.
        if not (len(index) and len(block)):
            return pa.table({})
        return search(dict(np.load(BytesIO(index[0].as_py()))), block)

    block_counts = _count_partitions(visits, block_size, "blocks")
    counts = block_counts.join(
        shards.select(*_REGION_KEYS, "shards").distinct(), _REGION_KEYS
    )
    indexes = join_summary(shards, block_counts, _REGION_KEYS).withColumn(
        "block", _explode_partition_ids("blocks")
    )
    queries = join_summary(visits, counts, _REGION_KEYS).withColumn(
        "block", _hash_partition_id("blocks")
    )
    queries = queries.withColumn("shard", _explode_partition_ids("shards"))
    tiles = indexes.unionByName(queries, allowMissingColumns=True)
    return tiles.groupBy(_TILE_KEYS).applyInArrow(search_tile, schema)
