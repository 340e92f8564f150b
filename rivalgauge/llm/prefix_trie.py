"""Build a prefix trie of conversation turns and compute the savings from prefix sharing.

Turns are dictionary-encoded by their SHA-256 digests, so no text is shuffled. The conversations,
now paths of integer symbols, are range-sorted and split into shards of bounded size. A common
prefix or a large group of duplicates therefore spans many shards. Each shard is loaded into a
ternary search tree, which is traversed to aggregate per-node statistics.

Only nodes on a shard's first or last path can have member conversations in other shards. These
boundary nodes are merged by aggregation; all other nodes' statistics are final within their shard.

Very long conversations are also split, so no task holds one in full. Each bounded-length path goes
into the subtrie rooted at the node where it starts, and each subtrie's leaf count and savings are
propagated to its ancestors.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    desc,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from rivalgauge.functions.measures import or_zero
from rivalgauge.llm.arrays import weighted_chunks
from rivalgauge.llm.ternary_tree import ROOT, TernaryTree
from rivalgauge.operators.groups import join_summary, with_rank
from rivalgauge.sources.folders import stored

SHARD_TURNS = 65_536
PATH_TURNS = 4096

_EMPTY_SHA256 = hashlib.sha256().hexdigest()
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_OUTPUT_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "ends_sha256")
_NODE_KEY_COLUMNS = ["conv_id", "depth"]

# For merging, a boundary node has its prefix digest as `key` and the ids ending there as `ends`.
_BIGINT_COLUMNS = ("shard", "conv_id", "depth", "parent_conv_id", "size", *_SUM_COLUMNS)
_SHARD_NODE_SCHEMA = ", ".join(f"{name} bigint" for name in _BIGINT_COLUMNS) + (
    ", key binary, parent_key binary, ends binary, ends_sha256 string"
)


def _build_paths(turns: DataFrame, ids: DataFrame, path_turns: int) -> DataFrame:
    """Encode each conversation as a `path` of turn symbols, with the text `sizes` in bytes.

    A path that reaches `path_turns` is followed by another, possibly empty. Each has the `depth`
    at which it starts, and a hash of the preceding turns as its `origin`.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = unhex(sha2(text, 256)).alias("digest")
    size = octet_length(text).alias("size")
    hashed_turns = stored(
        turns.select("conv_id", "turn", role.alias("role"), digest, size)
    )
    distinct_turns = hashed_turns.select("role", "digest").distinct()
    dictionary = stored(
        distinct_turns.withColumn("symbol", monotonically_increasing_id())
    )
    steps = hashed_turns.join(dictionary, ["role", "digest"]).withColumn(
        "is_end", lit(False)
    )
    steps = steps.unionByName(
        ids.withColumn("is_end", lit(True)), allowMissingColumns=True
    )
    position = col("rank").cast("bigint") - 1
    step = when(~col("is_end"), struct("rank", "symbol", "size"))
    paths = stored(
        with_rank(steps, ["conv_id"], ["is_end", "turn", "role", "digest"])
        .groupBy("conv_id", (position - position % path_turns).alias("depth"))
        .agg(sort_array(collect_list(step)).alias("steps"))
        .select(
            *_NODE_KEY_COLUMNS,
            col("steps.symbol").alias("path"),
            col("steps.size").alias("sizes"),
        )
    )
    window = Window.partitionBy("conv_id").orderBy("depth")
    hashes = (
        bit_xor(xxhash64(lit(seed), "depth", "path")).over(window) for seed in (1, 2)
    )
    origins = paths.filter(F.size("path") == path_turns).select(
        "conv_id", col("depth") + path_turns, format_string("%d,%d;", *hashes)
    )
    return paths.join(
        stored(origins.toDF(*_NODE_KEY_COLUMNS, "origin")), _NODE_KEY_COLUMNS, "left"
    ).fillna("", "origin")


def _compute_node_stats(tree: TernaryTree, paths: list[dict]) -> dict[str, list]:
    """Compute per-node statistics for one shard of `paths`."""
    stats = {
        name: [0] * len(tree.symbols)
        for name in ("depth", "parent", "size", *_SUM_COLUMNS)
    }
    depths, parents, sizes, n_convs, n_children, n_leaves, saved_bytes = stats.values()
    min_ids = [max(path["conv_id"] for path in paths)] * len(tree.symbols)
    for path, node_path in zip(paths, tree.trails):
        for node, size in zip(node_path[1:], path["sizes"]):
            sizes[node] = size
        end_node = node_path[-1]
        min_ids[end_node] = min(min_ids[end_node], path["conv_id"])
        n_convs[end_node] += 1
        n_leaves[end_node] += path.get("leaves_below", 0)
        saved_bytes[end_node] += path.get("saved_below", 0)
    depths[ROOT] = paths[0]["depth"]
    for node, parent, depth in reversed(list(tree.walk())):
        depths[node], parents[node] = depths[ROOT] + depth, parent
        n_leaves[node] += not n_children[node]
        saved_bytes[node] += (n_convs[node] - 1) * sizes[node]
        min_ids[parent] = min(min_ids[parent], min_ids[node])
        n_convs[parent] += n_convs[node]
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[node]
        saved_bytes[parent] += saved_bytes[node]
    n_leaves[ROOT] += not n_children[ROOT]
    return stats | {"conv_id": min_ids, "shard": [paths[0]["place"]] * len(min_ids)}


def _build_shard_trie(paths: list[dict]) -> pa.RecordBatch:
    """Build the trie for paths that share an origin and are sorted by `path` and `conv_id`."""
    tree = TernaryTree([path["path"] for path in paths])
    stats = _compute_node_stats(tree, paths)
    keys = [None] * len(tree.symbols)
    for node_path in (tree.trails[0], tree.trails[-1]):
        prefix_hash = hashlib.sha256(paths[0]["origin"].encode())
        for node in node_path:
            prefix_hash.update(b"%d," % tree.symbols[node])
            keys[node] = prefix_hash.digest()
    end_ids = [None] * len(keys)
    end_hashes = [_EMPTY_SHA256] * len(keys)
    for node, group in groupby(zip(tree.trails, paths), lambda pair: pair[0][-1]):
        ends = b",".join(b"%d" % path["conv_id"] for _, path in group)
        end_ids[node], end_hashes[node] = (
            keys[node] and ends,
            hashlib.sha256(ends).hexdigest(),
        )

    def get_parent_values(values: list) -> list:
        return [None, *(values[parent] for parent in stats["parent"][1:])]

    stats["parent_conv_id"] = get_parent_values(stats["conv_id"])
    merge_columns = {
        "key": keys,
        "parent_key": get_parent_values(keys),
        "ends": end_ids,
    }
    return pa.record_batch(
        {name: pa.array(stats[name], pa.int64()) for name in _BIGINT_COLUMNS}
        | {
            name: pa.array(values, pa.binary())
            for name, values in merge_columns.items()
        }
        | {"ends_sha256": end_hashes}
    )


def _correct_boundary_overlaps(boundary: DataFrame) -> DataFrame:
    """Adjust nodes that continue in the next shard so their partial statistics sum correctly.

    These nodes lie on one path. The next shard counts each of them again as a child, and if the
    deepest was counted as a leaf, that shard continues at or below it. Each node's first member
    in the next shard also counts towards the savings.
    """
    last_shards = boundary.groupBy("key").agg(F.max("shard").alias("last_shard"))
    continues = (col("shard") < col("last_shard")).cast("bigint")
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("depth"))
    is_leaf = (col("n_children") == 0).cast("bigint")
    corrections = {
        "n_children": -(F.sum(continues).over(bottom_up_window) > 1).cast("bigint"),
        "n_leaves": -F.sum(continues * is_leaf).over(bottom_up_window),
        "saved_tokens": F.sum(continues * col("size")).over(bottom_up_window),
    }
    return join_summary(boundary, last_shards, ["key"]).withColumns(
        {name: col(name) + continues * delta for name, delta in corrections.items()}
    )


def _hash_boundary_ends(boundary: DataFrame) -> DataFrame:
    """Hash each boundary node's `ends` shard by shard, to avoid holding them all in memory."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["key"].to_pylist(), batch["ends"])
        )
        for key, group in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, ends) in enumerate(group):
                digest.update(b"," * bool(index) + ends.as_py())
            yield pa.record_batch({"key": [key], "ends_sha256": [digest.hexdigest()]})

    shard_ends = boundary.filter(col("ends").isNotNull()).select("key", "shard", "ends")
    sorted_ends = shard_ends.repartition("key").sortWithinPartitions("key", "shard")
    return sorted_ends.mapInArrow(hash_partition, "key binary, ends_sha256 string")


def _merge_boundary_nodes(boundary: DataFrame) -> DataFrame:
    """Aggregate to one row per boundary node, keeping its lowest shard id."""
    min_exprs = (F.min(name).alias(name) for name in ("shard", "conv_id"))
    by_node = _correct_boundary_overlaps(boundary).groupBy("key", "parent_key", "depth")
    totals = by_node.agg(
        *min_exprs, *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    return totals.join(_hash_boundary_ends(boundary), "key", "left").fillna(
        {"ends_sha256": _EMPTY_SHA256}
    )


def _build_tries(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Build one trie per origin in `paths` and return their nodes."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in weighted_chunks(
                batch["path"].value_lengths().to_numpy() + 1, shard_turns
            ):
                for _, shard in groupby(batch[chunk].to_pylist(), itemgetter("origin")):
                    yield _build_shard_trie(list(shard))

    sort_keys = "origin", "path", "conv_id"
    sorted_paths = paths.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_paths = sorted_paths.withColumn("place", monotonically_increasing_id())
    nodes = stored(indexed_paths.mapInArrow(build_shards, _SHARD_NODE_SCHEMA))
    boundary = nodes.filter(col("key").isNotNull())
    merged = stored(_merge_boundary_nodes(boundary))
    all_nodes = nodes.filter(col("key").isNull()).unionByName(
        merged, allowMissingColumns=True
    )
    # Include the shard in the join key to avoid skew from parents with many children.
    parents = boundary.select("shard", "key").join(
        merged.select("key", "conv_id"), "key"
    )
    parents = parents.withColumnsRenamed(
        {"key": "parent_key", "conv_id": "parent_conv_id"}
    )
    resolved = (
        all_nodes.drop("parent_conv_id")
        .join(parents, ["shard", "parent_key"])
        .select(*_OUTPUT_COLUMNS)
    )
    return (
        all_nodes.filter(col("parent_key").isNull())
        .select(*_OUTPUT_COLUMNS)
        .union(resolved)
    )


def _build_merged_trie(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Build a single trie of all paths by attaching each subtrie to its origin leaf.

    A subtrie's totals are propagated through the earlier paths of its member with the lowest id.
    """
    is_root = col("parent_conv_id").isNull()
    is_deep = col("depth") > 0
    roots = stored(_build_tries(paths.filter(is_deep), shard_turns).filter(is_root))
    window = Window.partitionBy("conv_id").orderBy(desc("depth"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    subtrie_stats = {
        "leaves_below": col("n_leaves") - 1,
        "saved_below": col("saved_tokens"),
    }
    sums = (
        or_zero(F.sum(stat).over(window)).alias(name)
        for name, stat in subtrie_stats.items()
    )
    totals = (
        paths.select(_NODE_KEY_COLUMNS)
        .join(roots, _NODE_KEY_COLUMNS, "left")
        .select(*_NODE_KEY_COLUMNS, *sums)
    )
    nodes = _build_tries(paths.join(totals, _NODE_KEY_COLUMNS), shard_turns).filter(
        ~(is_root & is_deep)
    )
    root_columns = "n_children", "ends_sha256"
    return (
        nodes.join(
            roots.select(*_NODE_KEY_COLUMNS, struct(*root_columns).alias("root")),
            _NODE_KEY_COLUMNS,
            "left",
        )
        .withColumns({name: coalesce(f"root.{name}", name) for name in root_columns})
        .select(*_OUTPUT_COLUMNS)
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    path_turns: int = PATH_TURNS,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per distinct conversation prefix, plus one for the root.

    Turns are equal if their role and full text match. A node's members are the conversations that
    start with its prefix. Returns the lowest member id as `conv_id`, `depth`, the parent's lowest
    member id as `parent_conv_id`, the counts of members (`n_convs`), children (`n_children`) and
    leaves in its subtree (`n_leaves`), `saved_tokens` (UTF-8 bytes saved by storing each turn of
    the subtree once), and `ends_sha256` (the hash of the ascending, comma-separated ids of the
    members that end there). `conversations` may list ids without turns, which end at the root.

    A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by
    role and then by the text's SHA-256. Every row counts as a turn, including duplicates, but rows
    with a null id are dropped. Other columns are ignored, and empty input yields no rows.
    A shard holds about `shard_turns` turns and a path at most `path_turns`; neither affects the
    result.
    """
    conv_id = col(id_column).cast("bigint")
    turns = turns.filter(conv_id.isNotNull()).select(
        conv_id, order_column, role_column, text_column
    )
    turns = turns.toDF("conv_id", "turn", "role", "text")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter(conv_id.isNotNull()).select(conv_id))
    paths = _build_paths(turns, ids.distinct(), path_turns)
    if paths.filter(col("depth") > 0).isEmpty():
        return _build_tries(paths, shard_turns)
    return _build_merged_trie(paths, shard_turns)
