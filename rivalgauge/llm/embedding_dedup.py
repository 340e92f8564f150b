"""Near-duplicate detection for embeddings, using range search on a robust-pruned graph.

1. Identical vectors are deduplicated into one point with a count of `copies`. Points with the same
   label and dimension form a `space`, which is clustered hierarchically until the clusters are
   shard-sized. Each split is fitted on a bounded sample.
2. Each point is assigned to the `cell` of its nearest cluster (its `home`) and of the next nearest.
   Oversized cells are split into several shards. Each shard builds a pruned graph, and each
   point's adjacency lists are merged across shards.
3. Each point searches its home shard, then probes the cells of nearby clusters and the home cells
   of its neighbours within the threshold. A pair is counted only in the higher-numbered of its two
   home cells, so links are symmetric. Tasks verify links in double precision and emit counts and a
   spanning forest, never the pairs themselves.
4. Recall is audited against brute-force ground truth, and the search is widened until it meets the
   target. Points are sampled, within a fixed budget, until they cover enough distinct duplicate
   groups. If links are too rare for that, synthetic neighbours are generated just inside the
   threshold of some sampled points. They go through the same search but have zero `copies`, so
   they do not affect the link counts or components of real points.

Points within half the threshold angle of a centroid are all linked to each other. They get a
dedicated core cell that only outside points need to search, so even a very large group of
near-duplicates is processed in linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    endswith,
    explode,
    first,
    flatten,
    floor,
    least,
    lit,
    log,
    lpad,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from rivalgauge.functions.measures import or_zero
from rivalgauge.llm.arrays import (
    to_list_array,
    chunks,
    merge_components,
    lengths_to_offsets,
)
from rivalgauge.llm.pruned_graph import (
    QUERY_BATCH_SIZE,
    Graph,
    build_edges,
    fit_spherical_kmeans,
)
from rivalgauge.llm.vectors import (
    as_matrix,
    is_valid_vector,
    paired_dot_products,
    normalize_rows,
)
from rivalgauge.operators.graphs import connected_components
from rivalgauge.operators.groups import join_summary
from rivalgauge.sources.folders import stored

# Offset added to a cluster id to get its core cell id, so that core cells sort last.
_CORE = 1 << 62
# The search runs in single precision, so it also follows nodes slightly outside the threshold.
_SEARCH_MARGIN = 1e-3
# Approximate limit on the vector components sent to the tasks in one audit pass.
_COMPONENTS_IN_DRAW = 1 << 22
# A synthetic neighbour's cosine similarity lies this fraction of the way from the threshold to 1.
_DECOY_MARGIN = 0.05
_DECOY_MARK = b"decoy"

_POINT = ["point", "space", "id", "copies"]
_CLUSTER = ["space", "cluster"]


@dataclass(frozen=True)
class GraphIndexConfig:
    """Parameters for building, searching and auditing the graph index.

    A space gets one cluster per `shard_size` members. Each split creates at most `branching`
    clusters, fitted on about `sample_per_cluster` points each, so the number of levels is
    logarithmic in the input size. A cell larger than twice `shard_size` is split into shards, and
    queries search all of them, about `block_size` queries per task. Each point belongs to `overlap`
    cells and searches `probes` cells.

    The audit samples about `audit_size` points, then keeps sampling until it has `audit_groups`
    duplicate groups. It buckets points by true neighbour count (1 to 7, 8 to 63 and so on) and
    averages the fraction of links found per bucket. Recall is the lowest average, so a large group
    cannot mask missed pairs. Sampling stops at about `audit_budget` points, after which
    `audit_groups` synthetic neighbours are added and evaluated separately. Without a budget,
    sampling may continue until all pairs have been compared.
    """

    shard_size: int = 1024
    block_size: int = 4096
    branching: int = 1024
    sample_per_cluster: int = 32
    overlap: int = 2
    degree: int = 12
    alpha: float = 1.2
    probes: int = 3
    beam: int = 16
    audit_size: int = 2048
    min_recall: float = 0.97
    audit_groups: int = 512
    audit_budget: int | None = 8192

    @property
    def width(self) -> int:
        """Number of nearest clusters retained per point at each level."""
        return max(self.probes, self.overlap)

    def levels(self, points: int) -> int:
        """Return the number of clustering levels needed for a space with this many points."""
        num_clusters = max(self.overlap * points / self.shard_size, 2)
        return math.ceil(math.log(num_clusters, self.branching))


def _hash_bucket(count: Column | str, salt: str) -> Column:
    return pmod(xxhash64(lit(salt), "id"), count)


def _ids_and_vectors(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), normalize_rows(as_matrix(rows["vector"]))


def _fit_centroids(
    visits: DataFrame, threshold: float, how: GraphIndexConfig
) -> DataFrame:
    """Return each cluster's flattened child centroids (`centres`) and number of row `blocks`."""
    is_home = col("rank") == 0
    target_children = ceil(how.overlap * count_if(is_home) / how.shard_size)
    sizes = visits.groupBy(_CLUSTER).agg(
        count_if(is_home).alias("points"),
        least(target_children, lit(how.branching)).alias("children"),
        ceil(F.count("*") / how.block_size).alias("blocks"),
    )
    is_sampled = _hash_bucket("points", "sample") < how.sample_per_cluster * col(
        "children"
    )

    def fit(sample: pa.Table) -> pa.Table:
        _, vectors = _ids_and_vectors(sample.sort_by("id"))
        k = sample["children"][0].as_py()
        centroids = fit_spherical_kmeans(
            vectors.astype(np.float32), k, threshold
        ).ravel()
        return sample.select([*_CLUSTER, "blocks"])[:1].append_column(
            "centres", [[centroids]]
        )

    sample = join_summary(visits.filter(is_home), sizes, _CLUSTER).filter(is_sampled)
    schema = "space bigint, cluster bigint, blocks bigint, centres array<float>"
    return sample.groupBy(_CLUSTER).applyInArrow(fit, schema)


def _split_clusters(
    points: DataFrame, threshold: float, how: GraphIndexConfig
) -> DataFrame:
    """Split every cluster, returning the `nearest` children per point and parent cluster."""

    def assign_children(block: pa.Table, model: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({})
        _, vectors = _ids_and_vectors(block)
        centroids = normalize_rows(
            as_matrix(model["centres"]).reshape(-1, vectors.shape[1])
        )
        distances = 1 - vectors @ centroids.T
        children = np.argsort(distances, axis=1)[:, : how.width]
        distances = np.take_along_axis(distances, children, axis=1).ravel()
        child_ids = block["cluster"][0].as_py() * how.branching + children.ravel()
        entries = pa.StructArray.from_arrays(
            [distances, child_ids], ["distance", "cluster"]
        )
        nearest = to_list_array(entries, np.arange(len(block) + 1) * children.shape[1])
        return block.select([*_POINT, "vector"]).append_column("nearest", nearest)

    exploded_clusters = posexplode("nearest.cluster").alias("rank", "cluster")
    visits = points.select(*_POINT, "vector", exploded_clusters)
    centroids = stored(_fit_centroids(visits, threshold, how))
    blocks = visits.join(centroids.drop("centres"), _CLUSTER)
    blocks = blocks.withColumn("block", _hash_bucket("blocks", "block")).groupBy(
        *_CLUSTER, "block"
    )
    block_id = explode(sequence(lit(0), col("blocks") - 1))
    keys = ["of_space", "of_cluster", "of_block"]
    models = (
        centroids.select(*_CLUSTER, block_id, "centres")
        .toDF(*keys, "centres")
        .groupBy(keys)
    )
    point_schema = points.select(*_POINT, "vector").schema.toDDL()
    schema = f"{point_schema}, nearest array<struct<distance: double, cluster: bigint>>"
    return blocks.cogroup(models).applyInArrow(assign_children, schema)


def assign_clusters(
    points: DataFrame, levels: int, threshold: float, how: GraphIndexConfig
) -> DataFrame:
    """Add each point's `home` cell, the `cells` it belongs to and the `nearby` cells to probe."""
    root = array(struct(lit(0).cast("bigint").alias("cluster")))
    points = _split_clusters(points.withColumn("nearest", root), threshold, how)
    merged = F.slice(sort_array(flatten(collect_list("nearest"))), 1, how.width)
    for _ in range(levels - 1):
        by_point = _split_clusters(stored(points), threshold, how).groupBy(_POINT)
        points = by_point.agg(first("vector").alias("vector"), merged.alias("nearest"))

    angle = math.acos(threshold)
    clusters = col("nearest.cluster")
    in_core = col("nearest.distance")[0] <= 1 - math.cos(angle / 2) - 1e-9
    in_range = F.filter(
        "nearest", lambda x: x["distance"] <= 1 - math.cos(1.5 * angle) + 1e-9
    )
    cores = transform(in_range, lambda x: x["cluster"] + _CORE)
    cells = when(in_core, F.slice(cores, 1, 1)).otherwise(
        F.slice(clusters, 1, how.overlap)
    )
    nearby = when(in_core, cores).otherwise(
        concat(F.slice(clusters, 1, how.probes), cores)
    )
    return points.withColumns(
        {"cells": cells, "nearby": nearby, "home": cells[0]}
    ).drop("nearest")


def _explode_memberships(assignments: DataFrame) -> DataFrame:
    return assignments.withColumn("cell", explode("cells")).drop("cells", "nearby")


def _with_edges(
    assignments: DataFrame, cells: DataFrame, threshold: float, how: GraphIndexConfig
) -> DataFrame:
    """Add each point's `edges`, merged across its shards.

    Also extends `nearby` with the home cells of neighbours within the threshold.
    """

    def build_adjacency(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids, vectors = _ids_and_vectors(shard)
        sources, targets = build_edges(vectors, how.degree, how.alpha)
        is_match = paired_dot_products(vectors, sources, vectors, targets) >= threshold
        nodes = np.arange(len(ids) + 1)
        home_cells = shard["home"].to_numpy()
        edges = to_list_array(ids[targets], np.searchsorted(sources, nodes))
        probe_cells = to_list_array(
            home_cells[targets[is_match]], np.searchsorted(sources[is_match], nodes)
        )
        return pa.table({"point": shard["point"], "edges": edges, "leads": probe_cells})

    def union_arrays(name: str) -> Column:
        return array_distinct(flatten(collect_list(name))).alias(name)

    adjacency = (
        _explode_memberships(assignments)
        .join(cells, ["space", "cell"])
        .withColumn("part", _hash_bucket("parts", "part"))
        .groupBy("space", "cell", "part")
        .applyInArrow(
            build_adjacency, "point binary, edges array<bigint>, leads array<bigint>"
        )
        .groupBy("point")
        .agg(union_arrays("edges"), union_arrays("leads"))
    )
    joined = assignments.join(adjacency, "point")
    return joined.withColumn("nearby", array_union("nearby", "leads")).drop("leads")


def _search_tile(tile: pa.Table, threshold: float, beam: int) -> pa.Table:
    """Search the graph of `member` rows with each query row (flagged by `asks`).

    Only members whose `home` is this cell count as matches.
    """
    tile = tile.sort_by(
        [("member", "descending"), ("id", "ascending")]
    ).combine_chunks()
    ids, vectors = _ids_and_vectors(tile)
    num_members = pc.sum(tile["member"]).as_py()
    is_home = pc.equal(tile["home"], tile["cell"]).to_numpy()
    targets = pc.index_in(pc.list_flatten(tile["edges"]), pa.array(ids[:num_members]))
    sources = (
        pc.list_parent_indices(tile["edges"]).filter(targets.is_valid()).to_numpy()
    )
    targets = targets.drop_null().to_numpy().astype(np.int64)
    graph = Graph(
        vectors[:num_members],
        sources[sources < num_members],
        targets[sources < num_members],
    )

    linked = np.zeros((len(ids), num_members), bool)
    query_rows = np.flatnonzero(tile["asks"].to_numpy())
    for chunk in chunks(len(query_rows), QUERY_BATCH_SIZE):
        rows = query_rows[chunk]
        is_query_edge = np.isin(sources, rows)
        seeds = np.searchsorted(rows, sources[is_query_edge]), targets[is_query_edge]
        query, node = graph.search(
            vectors[rows], seeds, beam, threshold - _SEARCH_MARGIN
        )
        is_match = paired_dot_products(vectors, rows[query], vectors, node) >= threshold
        linked[rows[query], node] = is_match & is_home[node] & (rows[query] != node)
    linked[:num_members] |= linked[:num_members].T

    copies = tile["copies"].to_numpy()
    links = np.zeros(len(ids), np.int64)
    labels = ids.copy()
    for row in np.flatnonzero(linked.any(axis=1)):
        neighbours = np.flatnonzero(linked[row, :row])
        links[row] += copies[neighbours].sum()
        links[neighbours] += copies[row]
        if copies[row]:
            merge_components(labels, np.append(neighbours[copies[neighbours] > 0], row))
    result = pa.table(
        {"point": tile["point"], "id": ids, "links": links, "least": labels}
    )
    return result.filter(pa.array(links > 0))


def _search_tiles(
    nodes: DataFrame, cells: DataFrame, threshold: float, how: GraphIndexConfig
) -> DataFrame:
    cell = col("cell")
    home = col("home")
    part = col("part")
    probes = nodes.withColumn("cell", explode("nearby")).drop("cells", "nearby")
    probes = probes.filter((cell > home) | ((cell == home) & (home < _CORE)))
    num_batches = ceil(F.count("*") / how.block_size)
    batch_counts = probes.groupBy("space", "cell").agg(num_batches.alias("waves"))
    cells = stored(
        cells.join(batch_counts, ["space", "cell"], "left").fillna({"waves": 1})
    )

    def explode_range(count: str) -> Column:
        return explode(sequence(lit(0), col(count) - 1))

    members = (
        _explode_memberships(nodes)
        .join(cells, ["space", "cell"])
        .withColumn("wave", explode_range("waves"))
        .withColumns({"part": _hash_bucket("parts", "part"), "member": lit(True)})
        .withColumn("asks", (cell == home) & (home < _CORE) & (col("wave") == 0))
    )
    queries = (
        probes.join(cells, ["space", "cell"])
        .withColumn("part", explode_range("parts"))
        .filter((cell > home) | (part > _hash_bucket("parts", "part")))
        .withColumns(
            {
                "wave": _hash_bucket("waves", "wave"),
                "member": lit(False),
                "asks": lit(True),
            }
        )
    )

    def search(tile: pa.Table) -> pa.Table:
        needs_search = pc.any(tile["member"]).as_py() and pc.any(tile["asks"]).as_py()
        return _search_tile(tile, threshold, how.beam) if needs_search else pa.table({})

    tiles = members.unionByName(queries).groupBy("space", "cell", "part", "wave")
    return tiles.applyInArrow(
        search, "point binary, id bigint, links bigint, least bigint"
    )


def _links(
    points: DataFrame, levels: int, threshold: float, how: GraphIndexConfig
) -> DataFrame:
    """Return partial `links` counts by `point` and `id`, with the lowest connected id (`least`)."""
    assignments = stored(assign_clusters(points, levels, threshold, how))
    num_shards = ceil(F.count("*") / (2 * how.shard_size)).alias("parts")
    cells = stored(
        _explode_memberships(assignments).groupBy("space", "cell").agg(num_shards)
    )
    nodes = stored(_with_edges(assignments, cells, threshold, how))
    core_points = assignments.filter(col("home") >= _CORE)
    is_real = col("copies") > 0
    core_stats = core_points.groupBy("space", "home").agg(
        F.sum("copies").alias("together"),
        F.min(when(is_real, col("id"))).alias("least"),
    )
    core_links = join_summary(core_points, core_stats, ["space", "home"]).select(
        "point",
        "id",
        (col("together") - col("copies")).alias("links"),
        when(is_real, col("least")).alias("least"),
    )
    return _search_tiles(nodes, cells, threshold, how).unionByName(core_links)


def _true_links(points: DataFrame, sample: pa.Table, threshold: float) -> DataFrame:
    """Count the `true_links` of sampled points in one brute-force scan of all points.

    `partners` is the number of distinct neighbours, and `group` is the lowest id among the point
    and its neighbours. Sampled points without links are omitted.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space in np.intersect1d(batch["space"], sample["space"]):
                query_rows = sample.filter(pc.equal(sample["space"], space))
                rows = batch.filter(pc.equal(batch["space"], space)).sort_by("id")
                (query_ids, queries), (ids, vectors) = map(
                    _ids_and_vectors, (query_rows, rows)
                )
                for chunk in chunks(len(query_rows), 256):
                    is_match = queries[chunk] @ vectors.T >= threshold
                    is_match &= query_ids[chunk, None] != ids
                    linked = np.flatnonzero(is_match.any(axis=1))
                    is_match = is_match[linked]
                    linked = linked + chunk.start
                    result = {
                        "point": query_rows["point"].take(linked),
                        "links": is_match @ rows["copies"].to_numpy(),
                        "partners": is_match.sum(axis=1),
                        "group": np.minimum(
                            query_ids[linked], ids[is_match.argmax(axis=1)]
                        ),
                    }
                    yield from pa.table(result).to_batches()

    counts = points.mapInArrow(
        scan, "point binary, links bigint, partners bigint, group bigint"
    )
    return counts.groupBy("point").agg(
        F.sum("links").alias("true_links"),
        F.sum("partners").alias("partners"),
        F.min("group").alias("group"),
    )


def _generate_synthetic_neighbours(sample: DataFrame, threshold: float) -> DataFrame:
    """Generate one neighbour per point, in a random direction and just inside the threshold."""
    cosine = threshold + _DECOY_MARGIN * (1 - threshold)

    def rotate(vector: list[float], point: bytes) -> np.ndarray:
        unit = normalize_rows(np.array([vector], float))
        noise = np.random.default_rng(list(point)).normal(size=unit.shape)
        return (
            cosine * unit
            + math.sqrt(1 - cosine**2) * normalize_rows(noise - noise @ unit.T * unit)
        )[0]

    @arrow_udf("array<float>")
    def rotate_udf(vectors: pa.Array, points: pa.Array) -> pa.Array:
        pairs = zip(vectors.to_pylist(), points.to_pylist())
        return pa.array(
            [rotate(*pair).astype(np.float32) for pair in pairs], pa.list_(pa.float32())
        )

    point = concat("point", lit(_DECOY_MARK))
    overrides = {"point": point, "id": xxhash64(point), "copies": lit(0).cast("bigint")}
    return sample.withColumns(overrides | {"vector": rotate_udf("vector", "point")})


def _build_ground_truth(
    points: DataFrame, threshold: float, how: GraphIndexConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a sample's true link counts and the points to search, including synthetic ones."""
    total, max_dims = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    max_per_pass = max(_COMPONENTS_IN_DRAW // (max_dims or 1), 1)
    budget = how.audit_budget or total
    bucket = pmod(xxhash64("point"), lit(max(total, 1)))
    num_sampled = 0
    results = []
    while True:
        size = max(
            min(
                max(how.audit_size, 3 * num_sampled), max_per_pass, budget - num_sampled
            ),
            1,
        )
        sample = points.filter(
            bucket.between(num_sampled, num_sampled + size - 1)
        ).toArrow()
        results.append(stored(_true_links(points, sample, threshold)))
        ground_truth = reduce(DataFrame.unionByName, results)
        num_sampled = num_sampled + size
        if num_sampled >= total or ground_truth.select(
            "group"
        ).distinct().count() >= max(how.audit_groups, 1):
            return ground_truth, points
        if num_sampled >= budget:
            seed_points = points.orderBy(bucket, "point").limit(
                max(how.audit_groups, 1)
            )
            synthetic_points = stored(
                _generate_synthetic_neighbours(seed_points, threshold)
            )
            synthetic_links = stored(
                _true_links(points, synthetic_points.toArrow(), threshold)
            )
            return ground_truth.unionByName(synthetic_links), points.unionByName(
                synthetic_points
            )


def _count_links(links: DataFrame) -> DataFrame:
    return links.groupBy("point").agg(F.sum("links").alias("links"))


def _compute_recall(ground_truth: DataFrame, links: DataFrame) -> float | None:
    """Return the lowest mean recall of any group-size bucket, or None without true links."""
    joined = ground_truth.join(_count_links(links), "point", "left")
    is_synthetic = endswith("point", lit(_DECOY_MARK))
    by_size = joined.groupBy(is_synthetic, floor(log(8.0, col("partners") + 0.5)))
    recalls = by_size.agg(avg(or_zero("links") / col("true_links")).alias("share"))
    return recalls.agg(F.min("share")).first()[0]


def _find_links_with_recall_check(
    points: DataFrame, threshold: float, how: GraphIndexConfig
) -> tuple[DataFrame, float | None]:
    max_space_size = (
        points.groupBy("space").count().agg(or_zero(F.max("count"))).first()[0]
    )
    levels = how.levels(max_space_size)
    ground_truth, points = _build_ground_truth(points, threshold, how)
    while True:
        links = stored(_links(points, levels, threshold, how))
        recall = _compute_recall(ground_truth, links)
        is_exhaustive = (
            how.probes >= how.branching**levels and how.beam >= 4 * how.shard_size
        )
        # The ground truth is empty only if all pairs were compared, so a wider search cannot help.
        if recall is None or recall >= how.min_recall or is_exhaustive:
            return links, recall
        how = replace(how, probes=4 * how.probes, beam=2 * how.beam)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    how: GraphIndexConfig = GraphIndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link vectors of the same label and dimension whose cosine similarity is at least `threshold`.

    Returns each row's integer id, `n_links` (the number of other rows directly linked to it),
    `component_id` (the lowest id in its connected component), `kept` (whether it has that id) and
    the search's `audited_recall`, which is null if the audit compared all pairs and found no links.
    If `label_column` is None, vectors are compared regardless of label.

    A row has no links and is kept if its id or label is null, or its vector is null, zero or has a
    null or non-finite component. Each input row produces one output row, and duplicate rows count
    as copies of each other. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    label = col(label_column) if label_column else lit(0)
    selected = vectors.select(col(id_column).cast("bigint"), vector_column, label)
    selected = selected.toDF("id", "vector", "label")
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & is_valid_vector(col("vector"))
    )
    hashes = (
        lpad(F.hex(xxhash64(lit(salt), "label", "vector")), 16, "0") for salt in (1, 2)
    )
    rows = selected.withColumn("point", when(is_valid, unhex(concat(*hashes))))
    points = stored(
        rows.filter(col("point").isNotNull())
        .groupBy("point", xxhash64("label", F.size("vector")).alias("space"))
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    links, recall = _find_links_with_recall_check(points, threshold, how)
    forest_edges = (
        links.filter(col("least") < col("id"))
        .select("id", "least")
        .toDF("node", "lesser")
    )
    point_results = (
        points.join(_count_links(links), "point", "left")
        .join(connected_components(forest_edges), col("id") == col("node"), "left")
        .select(
            "point",
            (or_zero("links") + col("copies") - 1).alias("n_links"),
            coalesce("least", "id").alias("component"),
        )
    )
    component = coalesce("component", "id")
    return rows.join(point_results, "point", "left").select(
        col("id").alias(id_column),
        or_zero("n_links").alias("n_links"),
        component.alias("component_id"),
        col("id").eqNullSafe(component).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )
