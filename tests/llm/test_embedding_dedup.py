"""Test embedding deduplication against a brute-force pairwise comparison."""

import numpy as np
import pytest

from rivalgauge.llm import embedding_dedup
from rivalgauge.llm.embedding_dedup import (
    GraphIndexConfig,
    find_near_duplicate_vectors,
    assign_clusters,
)
from rivalgauge.llm.pruned_graph import build_edges, robust_prune
from rivalgauge.llm.vectors import normalize_rows
from tests.llm.corpus import INVALID_VECTORS, embeddings, with_clashing_columns


def rotate_vector(vector, cosine, rng):
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_near_duplicate_vectors():
    """Generate singletons, pairs above and below the similarity threshold, a transitive chain,
    a tight and a loose cluster, and exact duplicates.
    """
    rng = np.random.default_rng(0)
    vectors = list(normalize_rows(rng.normal(size=(700, 32))))
    vectors += [
        rotate_vector(vectors[n], rng.uniform(0.92, 0.96), rng) for n in range(3, 200)
    ]
    for _ in range(25):
        vectors.append(rotate_vector(vectors[-1], 0.95, rng))
    vectors += [rotate_vector(vectors[0], 0.995, rng) for _ in range(500)]
    vectors += [rotate_vector(vectors[0], 0.94, rng) for _ in range(20)]
    vectors += [rotate_vector(vectors[1], 0.965, rng) for _ in range(300)] + [
        vectors[2]
    ] * 100
    return rng.permutation(np.array(vectors) * rng.choice([1, 8], (len(vectors), 1)))


def brute_force_dedup(vectors):
    normalized = normalize_rows(vectors.astype(np.float32).astype(float))
    adjacency = normalized @ normalized.T >= 0.93
    component_ids = np.arange(len(normalized))
    while (
        (min_ids := np.where(adjacency, component_ids, len(normalized)).min(axis=1))
        != component_ids
    ).any():
        component_ids = min_ids
    return adjacency.sum(axis=1) - 1, component_ids


@pytest.mark.parametrize(
    "how",
    [
        GraphIndexConfig(),
        GraphIndexConfig(shard_size=64, block_size=100),
        GraphIndexConfig(shard_size=64, branching=4),
    ],
)
def test_links_have_no_false_positives_and_high_recall(spark, how):
    vectors = make_near_duplicate_vectors()
    link_counts, component_ids = brute_force_dedup(vectors)
    result = (
        find_near_duplicate_vectors(embeddings(spark, vectors), how=how)
        .orderBy("vec_id")
        .toPandas()
    )
    assert (result.n_links <= link_counts).all() and result.n_links.sum() % 2 == 0
    assert (component_ids[result.component_id] == component_ids).all()
    assert (
        result.n_links[link_counts > 0] / link_counts[link_counts > 0]
    ).mean() >= 0.97
    assert (result.component_id == component_ids).mean() >= 0.97
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_multilevel_clustering_bounds_cluster_size(spark):
    vectors = np.random.default_rng(0).normal(size=(8000, 16))
    points_df = embeddings(spark, vectors).selectExpr(
        "vec_id AS point",
        "0L AS space",
        "vec_id AS id",
        "1L AS copies",
        "embedding AS vector",
    )
    config = GraphIndexConfig(shard_size=64, branching=8)
    cluster_ids = (
        assign_clusters(points_df, config.levels(len(vectors)), 0.93, config)
        .toPandas()
        .home
    )
    assert (
        len(cluster_ids) == len(vectors)
        and cluster_ids.value_counts().max() <= 2 * config.shard_size
    )


def test_audit_widens_search_when_recall_is_too_low(spark):
    vectors = make_near_duplicate_vectors()[:900]
    narrow_config = GraphIndexConfig(
        shard_size=64, overlap=1, probes=1, degree=4, min_recall=1.0
    )
    result = find_near_duplicate_vectors(embeddings(spark, vectors), how=narrow_config)
    result = result.orderBy("vec_id").toPandas()
    link_counts, component_ids = brute_force_dedup(vectors)
    assert (result.n_links == link_counts).all() and (
        result.component_id == component_ids
    ).all()


@pytest.mark.parametrize(
    "loners, pairs, crowd, audit_size", [(3000, 12, 0, 16), (900, 30, 1200, 2048)]
)
def test_meets_min_recall_with_rare_or_skewed_duplicates(
    spark, loners, pairs, crowd, audit_size
):
    rng = np.random.default_rng(0)
    vectors = list(normalize_rows(rng.normal(size=(loners, 32))))
    vectors += [rotate_vector(vectors[n + 1], 0.935, rng) for n in range(pairs)]
    vectors += [rotate_vector(vectors[0], 0.999, rng) for _ in range(crowd)]
    narrow_config = GraphIndexConfig(
        shard_size=128, overlap=1, probes=1, audit_size=audit_size
    )
    result = find_near_duplicate_vectors(embeddings(spark, vectors), how=narrow_config)
    result = result.orderBy("vec_id").toPandas()
    link_counts, _ = brute_force_dedup(np.array(vectors))
    recall = result.n_links[link_counts == 1].mean()
    assert recall >= narrow_config.min_recall and result.audited_recall[
        0
    ] == pytest.approx(recall)


def test_audited_recall_is_null_without_links(spark):
    rows = find_near_duplicate_vectors(embeddings(spark, np.eye(4))).collect()
    assert [(row.n_links, row.audited_recall) for row in rows] == [(0, None)] * 4


def test_audit_stays_within_budget_without_links(spark, monkeypatch):
    sample_counts = []
    original_true_links = embedding_dedup._true_links

    def spy_true_links(points, sample, threshold):
        sample_counts[-1] += len(sample)
        return original_true_links(points, sample, threshold)

    monkeypatch.setattr(embedding_dedup, "_true_links", spy_true_links)
    config = GraphIndexConfig(audit_size=100, audit_budget=300, audit_groups=100)
    for count in (1000, 4000):
        sample_counts.append(0)
        embeddings_df = embeddings(
            spark, np.random.default_rng(0).normal(size=(count, 32))
        )
        result = find_near_duplicate_vectors(embeddings_df, how=config).toPandas()
        assert len(result) == count and result.kept.all() and not result.n_links.any()
        assert result.audited_recall[0] >= config.min_recall
    assert sample_counts == pytest.approx([400, 400], rel=0.1)


def test_synthetic_audit_vectors_widen_search_without_merging_components(spark):
    rng = np.random.default_rng(1)
    vectors = list(normalize_rows(rng.normal(size=(1500, 32))))
    vectors += [rotate_vector(vectors[n], 0.935, rng) for n in range(20)]
    # No two points on this circle are linked, but a synthetic audit vector links to both neighbours.
    circle = [
        [np.cos(step * np.pi / 7), np.sin(step * np.pi / 7)] for step in range(14)
    ]
    narrow_config = GraphIndexConfig(
        shard_size=128, overlap=1, probes=1, audit_size=4, audit_budget=4
    )
    result = find_near_duplicate_vectors(
        embeddings(spark, vectors + circle), how=narrow_config
    )
    result = result.orderBy("vec_id").toPandas()
    link_counts, component_ids = brute_force_dedup(np.array(vectors))
    assert result.n_links.tolist() == [*link_counts, *[0] * 14]
    assert result.component_id.tolist() == [*component_ids, *range(1520, 1534)]


def test_cosine_threshold_is_inclusive(spark):
    embeddings_df = embeddings(
        spark, [[2.0, 0.0, 0.0, 0.0], [1.0] * 4, [0.999, -1.0, -1.0, -1.0]]
    )
    rows = (
        find_near_duplicate_vectors(embeddings_df, threshold=0.5)
        .orderBy("vec_id")
        .collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2]


def test_pruning_drops_candidate_occluded_by_nearer_neighbour():
    angles = np.array([0, 0.1, -0.15, 0.2])
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    keep_mask = robust_prune(
        circle, np.array([0]), np.array([[0, 1, 2, 3]]), degree=3, alpha=1.2
    )
    assert keep_mask.tolist() == [[False, True, True, False]]
    sources, _ = build_edges(
        normalize_rows(make_near_duplicate_vectors()[:300]), degree=5, alpha=1.2
    )
    assert 1 <= np.bincount(sources).min() and np.bincount(sources).max() == 5


def test_invalid_and_incomparable_rows_have_no_links(spark):
    near_duplicate, base = [1.0, 0.1], [1.0, 0.0]
    vectors = [
        base,
        base,
        near_duplicate,
        base,
        base,
        base,
        [1.0, 0.0, 0.0],
        base,
        *INVALID_VECTORS * 2,
    ]
    ids = [1, 1, 2, 3, 4, 5, 6, None, *range(10, 22)]
    embeddings_df = embeddings(spark, vectors, ids, [0, 0, 0, 1, None, None, *[0] * 14])
    embeddings_df = with_clashing_columns(embeddings_df, "point", "vector", "n_links")
    rows = [
        row[:4]
        for row in find_near_duplicate_vectors(embeddings_df)
        .orderBy("vec_id")
        .collect()
    ]
    assert rows[:4] == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
    ]
    assert rows[4:] == [
        (vec_id, 0, vec_id, True) for vec_id in [3, 4, 5, 6, *range(10, 22)]
    ]
    assert find_near_duplicate_vectors(embeddings_df.limit(0)).count() == 0
