"""Test nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rivalgauge.llm import vantage_search
from rivalgauge.llm.jobs import embedding_neighbours
from rivalgauge.llm.vantage_search import (
    TreeSearchConfig,
    VantageTree,
    nearest_neighbours,
)
from rivalgauge.llm.vectors import normalize_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    make_clustered_vectors,
    embeddings,
    with_clashing_columns,
)


def brute_force_top_k(vectors, query_stride, k=20):
    vectors, rows = np.array(vectors, np.float32).astype(float), []
    for query_id in range(0, len(vectors), query_stride):
        scores = [
            math.fsum(products) for products in (vectors * vectors[query_id]).tolist()
        ]
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {row[::2] for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("dimensions", [3, 48])
def test_factor_one_is_exact_with_duplicates_and_varying_norms(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(1500, dimensions)) * rng.uniform(0.2, 3, (1500, 1))
    vectors[::3] = vectors[0]
    df = embeddings(spark, vectors)
    config = TreeSearchConfig(
        factor=1, leaf_size=8, shard_size=400, block_size=30, min_recall=0
    )
    actual = sorted(
        nearest_neighbours(df, df.filter("vec_id % 20 = 0"), how=config).collect()
    )
    expected = brute_force_top_k(vectors, 20)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_larger_factor_prunes_more_candidates():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(8000, 4)))
    shard = pa.table({"id": np.arange(8000), "vector": list(vectors)})
    tree = VantageTree.of(np.arange(8000), vectors, 16)
    scored_counts = [tree.search(shard[:50], 10, factor)[1] for factor in (1, 2, 8)]
    assert 50 * 8000 / 4 > scored_counts[0] > scored_counts[1] > scored_counts[2]


def test_trees_are_built_once_and_clustered_queries_skip_most_shards(
    spark, monkeypatch
):
    indexed_vectors = spark.sparkContext.accumulator(0)
    candidate_pairs = spark.sparkContext.accumulator(0)
    original_in_trees = vantage_search._in_trees

    def instrumented_in_trees(*args):
        strategy = original_in_trees(*args)

        def build(shard):
            indexed_vectors.add(len(shard))
            return strategy.build(shard)

        def search(index, block):
            candidate_pairs.add(len(index["ids"]) * len(block))
            return strategy.search(index, block)

        return strategy._replace(build=build, search=search)

    monkeypatch.setattr(vantage_search, "_in_trees", instrumented_in_trees)
    vectors = make_clustered_vectors(3000, 32)
    df = embeddings(spark, vectors)
    config = TreeSearchConfig(factor=1, shard_size=50, block_size=2)
    actual = nearest_neighbours(df, df.filter("vec_id % 29 = 0"), how=config).collect()
    assert recall(actual, brute_force_top_k(vectors, 29)) == 1
    assert indexed_vectors.value == 3000 and candidate_pairs.value < 0.15 * 3000 * 104


def test_audit_measures_recall_and_falls_back_to_exact_search(spark):
    vectors = np.random.default_rng(0).normal(size=(2000, 16))
    df = embeddings(spark, vectors)
    expected = brute_force_top_k(vectors, 50)

    def search(min_recall):
        config = TreeSearchConfig(factor=1000, leaf_size=4, min_recall=min_recall)
        return nearest_neighbours(
            df, df.filter("vec_id % 50 = 0"), how=config
        ).collect()

    approx_rows = search(0)
    assert approx_rows[0].audited_recall == pytest.approx(recall(approx_rows, expected))
    assert recall(approx_rows, expected) < 0.9 and recall(search(0.9), expected) == 1


def test_ignores_invalid_and_duplicate_rows(spark):
    vectors = [
        [1.0, 0.0],
        [-2.0, 1.0],
        [-2.0, 1.0],
        [0.0, 3.0],
        [9.0, 9.0],
        [5.0],
        *INVALID_VECTORS,
    ]
    df = embeddings(spark, vectors, [0, 1, 1, 2, None, *range(3, 10)])
    df = with_clashing_columns(df, "score", "rank", "vector")
    actual = nearest_neighbours(df, df.filter("vec_id NOT IN (1, 2)")).collect()
    assert sorted(row[:4] for row in actual) == [(0, 1, 2, 0.0), (0, 2, 1, -2.0)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest_neighbours(df, df.limit(0)).count() == 0


def test_recall_on_sample_data(spark, sample):
    rows = (
        spark.read.parquet(str(sample / "embeddings.parquet"))
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_top_k([row.embedding for row in rows], 20)
    actual = embedding_neighbours(spark, sample).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
