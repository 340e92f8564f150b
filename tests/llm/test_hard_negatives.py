"""Test hard negative mining against brute force, and lookup tables against matrix multiplication."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from rivalgauge.llm import hard_negatives
from rivalgauge.llm.hard_negatives import (
    to_bit_planes,
    compute_inner_products,
    mine_hard_negatives,
    build_subset_sum_tables,
)
from rivalgauge.llm.jobs import training_triples
from rivalgauge.llm.vectors import smallest_int_dtype
from tests.llm.corpus import embeddings, quantised_inner_products, with_clashing_columns
from tests.support import assert_matches_sql, collect_rows, get_job_sql


def reference_triples(vectors, labels, anchors, percents):
    rows = []
    scores = quantised_inner_products(vectors)
    for anchor in anchors:
        anchor_scores = scores[anchor]
        ranked = sorted(range(len(anchor_scores)), key=lambda i: (-anchor_scores[i], i))
        positives = [i for i in ranked if labels[i] == labels[anchor] and i != anchor]
        negatives = [i for i in ranked if labels[i] != labels[anchor]]
        for positive in positives[:5]:
            lower_bound, upper_bound = (
                percent * anchor_scores[positive] for percent in percents
            )
            hard_negative_ids = [
                i
                for i in negatives
                if lower_bound <= 100 * anchor_scores[i] <= upper_bound
            ]
            for rank, negative in enumerate(hard_negative_ids[:5], 1):
                rows.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        anchor_scores[positive],
                        anchor_scores[negative],
                    )
                )
    return sorted(rows)


@settings(deadline=None)
@given(st.integers(0, 20), st.integers(0, 28), st.integers(0, 28), st.booleans())
def test_lookup_tables_give_exact_inner_products(
    dimensions, anchor_bits, candidate_bits, use_extremes
):
    rng = np.random.default_rng(dimensions)

    def generate_vectors(count, bits):
        bounds = (-(2**bits), 2**bits - 1)
        shape = (count, dimensions)
        values = (
            rng.choice(bounds, shape) if use_extremes else rng.integers(*bounds, shape)
        )
        values[0] = bounds[0]
        return values.astype(smallest_int_dtype(2**bits))

    anchors = generate_vectors(3, anchor_bits)
    candidates = generate_vectors(9, candidate_bits)
    expected = anchors.astype(object) @ candidates.astype(object).T if dimensions else 0
    assert (
        compute_inner_products(
            build_subset_sum_tables(anchors), to_bit_planes(candidates)
        )
        == expected
    ).all()


@pytest.mark.parametrize(
    ("dimensions", "size", "percents"), [(3, 0.01, (80, 100)), (21, 1, (65, 110))]
)
def test_triples_match_reference_with_ties_duplicates_and_label_skew(
    spark, dimensions, size, percents
):
    rng = np.random.default_rng(dimensions)
    vectors = size * rng.normal(size=(900, dimensions))
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(900) < 0.4, 0, rng.integers(1, 150, 900)).tolist()
    embeddings_df = embeddings(spark, vectors, labels=labels)
    anchors_df = embeddings_df.filter("vec_id % 7 = 0")
    triples_df = mine_hard_negatives(
        embeddings_df, anchors_df, percents=percents, shard_size=80, block_size=70
    )
    expected = reference_triples(vectors, labels, range(0, 900, 7), percents)
    assert len(expected) > 1000 and sorted(collect_rows(triples_df)) == expected


def test_merges_mixed_bit_width_shards_to_reduce_anchor_replication(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 12, 60 * parallelism)
    vectors = rng.normal(size=(len(labels), 10)) * 2.0 ** (labels[:, None] % 4)
    original_visit_shards = hard_negatives.visit_shards
    shard_counts = []

    def spy_visit_shards(shards_df, *args):
        shard_counts.append(shards_df.count())
        return original_visit_shards(shards_df, *args)

    monkeypatch.setattr(hard_negatives, "visit_shards", spy_visit_shards)
    embeddings_df = embeddings(spark, vectors, labels=labels.tolist())
    triples_df = mine_hard_negatives(
        embeddings_df, embeddings_df.filter("vec_id % 9 = 0"), shard_size=10
    )
    expected = reference_triples(vectors, labels, range(0, len(labels), 9), (80, 100))
    assert (
        len(expected) > 10 * parallelism
        and sorted(collect_rows(triples_df)) == expected
    )
    assert shard_counts[0] >= 6 * parallelism and shard_counts[1] == parallelism


def test_score_bounds_are_inclusive_and_string_labels_are_supported(spark):
    components = [1, 100, -5, 101, 100, 80, 79, -4, -5]
    embeddings_df = embeddings(
        spark, [[value / 256] for value in components], labels=[0] * 3 + [1] * 6
    )
    embeddings_df = embeddings_df.withColumn(
        "label", when(col("label") == 0, "cat").otherwise("dog")
    )
    triples_df = mine_hard_negatives(embeddings_df, embeddings_df.filter("vec_id = 0"))
    assert sorted(collect_rows(triples_df)) == [
        (0, 1, 1, 4, 100, 100),
        (0, 1, 2, 5, 100, 80),
    ]


def test_handles_edge_case_rows(spark):
    vectors = [
        [0.0, 0.0],
        *[[1.0, 0.0]] * 5,
        [1.0],
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [],
    ]
    ids = [0, 1, 2, 2, 3, None, *range(4, 9)]
    labels = [0, 0, 1, 1, None, *[1] * 6]
    embeddings_df = with_clashing_columns(
        embeddings(spark, vectors, ids, labels), "name", "rank", "vector"
    )
    assert sorted(collect_rows(mine_hard_negatives(embeddings_df, embeddings_df))) == [
        (0, 1, 1, 2, 0, 0)
    ]
    assert mine_hard_negatives(embeddings_df.limit(0), embeddings_df).count() == 0
    assert mine_hard_negatives(embeddings_df, embeddings_df.limit(0)).count() == 0


def test_sample_matches_sql(spark, sample):
    assert assert_matches_sql(
        training_triples(spark, sample), sample, get_job_sql(training_triples)
    )
