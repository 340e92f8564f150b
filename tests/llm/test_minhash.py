"""Test MinHash deduplication against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import duckdb
import pytest

from rivalgauge.llm import minhash
from rivalgauge.llm.jobs import document_duplicates
from rivalgauge.llm.jobs_sql import DOCUMENT_DUPLICATES
from rivalgauge.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)


def brute_force_dedup(texts):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_id, max_id = sorted([component_ids[left], component_ids[right]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(component_ids)
    ]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(3)}"
    return " ".join(words)


def slice_words(text, start, end):
    return " ".join(text.split()[start:end])


def test_handles_threshold_boundaries_transitive_chains_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "école école",
        random_text(50_000, 0),
        random_text(48_000, 0),
    ]
    for seed in range(1, 60):
        full_text = random_text(8 * seed + 4, seed)
        num_shingles = 8 * seed
        texts += [
            full_text,
            slice_words(full_text, 0, 3 * num_shingles // 4 + 4 - seed % 2),
        ]
    texts += [
        slice_words(random_text(900, 99), start, start + 200)
        for start in range(600, -1, -20)
    ]
    expected = brute_force_dedup(texts)
    assert sorted(find_near_duplicates(documents(spark, texts)).collect()) == expected
    assert expected[-1][2] == len(texts) - 31


@pytest.mark.parametrize(
    "how", [MinHashConfig(), MinHashConfig(block_texts=16, block_shingles=2000)]
)
def test_handles_large_loose_clusters_and_shared_passages(spark, how):
    base_text = random_text(150, 1)
    passage = random_text(70, 2)
    texts = [apply_random_edits(base_text, 1 + seed % 6, seed) for seed in range(200)]
    texts += [
        f"{passage} {random_text(5 + seed % 30, seed + 10)}" for seed in range(150)
    ]
    texts += [f"{text} more" for text in texts[-40:]] + [base_text] * 100
    random.Random(0).shuffle(texts)
    assert sorted(
        find_near_duplicates(documents(spark, texts), how).collect()
    ) == brute_force_dedup(texts)


def test_near_duplicate_cluster_is_not_expanded_into_pairs(spark, monkeypatch):
    tile_sizes = []
    original_forests = minhash._forests

    def spy_forests(tiles_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("leader", "tile").count().collect()
        )
        return original_forests(tiles_df, *args)

    monkeypatch.setattr(minhash, "_forests", spy_forests)
    texts = [f"{random_text(100, 1)} own{i}" for i in range(3000)]
    result_df = find_near_duplicates(
        documents(spark, texts), MinHashConfig(block_texts=50)
    )
    assert result_df.filter("kept").count() == 1
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 5 * len(texts)


def test_scales_linearly_for_texts_sharing_only_a_template(spark, monkeypatch):
    row_counts = []
    original_forests = minhash._forests

    def spy_forests(tiles_df, *args):
        row_counts[-1] += tiles_df.count()
        return original_forests(tiles_df, *args)

    monkeypatch.setattr(minhash, "_forests", spy_forests)
    for count in (1000, 4000):
        texts = [
            f"{random_text(140, 0)} {random_text(60, seed)}" for seed in range(1, count)
        ]
        row_counts.append(0)
        docs_df = documents(spark, [*texts, f"{texts[7]} more"])
        result_df = find_near_duplicates(docs_df, MinHashConfig(block_texts=128))
        assert [row[::2] for row in result_df.filter("NOT kept").collect()] == [
            (count - 1, 7)
        ]
    assert 1000 < row_counts[0] and row_counts[1] <= 5 * row_counts[0]


@pytest.mark.parametrize("broadcast_ids", [0, minhash.BROADCAST_IDS])
def test_drop_preserves_columns_and_deduplicates_repeated_rows(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(minhash, "BROADCAST_IDS", broadcast_ids)
    docs_df = documents(
        spark, ["a", "a", "A", "a", None, None, "b"], [2, 2, 3, None, 4, 5, -6]
    )
    docs_df = with_clashing_columns(docs_df, "kept", "component")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        -6,
        2,
        4,
        5,
    ]


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs_df = with_clashing_columns(
        documents(spark, ["a"] * 4, [2, 2, 3, None]), "n_shingles"
    )
    rows = find_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert rows == [(None, 1, None, True), (2, 1, 2, True), (3, 1, 2, False)]
    assert find_near_duplicates(docs_df.limit(0)).count() == 0


def test_sample_matches_sql(spark, sample):
    table = duckdb.read_parquet(str(sample / "documents.parquet"))
    expected = table.query("documents", DOCUMENT_DUPLICATES).fetchall()
    assert sorted(document_duplicates(spark, sample).collect()) == sorted(expected)
    assert not all(is_kept for *_, is_kept in expected)
