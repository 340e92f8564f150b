"""Test the conversation trie against a dict-based reference. All turns are synthetic."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from rivalgauge.llm.jobs import shared_openings
from rivalgauge.llm.prefix_trie import prefix_trie
from rivalgauge.llm.ternary_tree import TernaryTree
from rivalgauge.sources.tables import local_table
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows, get_job_sql

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_turns_df(spark, rows):
    columns = ("conv_id", "turn", "role", "text")
    return local_table(
        spark, [dict(zip(columns, row)) for row in rows], TURNS_SCHEMA
    ).coalesce(3)


def ends(*conv_ids):
    return hashlib.sha256(",".join(map(str, sorted(conv_ids))).encode()).hexdigest()


def reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    return [
        (
            *(
                min(ids),
                len(prefix),
                min(ids_by_prefix[prefix[:-1]]) if prefix else None,
                len(ids),
            ),
            *(child_counts[prefix], leaf_counts[prefix], saved_tokens[prefix]),
            ends(*(conv_id for conv_id in ids if conversations[conv_id] == prefix)),
        )
        for prefix, ids in ids_by_prefix.items()
    ]


@pytest.mark.parametrize(
    ("shard_turns", "path_turns"), [(1, 100), (13, 2), (10_000, 100)]
)
def test_trie_matches_reference_across_shard_and_path_sizes(
    spark, shard_turns, path_turns
):
    rng = random.Random(shard_turns)
    turn_pool = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "grüß 😀"),
        ("use", "rhi"),
        ("bot", ""),
    ]
    common_turns = (turn_pool[0], turn_pool[2], turn_pool[0])
    conversations = {
        conv_id: tuple(rng.choices(turn_pool, [6, 2, 2, 1, 1], k=rng.randrange(7)))
        for conv_id in rng.sample(range(-50, 2000), 400)
    }
    conversations |= dict.fromkeys(list(conversations)[::3], common_turns)
    rows = [
        (id_, i, *turn)
        for id_, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    conversations_df = make_turns_df(spark, [(conv_id,) for conv_id in conversations])
    turns_df = make_turns_df(spark, rng.sample(rows, len(rows)))
    trie_df = prefix_trie(turns_df, conversations_df, shard_turns, path_turns)
    assert_same_rows(trie_df, reference_trie(conversations))


def test_trie_handles_nulls_duplicates_and_long_text(spark):
    long_text = "é" * 1_000_000
    rows = [
        *[(1, None, None, None), (1, 5, "a", long_text), (1, 5, "b", "no")],
        *[(10, -3, "", ""), (10, 0, "a", long_text)],
        *[(9, 0, None, ""), (9, 1, "a", long_text)],
        *[(2, 0, "", None), (2, 1, "a", f"{long_text}!"), (2, 1, "a", f"{long_text}!")],
        (None, 0, "a", "lost"),
    ]
    turns_df = with_clashing_columns(
        make_turns_df(spark, rows), "depth", "size", "path", "digest"
    )
    assert_same_rows(
        prefix_trie(turns_df),
        [
            (1, 0, None, 4, 1, 2, 4_000_000, ends()),
            (1, 1, 1, 4, 2, 2, 4_000_000, ends()),
            (1, 2, 1, 3, 1, 1, 4_000_000, ends(9, 10)),
            (1, 3, 1, 1, 0, 1, 0, ends(1)),
            (2, 2, 1, 1, 1, 1, 0, ends()),
            (2, 3, 2, 1, 0, 1, 0, ends(2)),
        ],
    )
    assert prefix_trie(turns_df.limit(0)).count() == 0
    root_only = [(1, 0, None, 4, 0, 1, 0, ends(1, 2, 9, 10))]
    assert_same_rows(prefix_trie(turns_df.limit(0), turns_df), root_only)


def test_handles_conversations_longer_than_path_limit(spark):
    rows = [
        (conv_id, turn, "user", "ok")
        for conv_id in (1, 2)
        for turn in range(5000 * conv_id)
    ]
    nodes = (
        prefix_trie(make_turns_df(spark, rows), shard_turns=100)
        .orderBy("depth")
        .collect()
    )
    assert [node.saved_tokens for node in nodes] == [
        10_000,
        *range(10_000, 0, -2),
        *[0] * 5000,
    ]
    assert {node.n_leaves for node in nodes} == {1} and nodes[5001][:3] == (2, 5001, 1)


def test_median_insertion_balances_siblings():
    tree = TernaryTree([[symbol] for symbol in range(1000)])

    def height(node):
        return (
            0
            if node < 0
            else 1 + max(height(tree.lower[node]), height(tree.higher[node]))
        )

    assert height(tree.equal[0]) == math.ceil(math.log2(1001))


def test_sample_output_matches_reference_sql(spark, sample):
    assert assert_matches_sql(
        shared_openings(spark, sample), sample, get_job_sql(shared_openings)
    )
