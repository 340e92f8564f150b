"""Test the suffix tree against a dict-based reference and check that probabilities sum to 1."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pytest
import regex
from pyspark.sql.functions import col, lit, when

from rivalgauge.llm import suffix_tree
from rivalgauge.llm.jobs import document_scores
from rivalgauge.llm.suffix_tree import (
    DEPTH,
    DISCOUNT,
    MIN_COUNT,
    MIN_DIVERGENCE,
    score_texts,
)
from rivalgauge.sources.folders import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import session_settings, shuffle_row_counts

BEGIN, END = " begin", " end"


def marked(text):
    lowercased = regex.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return (BEGIN, *regex.findall(r"[^\x20\x09-\x0D]+", lowercased), END)


class ReferenceSuffixTree:
    def __init__(self, texts, least):
        self.counts = Counter(
            words[start : start + size]
            for words in map(marked, texts)
            for size in range(1, DEPTH + 2)
            for start in range(len(words) - size + 1)
        )
        self.tokens = {
            ngram[0]: n for ngram, n in self.counts.items() if ngram[1:] == () != ngram
        }
        self.tokens.pop(BEGIN, None)
        self.total = sum(self.tokens.values())
        self.listed = defaultdict(set)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= least:
                self.listed[ngram[:-1]].add(ngram[-1])
        self.backoff = cache(self.backoff)
        divergent = [context for context in list(self.listed) if self.diverges(context)]
        self.states = {
            context[start:] for context in divergent for start in range(len(context))
        }

    def probability(self, context, word):
        if not context:
            return (self.tokens.get(word, 0) + 1) / (self.total + len(self.tokens) + 1)
        lower_order_prob = self.probability(context[1:], word)
        successors = self.listed[context]
        if word not in successors:
            return self.backoff(context) * lower_order_prob
        discounted = self.counts[*context, word] - DISCOUNT
        return (
            discounted + DISCOUNT * len(successors) * lower_order_prob
        ) / self.counts[context]

    def rest(self, context, words):
        return 1 - sum(self.probability(context, word) for word in words)

    def backoff(self, context):
        return self.rest(context, self.listed[context]) / self.rest(
            context[1:], self.listed[context]
        )

    def diverges(self, context):
        successors = self.listed[context]
        pairs = [
            (self.probability(context, w), self.probability(context[1:], w))
            for w in successors
        ]
        pairs.append(
            (self.rest(context, successors), self.rest(context[1:], successors))
        )
        kl_divergence = sum(p * math.log(p / q) for p, q in pairs)
        return self.counts[context] * kl_divergence >= MIN_DIVERGENCE * len(successors)

    def row(self, text):
        words, base_score, score = marked(text), 0, 0
        for i in range(1, len(words)):
            context = words[max(0, i - DEPTH) : i]
            while context and context not in self.states:
                context = context[1:]
            base_score += math.log10(self.probability((), words[i]))
            score += math.log10(self.probability(context, words[i]))
        return (
            len(words) - 1,
            sum(word in self.tokens for word in words),
            self.total,
            base_score,
            score,
        )


def phrases(seed):
    """Generate text in which predicting the word after "of" requires a two-word context."""
    rng = random.Random(seed)
    phrase_pool = ["cup of tea", "Glass of milk", "loaf of bread"]
    return " ".join(
        rng.choice([*phrase_pool, f"w{rng.randrange(900)}"]) for _ in range(30)
    )


def figures(row):
    return row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score


@pytest.mark.parametrize("min_share", [1e-6, 0.02])
def test_scores_match_reference_tree(spark, min_share):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(20_000, 1),
        *map(phrases, range(200)),
    ]
    scores_df = score_texts(
        documents(spark, texts), col("doc_id") % 4 == 0, min_share=min_share
    )
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 4]
    tree = ReferenceSuffixTree(train_texts, MIN_COUNT)
    assert ("cup", "of") in tree.states and ("tea", "cup", "of") not in tree.states
    for row, text in zip(scores_df.orderBy("doc_id").collect(), texts, strict=True):
        assert figures(row) == pytest.approx(tree.row(text), rel=1e-9)


def test_learns_rare_phrase_regardless_of_min_share(spark):
    phrase = "pinch of sea salt"
    texts = [*[phrase] * (1 + MIN_COUNT), *map(phrases, range(50))]
    scores_df = score_texts(documents(spark, texts), col("doc_id") == 0, min_share=1.0)
    row = scores_df.filter("held_out").first()
    tree = ReferenceSuffixTree(texts[1:], MIN_COUNT)
    assert {("pinch", "of"), ("sea",), ("salt",)} <= tree.states
    assert figures(row) == pytest.approx(tree.row(phrase), rel=1e-9)
    words = marked(phrase)
    total_depth = sum(
        words[start:end] in tree.states
        for end in range(len(words))
        for start in range(end)
    )
    assert row.mean_depth == pytest.approx(total_depth / row.n_tokens)


def test_duplicates_score_identically_and_only_result_remains_in_checkpoint_dir(spark):
    texts = [phrases(seed % 40) for seed in range(100)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        existing_paths = set(checkpoint_dir.iterdir())
        rows = score_texts(
            documents(spark, texts), lit(False), min_share=0.01
        ).collect()
    assert len({(row.doc_id % 40, row.base_score, row.score) for row in rows}) == 40
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_scores_are_independent_of_common_context_threshold(spark, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(phrases, range(60))]
    docs_df = documents(spark, texts, [i % 40 or None for i in range(len(texts))])

    def compute_scores(common_share):
        monkeypatch.setattr(suffix_tree, "_COMMON_SHARE", common_share)
        return Counter(score_texts(docs_df, col("doc_id") % 4 == 0).collect())

    assert compute_scores(0.0) == compute_scores(2.0)


def test_smoothing_and_divergence_check_avoid_shuffling_common_context_ngrams(
    spark, tmp_path
):
    word_id = col("id")
    unigrams_df = spark.range(2001).select(
        word_id.alias("key"),
        when(word_id == 0, 6000).otherwise(3).alias("count"),
        lit(1e-4).alias("probability"),
        lit(None).cast("bigint").alias("context"),
    )
    bigram_cols = {
        "key": -word_id,
        "context": word_id * 0,
        "suffix": word_id,
        "count": lit(3),
    }
    bigrams_df = spark.range(1, 2001).withColumns(bigram_cols).drop("id")
    level_df = suffix_tree._level(
        bigrams_df, unigrams_df, 100, MIN_DIVERGENCE, Folder(spark, tmp_path)
    )
    rows = level_df.collect()
    assert len(rows) == 2000 and sum(row.is_first for row in rows) == 1
    assert sum(shuffle_row_counts(level_df)) < 100


def test_probabilities_sum_to_one_for_every_state():
    tree = ReferenceSuffixTree(map(phrases, range(100)), MIN_COUNT)
    for context in tree.states:
        assert tree.rest(context, [*tree.tokens, "unseen"]) == pytest.approx(
            0, abs=1e-9
        )


def test_base_scores_for_duplicate_and_null_rows(spark):
    docs_df = documents(spark, ["a B", "a B", None, "b c"], [1, 1, None, 2])
    docs_df = with_clashing_columns(docs_df, "score", "held_out", "key")
    rows = score_texts(docs_df, col("doc_id") == 2).orderBy("doc_id").collect()
    # The training set has "a" twice, "b" twice and three end markers: 7 tokens, 3 distinct.
    assert [row[:5] for row in rows] == [
        (None, False, 1, 1, 7),
        (1, False, 3, 3, 7),
        (1, False, 3, 3, 7),
        (2, True, 3, 2, 7),
    ]
    expected_probs = [4 / 11, 36 / 11**3, 36 / 11**3, 12 / 11**3]
    assert [10**row.base_score for row in rows] == pytest.approx(expected_probs)
    assert {figures(row)[1:] for row in score_texts(docs_df, lit(True)).collect()} == {
        (0, 0, 0, 0)
    }
    assert score_texts(docs_df.limit(0), lit(False)).count() == 0


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    rows = document_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline)
