"""Test held-out language identification accuracy on sample data and similar synthetic languages."""

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import when

from rivalgauge.llm.jobs import document_languages
from rivalgauge.llm.language_id import (
    LanguageIdentifier,
    fit_identifier,
    identify_languages,
    filter_by_language_score,
    cluster_by_similarity,
)
from tests.llm.corpus import documents, with_clashing_columns

# Languages in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk en er et lig hed ø",
    "sv": "sk en er et lig hed ö",
    "es": "la os de que ra mi ción",
    "pt": "la os de que ra mi ção",
    "pt-XX": "la os de que ra mi nh",
    "ru": "ов ни ст пр ая",
    "made-up": "zu xi qo",
}


def make_synthetic_text(lang, seed, num_words=40):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_corpus(spark, base_seed, count=350):
    langs = [list(SYLLABLES)[i % len(SYLLABLES)] for i in range(count)]
    texts = [make_synthetic_text(lang, base_seed + i) for i, lang in enumerate(langs)]
    return documents(spark, texts, langs=langs)


def make_hundred_language_corpus(spark, seed, texts_per_language):
    """Build a corpus of 20 families with five languages each.

    The first letter of a label such as `hcx_Latn` identifies its family.
    """

    def make_syllables(name, count):
        rng = random.Random(name)
        return ["".join(rng.choices(ascii_lowercase, k=3)) for _ in range(count)]

    langs = [
        f"{family}{member}x_Latn"
        for family in ascii_lowercase[:20]
        for member in "abcde"
    ]
    rng, langs = random.Random(seed), langs * texts_per_language
    vocabularies = (
        make_syllables(lang[0], 12) + make_syllables(lang, 4) for lang in langs
    )
    return documents(
        spark,
        [" ".join(rng.choices(vocab, k=60)) for vocab in vocabularies],
        langs=langs,
    )


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_identifier(make_corpus(spark, 0), texts_per_language=40)


def test_distinguishes_similar_languages_within_family(spark, identifier):
    rows = identify_languages(make_corpus(spark, 1000), identifier).collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    families = {row.lang: row.family for row in rows}
    assert [families[lang] for lang in SYLLABLES] == [
        *["germanic"] * 2,
        *["romance"] * 3,
        "slavic",
        "other",
    ]


def test_infers_families_and_classifies_hundred_unlisted_languages(spark):
    identifier = fit_identifier(make_hundred_language_corpus(spark, 0, 8))
    families = (
        "".join(lang[0] for lang in classifier.classes)
        for classifier in identifier.within_families
    )
    assert sorted(families) == [letter * 5 for letter in ascii_lowercase[:20]]
    rows = identify_languages(
        make_hundred_language_corpus(spark, 1, 3), identifier
    ).collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.97


@pytest.mark.parametrize("count", [1, 2, 64, 500])
def test_pairwise_classifier_count_is_bounded_for_unrelated_languages(count):
    clusters = cluster_by_similarity(np.eye(count))
    assert sorted(item for cluster in clusters for item in cluster) == list(
        range(count)
    )
    assert (
        sum(math.comb(len(classes), 2) for classes in [clusters, *clusters])
        <= 15 * count
    )


def reference_prediction(identifier, text):
    data = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text.lower()} ".encode())
    ngrams = (
        data[i : i + size] for size in range(1, 5) for i in range(len(data) - size + 1)
    )
    counts = Counter()
    for ngram in ngrams:
        ngram_hash = 0
        for byte in ngram:
            ngram_hash = (ngram_hash + byte) * 0x9E3779B1 % 2**32
        counts[ngram_hash >> 18] += ngram != b" " and b"  " not in ngram
    features = {
        bucket: math.sqrt(count / counts.total()) for bucket, count in counts.items()
    }

    def predict_class(classifier):
        margins = [[] for _ in classifier.classes]
        for (left_margins, right_margins), weights in zip(
            combinations(margins, 2), classifier.weights
        ):
            left_margins.append(
                sum(
                    value * float(weights[bucket]) for bucket, value in features.items()
                )
            )
            right_margins.append(-left_margins[-1])
        class_scores = [
            (sum(m > 0 for m in class_margins), min(class_margins, default=math.inf))
            for class_margins in margins
        ]
        return class_scores.index(max(class_scores)), max(class_scores)[1]

    family, family_margin = predict_class(identifier.between_families)
    language, language_margin = predict_class(identifier.within_families[family])
    score = 1 / (1 + math.exp(-4 * min(family_margin, language_margin)))
    return identifier.within_families[family].classes[language], pytest.approx(
        score, abs=1e-5
    )


def test_predictions_match_one_vs_one_reference(spark, identifier):
    texts = [
        f"{make_synthetic_text(lang, n, 3 * n).title()}, 12!"
        for lang in SYLLABLES
        for n in range(1, 6)
    ]
    for row in identify_languages(documents(spark, texts), identifier).collect():
        assert (row.lang_pred, row.score) == reference_prediction(identifier, row.text)


def test_exact_tie_predicts_first_language_and_is_filtered_out(spark, identifier):
    classifiers = identifier.between_families, *identifier.within_families
    family_classifier, *language_classifiers = (
        replace(clf, weights=0 * clf.weights) for clf in classifiers
    )
    zero_weight_model = LanguageIdentifier(family_classifier, language_classifiers)
    docs_df = documents(spark, [make_synthetic_text("ru", 1)])
    assert identify_languages(docs_df, zero_weight_model).select(
        "lang_pred", "score"
    ).first() == ("da", 0.5)
    assert filter_by_language_score(docs_df, zero_weight_model).isEmpty()


def test_duplicates_and_partitioning_do_not_change_model(spark, identifier):
    refitted = fit_identifier(
        make_corpus(spark, 0).union(make_corpus(spark, 0)).repartition(5),
        texts_per_language=40,
    )
    assert np.array_equal(
        refitted.between_families.weights, identifier.between_families.weights
    )


def test_handles_edge_case_texts_and_long_mixed_language_text(spark, identifier):
    long_text = (
        f"{make_synthetic_text('es', 1, 2000)} {make_synthetic_text('ru', 1, 100_000)}"
    )
    texts = [
        None,
        "",
        "12 + 3 = 15 €😀",
        long_text,
        make_synthetic_text("da", 1).upper(),
        make_synthetic_text("da", 1),
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "score", "lang_pred")
    rows = identify_languages(docs_df, identifier).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "ru", "da", "da"]
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert 0.5 < rows[4].score == rows[5].score <= 1
    assert sorted(
        row.doc_id for row in filter_by_language_score(docs_df, identifier).collect()
    ) == [3, 4, 5]
    assert identify_languages(docs_df.limit(0), identifier).count() == 0


@pytest.mark.parametrize(("lang", "predicted"), [(None, ("und", 0)), ("da", ("da", 1))])
def test_fewer_than_two_languages(spark, lang, predicted):
    docs_df = with_clashing_columns(
        documents(spark, ["sken", "123"], langs=[lang, "sv"]), "lot", "rank"
    )
    identifier = fit_identifier(docs_df)
    assert (
        identify_languages(docs_df, identifier).select("lang_pred", "score").first()
        == predicted
    )
    assert [
        row.text for row in filter_by_language_score(docs_df, identifier).collect()
    ] == ["sken"]


def test_held_out_predictions_are_accurate_with_masked_labels(spark, sample):
    docs_df = spark.read.parquet(str(sample / "documents.parquet"))
    true_labels = {
        doc.doc_id: doc.lang
        for doc in docs_df.collect()
        if zlib.crc32(b"%d" % doc.doc_id) % 4 == 2
    }
    masked_df = docs_df.withColumn(
        "lang", when(docs_df.doc_id.isin(*true_labels), "xx").otherwise(docs_df.lang)
    )
    rows = (
        document_languages(spark, {"documents": masked_df}).filter("held_out").collect()
    )
    assert len(rows) == len(true_labels)
    assert np.mean([true_labels[row.doc_id] == row.lang_pred for row in rows]) > 0.97
