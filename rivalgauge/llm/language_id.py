"""Two-stage language identification: predict the family, then the language within that family.

Both stages use one-vs-one classification: a linear SVM over hashed byte n-grams is trained for each
pair of classes, and the class with the most votes is chosen. This lets the SVMs within a family
focus on the small differences between related languages. Each SVM is trained by a single task on a
bounded sample; prediction reads full texts and requires no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    length,
    lit,
    pmod,
    posexplode,
    substr,
    xxhash64,
)

from rivalgauge.llm.arrays import (
    to_list_array,
    chunks,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
)
from rivalgauge.llm.texts import map_texts
from rivalgauge.llm.vectors import as_matrix
from rivalgauge.operators.groups import top_rows
from rivalgauge.sources.folders import stored
from rivalgauge.sources.tables import local_table

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1500
MIN_SCORE = 0.55

# ISO 639-1 codes by language family. Other labels are clustered into families by text similarity.
FAMILIES = {
    "austronesian": "id jv mg mi ms su tl".split(),
    "baltic": "lt lv".split(),
    "bantu": "rw sn sw xh zu".split(),
    "celtic": "br cy ga gd".split(),
    "dravidian": "kn ml ta te".split(),
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi".split(),
    "indo-aryan": "as bn gu hi mr ne or pa si ur".split(),
    "iranian": "fa ku ps tg".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "semitic": "am ar he mt".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "turkic": "az kk ky tk tr tt ug uz".split(),
    "uralic": "et fi hu".split(),
}

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_TEXT_BATCH_SIZE = 32
_MAX_FAMILY_SIZE = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE_BYTE = ord(" ")
# Map every non-letter ASCII character to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE_BYTE for b in range(256)], np.uint8
)

_SVM_COST = 2.0
_GRADIENT_TOLERANCE = 0.05
_SCORE_SLOPE = 4.0


def _vectorize(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative hashed n-gram frequencies."""
    data, offsets = from_binary_array(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.int64)
    for chunk in chunks(len(data), 1 << 18):
        size, flat_indices = chunk.stop - chunk.start, []
        window = _BYTE_NORMALIZATION_TABLE[
            data[chunk.start : chunk.stop + _MAX_NGRAM_LENGTH]
        ]
        window = np.pad(window, (0, _MAX_NGRAM_LENGTH), constant_values=_SPACE_BYTE)
        row_offsets = (
            offsets_to_run_ids(np.clip(offsets, chunk.start, chunk.stop))
            * _NUM_FEATURES
        )
        # N-grams never contain two consecutive spaces, so they cannot span adjacent texts.
        can_extend = (window[:-1] != _SPACE_BYTE) | (window[1:] != _SPACE_BYTE)
        hashes = np.zeros(size, np.uint32)
        is_valid = np.ones(size, bool)
        for step in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes + window[step : step + size]) * _HASH_MULTIPLIER
            mask = is_valid if step else window[:size] != _SPACE_BYTE
            flat_indices.append((row_offsets + (hashes >> 32 - _FEATURE_BITS))[mask])
            is_valid &= can_extend[step : step + size]
        counts += np.bincount(np.concatenate(flat_indices), minlength=len(counts))
    frequencies = counts.astype(np.float32).reshape(len(texts), _NUM_FEATURES)
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    return np.sqrt(frequencies, out=frequencies)


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """Holds one row of `weights` per pair of `classes`; a positive margin favors the first."""

    classes: Sequence[str]
    weights: np.ndarray

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's predicted class index and its minimum margin, which breaks ties."""
        num_classes = len(self.classes)
        first, second = np.triu_indices(num_classes, 1)
        margins = np.full((len(vectors), num_classes, num_classes), np.inf)
        margins[:, first, second] = np.einsum("tf,df->td", vectors, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        votes = (margins > 0).sum(axis=2)
        top_margins = np.where(
            votes == votes.max(axis=1, keepdims=True), min_margins, -np.inf
        )
        return top_margins.argmax(axis=1), top_margins.max(axis=1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A two-stage model: a family classifier, plus one language classifier per family."""

    between_families: _OneVsOneClassifier
    within_families: Sequence[_OneVsOneClassifier]

    @property
    def languages(self) -> list[str]:
        return sorted(
            language for family in self.within_families for language in family.classes
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred`, `family` and `score`; see `identify_languages`."""

        @arrow_udf("lang_pred string, family string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            slices = chunks(len(texts), _TEXT_BATCH_SIZE)
            return pa.concat_arrays(
                [self._predict(texts[chunk].fill_null("")) for chunk in slices]
            )

        return predict_udf(text)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        families = np.full(len(texts), None)
        scores = np.zeros(len(texts))
        vectors = _vectorize(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.within_families:
            family_indices, family_margins = self.between_families.decide(vectors)
            for idx in np.unique(family_indices[has_letter]):
                mask = has_letter & (family_indices == idx)
                classifier = self.within_families[idx]
                language_indices, margins = classifier.decide(vectors[mask])
                languages[mask] = np.array(classifier.classes, object)[language_indices]
                families[mask] = self.between_families.classes[idx]
                min_margins = np.minimum(margins, family_margins[mask])
                scores[mask] = 1 / (1 + np.exp(-_SCORE_SLOPE * min_margins))
        columns = (
            pa.array(languages, pa.string()),
            pa.array(families, pa.string()),
            scores,
        )
        return pa.StructArray.from_arrays(columns, ["lang_pred", "family", "score"])


def _vectorize_sparse(texts: pa.Array) -> Sequence[pa.Array]:
    features, values = [], []
    for chunk in chunks(len(texts), _TEXT_BATCH_SIZE):
        vectors = _vectorize(texts[chunk])
        offsets = lengths_to_offsets(np.count_nonzero(vectors, axis=1))
        features.append(to_list_array(np.nonzero(vectors)[1].astype(np.int16), offsets))
        values.append(to_list_array(vectors[vectors != 0], offsets))
    return pa.concat_arrays(features), pa.concat_arrays(values)


def _fit_binary_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss and balanced class weights.

    Uses the dual coordinate descent of Hsieh et al. (2008), which is guaranteed to converge.
    """
    features, offsets = from_list_array(examples["features"].combine_chunks())
    values, _ = from_list_array(examples["values"].combine_chunks())
    labels = examples["side"].to_numpy()
    ridge = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0)) / _SVM_COST
    order = np.lexsort(
        (labels, examples["excerpt"].to_numpy(), examples["lot"].to_numpy())
    )
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > _GRADIENT_TOLERANCE:
        max_gradient = 0.0
        for row in rng.permutation(order):
            row_slice = slice(offsets[row], offsets[row + 1])
            margin = labels[row] * (weights[features[row_slice]] @ values[row_slice])
            gradient = margin - 1 + ridge[row] * duals[row]
            if duals[row] > 0 or gradient < 0:
                step = max(-gradient / (1 + ridge[row]), -duals[row])
                duals[row] += step
                weights[features[row_slice]] += step * labels[row] * values[row_slice]
                max_gradient = max(max_gradient, abs(gradient))
    return pa.table(
        {"duel": examples["duel"][:1], "weights": [weights.astype(np.float32)]}
    )


def _lookup_family(language: str, families: Mapping[str, Sequence[str]]) -> str | None:
    code = language.lower().replace("_", "-").partition("-")[0]
    return next((family for family, codes in families.items() if code in codes), None)


def _compute_centroid(examples: pa.Table) -> pa.Table:
    sorted_examples = examples.sort_by("lot")
    features, values = (
        pc.list_flatten(sorted_examples[name]) for name in ("features", "values")
    )
    total = np.bincount(features.to_numpy(), values.to_numpy(), _NUM_FEATURES).astype(
        np.float32
    )
    return pa.table(
        {"lang": examples["lang"][:1], "centroid": [total / np.linalg.norm(total)]}
    )


def cluster_by_similarity(similarities: np.ndarray) -> list[list[int]]:
    """Group items into small clusters using average-linkage agglomerative clustering.

    The size limit roughly minimizes the number of pairwise SVMs between and within clusters.
    Merging stops at the mean pairwise similarity, but not before clusters are half full on average.
    """
    n = len(similarities)
    max_size = max(_MAX_FAMILY_SIZE, math.ceil((2 * n) ** (1 / 3)))
    clusters = [[item] for item in range(n)]
    sizes = np.ones(n)
    linkage = np.where(np.eye(n), -np.inf, similarities.astype(float))
    mean_similarity = (similarities.sum() - similarities.trace()) / max(n * (n - 1), 1)
    while True:
        i, j = sorted(np.unravel_index(linkage.argmax(), linkage.shape))
        can_stop = np.count_nonzero(sizes) <= max(2 * n / max_size, max_size)
        if linkage[i, j] <= (mean_similarity if can_stop else -np.inf):
            return [sorted(cluster) for cluster in clusters if cluster]
        merged = np.average(linkage[[i, j]], axis=0, weights=sizes[[i, j]])
        clusters[i], clusters[j] = clusters[i] + clusters[j], []
        sizes[i], sizes[j] = len(clusters[i]), 0
        linkage[i] = linkage[:, i] = np.where(
            sizes + sizes[i] <= max_size, merged, -np.inf
        )
        linkage[j] = linkage[:, j] = -np.inf


def _infer_families(
    examples: DataFrame, languages: Sequence[str]
) -> dict[str, list[str]]:
    """Cluster languages into families `other`, `other-2`, etc. by centroid cosine similarity."""
    full_texts = examples.filter((col("excerpt") == 0) & col("lang").isin(*languages))
    centroids_df = full_texts.groupBy("lang").applyInArrow(
        _compute_centroid, "lang string, centroid array<float>"
    )
    table = centroids_df.toArrow().sort_by("lang")
    names = table["lang"].to_pylist()
    centroids = as_matrix(table["centroid"], np.float32)
    return {
        f"other-{idx}" if idx > 1 else "other": [names[member] for member in cluster]
        for idx, cluster in enumerate(cluster_by_similarity(centroids @ centroids.T), 1)
    }


def fit_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Train a language identifier on labelled texts that contain a letter; ignore other rows.

    Up to `texts_per_language` distinct texts are sampled per language by text hash, so duplicates
    count once. Each is used both in full and as a short excerpt, to handle short inputs better.
    The same limit applies to each class of a pairwise SVM.

    Any number and format of labels is supported. Labels missing from `families` are clustered into
    small families by text similarity. Each pairwise SVM takes 64 KiB, so model size depends only
    on the labels: about 30 MB for 100 languages.
    """
    labelled = docs.select(col(language_column).cast("string"), text_column).toDF(
        "lang", "text"
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("lot", xxhash64("text"))
    text_hashes = labelled.select("lang", "lot").distinct()
    sampled = stored(top_rows(text_hashes, ["lang"], ["lot"], texts_per_language))
    max_hashes = dict(sorted(sampled.groupBy("lang").agg(F.max("lot")).collect()))
    examples = _build_training_examples(labelled, sampled, max_hashes)
    by_family = {}
    for language in max_hashes:
        by_family.setdefault(_lookup_family(language, families), []).append(language)
    if unmapped := by_family.pop(None, None):
        examples = stored(examples)
        for name, languages in _infer_families(examples, unmapped).items():
            by_family.setdefault(name, []).extend(languages)
    class_sets = [
        list(by_family.values()),
        *([[code] for code in codes] for codes in by_family.values()),
    ]
    pairs = [pair for class_set in class_sets for pair in combinations(class_set, 2)]
    weights = iter(
        _fit_pairwise_svms(examples, pairs, texts_per_language) if pairs else ()
    )

    def build_classifier(classes: Sequence[str]) -> _OneVsOneClassifier:
        weight_rows = [next(weights) for _ in combinations(classes, 2)]
        return _OneVsOneClassifier(
            classes, np.array(weight_rows, np.float32).reshape(-1, _NUM_FEATURES)
        )

    return LanguageIdentifier(
        build_classifier(list(by_family)), [*map(build_classifier, by_family.values())]
    )


def _build_training_examples(
    labelled: DataFrame, sampled: DataFrame, max_hashes: Mapping[str, int]
) -> DataFrame:
    """Return sparse feature vectors for the `sampled` texts and for an `excerpt` of each."""
    # Filter on each language's largest sampled hash to keep all other texts out of the shuffle.
    max_hash_map = create_map(
        *(lit(item) for pair in max_hashes.items() for item in pair)
    )
    is_sampled = col("lot") <= max_hash_map.cast("map<string, bigint>")[col("lang")]
    texts = labelled.filter(is_sampled).dropDuplicates(["lang", "lot"])
    excerpt = substr("text", pmod("lot", length("text")) / 2, 8 + pmod("lot", 47))
    variants = posexplode(array("text", excerpt)).alias("excerpt", "text")
    texts = texts.join(sampled, ["lang", "lot"]).select("lang", "lot", "rank", variants)
    return map_texts(
        texts, _vectorize_sparse, "features array<smallint>, values array<float>"
    )


def _fit_pairwise_svms(
    examples: DataFrame,
    pairs: Sequence[tuple[Sequence[str], Sequence[str]]],
    texts_per_class: int,
) -> np.ndarray:
    """Fit one binary SVM per pair of language lists and return the weight matrix."""
    assignments = [
        {
            "duel": pair_id,
            "side": label,
            "lang": code,
            "quota": -(-texts_per_class // len(codes)),
        }
        for pair_id, pair in enumerate(pairs)
        for label, codes in zip((1, -1), pair)
        for code in codes
    ]
    schema = "duel int, side int, lang string, quota int"
    fitted = (
        examples.join(local_table(examples.sparkSession, assignments, schema), "lang")
        .filter(col("rank") <= col("quota"))
        .groupBy("duel")
        .applyInArrow(_fit_binary_svm, "duel int, weights array<float>")
    )
    weights = fitted.toArrow().sort_by("duel")["weights"]
    return pc.list_flatten(weights).to_numpy().reshape(len(pairs), _NUM_FEATURES)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `family` and a `score` between 0 and 1, predicted from each full text.

    The score increases with the predicted class's minimum margin across both stages; 0.5 is the
    decision boundary. Exact ties resolve to the first family, then to its first language by name.
    Null texts and texts without letters get `und` with score 0, as do all texts if the identifier
    has no languages. Each input row, including duplicates, produces one output row. Existing
    columns with these names are overwritten.
    """
    prediction = identifier.predict(text_column)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "family", "score")}
    )


def filter_by_language_score(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose language score is above `min_score`, unchanged.

    If the identifier has no languages, only texts without letters are filtered out.
    """
    if not identifier.languages:
        return docs.filter(col(text_column).rlike(r"\p{L}"))
    return docs.filter(identifier.predict(text_column)["score"] > min_score)
