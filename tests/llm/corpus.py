"""Synthetic texts, vectors and DataFrame builders for the corpus tests."""

import random

import numpy as np

from rivalgauge.sources.tables import local_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    " Leading and trailing  blanks ",
    "ÉCOLE école STRASSE İstanbul",
    "no\u00a0break \u00a0 and\u2003wide \u3000spaces\x85\x1c",
    "nul\x00inside 😀😀 漢字かな",
    "12345 !!! ... 678",
    "it's they'll I'M 'quoted' <|endoftext|>",
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def random_text(num_words: int, seed: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, texts, ids=None, langs=None):
    ids, langs = ids or range(len(texts)), langs or [None] * len(texts)
    rows = [
        {"doc_id": i, "text": text, "lang": lang}
        for i, text, lang in zip(ids, texts, langs)
    ]
    return local_table(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def embeddings(spark, vectors, ids=None, labels=None):
    ids, labels = ids or range(len(vectors)), labels or [0] * len(vectors)
    vector_lists = (
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    )
    rows = [
        {"vec_id": i, "embedding": v, "label": label}
        for i, v, label in zip(ids, vector_lists, labels)
    ]
    return local_table(spark, rows, EMBEDDINGS_SCHEMA).coalesce(3)


def with_clashing_columns(df, *column_names):
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in ("id", "row", "a.b", *column_names))
    )


def make_clustered_vectors(count, dimensions, num_clusters=25, noise_std=0.01):
    """Generate unit vectors tightly clustered around random centroids."""
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(num_clusters, dimensions))
    vectors = centroids[np.arange(count) % num_clusters] + rng.normal(
        0, noise_std, (count, dimensions)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantised_inner_products(vectors):
    """Return pairwise inner products after casting the vectors to float32 and quantising them."""
    quantised = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    return (quantised @ quantised.T).tolist()
