"""Corpus processing jobs for the `documents`, `pages`, `embeddings` and `conversations` tables.

Like all jobs, each takes a SparkSession and its inputs: a directory of `<table>.parquet` files, or
DataFrames keyed by table name. `tokenizer_dir` contains the vocabulary files and defaults to
TOKENIZER_DIR.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from rivalgauge.llm.byte_bpe import (
    encode_and_decode,
    read_ranks,
    resolve_tokenizer_path,
)
from rivalgauge.llm.embedding_dedup import find_near_duplicate_vectors
from rivalgauge.llm.hard_negatives import mine_hard_negatives
from rivalgauge.llm.html_text import extract_main_text
from rivalgauge.llm.language_id import fit_identifier, identify_languages
from rivalgauge.llm.metric_tree import search_top_k
from rivalgauge.llm.minhash import find_near_duplicates
from rivalgauge.llm.packing import pack_documents
from rivalgauge.llm.prefix_trie import prefix_trie
from rivalgauge.llm.secret_scan import (
    SecretScanner,
    build_dictionary,
    fit_scanner,
    scan_secrets,
)
from rivalgauge.llm.starter_findings import generate_starter_findings
from rivalgauge.llm.starter_urls import starter_urls
from rivalgauge.llm.suffix_tree import score_texts
from rivalgauge.llm.url_filter import Rule, fit_url_model, classify_urls
from rivalgauge.llm.vantage_search import nearest_neighbours
from rivalgauge.sources.tables import Inputs, read_table_all_columns, list_table_names

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def _read_optional_table(
    spark: SparkSession, inputs: Inputs, name: str
) -> DataFrame | None:
    return (
        read_table_all_columns(spark, inputs, name)
        if name in list_table_names(spark, inputs)
        else None
    )


def _is_held_out(n_folds: int) -> Column:
    """Hash `doc_id` into `n_folds` folds and flag the one fold held out from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def page_texts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and markup."""
    return extract_main_text(read_table_all_columns(spark, inputs, "pages"))


def embedding_duplicates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and pick one to keep per cluster."""
    return find_near_duplicate_vectors(
        read_table_all_columns(spark, inputs, "embeddings")
    )


def token_round_trip(
    spark: SparkSession, inputs: Inputs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests to verify both steps."""
    ranks = read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    return encode_and_decode(
        read_table_all_columns(spark, inputs, "documents"), ranks
    ).select(
        "doc_id",
        (length("tokens") / 4).cast("bigint").alias("n_tokens"),
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession, inputs: Inputs, rules: Sequence[str] = URL_RULES
) -> DataFrame:
    """Allow or block each page by URL, using the longest matching rule or falling back to a model.

    The model is trained on the `labelled_urls` table if present, otherwise on the starter URLs.
    """
    labelled_df = _read_optional_table(spark, inputs, "labelled_urls")
    model = fit_url_model(starter_urls(spark) if labelled_df is None else labelled_df)
    classified_df = classify_urls(
        read_table_all_columns(spark, inputs, "pages"), model, map(Rule.parse, rules)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def document_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score each document with a suffix tree built with one seventh of the documents held out."""
    return score_texts(
        read_table_all_columns(spark, inputs, "documents"), _is_held_out(7)
    )


def document_duplicates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster exact and near-duplicate documents and pick one to keep per cluster."""
    return find_near_duplicates(read_table_all_columns(spark, inputs, "documents"))


def embedding_neighbours(
    spark: SparkSession, inputs: Inputs, query_every: int = 20
) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by `query_every`."""
    embeddings = read_table_all_columns(spark, inputs, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0)
    )


def embedding_matches(
    spark: SparkSession, inputs: Inputs, query_every: int = 50
) -> DataFrame:
    """Find the exact top 5 matches for each embedding whose id is divisible by `query_every`."""
    embeddings = read_table_all_columns(spark, inputs, "embeddings")
    return search_top_k(embeddings, embeddings.filter(col("vec_id") % query_every == 0))


def training_triples(
    spark: SparkSession, inputs: Inputs, anchor_every: int = 100
) -> DataFrame:
    """Mine positives and hard negatives for embeddings whose id is divisible by `anchor_every`."""
    embeddings = read_table_all_columns(spark, inputs, "embeddings")
    return mine_hard_negatives(
        embeddings, embeddings.filter(col("vec_id") % anchor_every == 0)
    )


def shared_openings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build a trie of conversation turns, with the savings from deduplicating shared prefixes."""
    return prefix_trie(read_table_all_columns(spark, inputs, "conversations"))


def packed_pieces(
    spark: SparkSession, inputs: Inputs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    documents = read_table_all_columns(spark, inputs, "documents")
    return pack_documents(
        documents, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def document_languages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table_all_columns(spark, inputs, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    predictions = identify_languages(
        documents, fit_identifier(documents.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def build_secret_scanner(
    spark: SparkSession, inputs: Inputs, tokenizer_dir: str | None = None
) -> SecretScanner:
    """Fit a scanner on the `labelled_findings` table, falling back to the starter findings."""
    dictionary = build_dictionary(
        read_ranks(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    )
    findings = (
        _read_optional_table(spark, inputs, "labelled_findings") if inputs else None
    )
    labelled_df = (
        generate_starter_findings(spark, dictionary) if findings is None else findings
    )
    return fit_scanner(labelled_df, dictionary)


def document_secrets(
    spark: SparkSession, inputs: Inputs, tokenizer_dir: str | None = None
) -> DataFrame:
    """Detect and redact credentials in each document, using the `source` column as its path."""
    documents = read_table_all_columns(spark, inputs, "documents")
    scanner = build_secret_scanner(spark, inputs, tokenizer_dir)
    return scan_secrets(documents, scanner, path_column="source").select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        "redacted",
    )


JOBS = (
    page_texts,
    url_verdicts,
    document_languages,
    document_duplicates,
    document_secrets,
    document_scores,
    token_round_trip,
    packed_pieces,
    embedding_duplicates,
    embedding_neighbours,
    embedding_matches,
    training_triples,
    shared_openings,
)
