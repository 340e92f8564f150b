"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its output is materialized as Parquet in the cluster's shared storage and read back, so losing an
executor recomputes at most part of one stage. Columns outside the `documents` schema pass through
every stage except the last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rivalgauge.llm.byte_bpe import resolve_tokenizer_path
from rivalgauge.llm.jobs import TOKENIZER_FILE, build_secret_scanner
from rivalgauge.llm.language_id import fit_identifier, filter_by_language_score
from rivalgauge.llm.minhash import drop_near_duplicates
from rivalgauge.llm.packing import pack_documents
from rivalgauge.llm.secret_scan import redact_secrets
from rivalgauge.sources.folders import stored
from rivalgauge.sources.tables import read_table_all_columns


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labels and drop documents that match no known language.

    Null or empty texts, texts without letters and ties between languages are dropped. A null or
    incorrect label does not cause a document to be dropped. Duplicate rows are kept, and texts
    are classified without truncation.
    """
    return filter_by_language_score(docs, fit_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest id in each group.

    Documents with null or empty text or a null id are always kept. Texts are compared without
    truncation, and the similarity threshold is inclusive.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and recompute `n_chars`. No rows are dropped.

    Null text stays null and has a null length; empty text stays empty. Texts are scanned without
    truncation, and a value is redacted if the forest's vote is tied.
    """
    redacted_df = redact_secrets(
        docs, build_secret_scanner(spark, sf_dir), path_column="source"
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and split it into segments of packed sequences.

    Null or empty text yields only the separator token, and long texts span multiple sequences.
    Ties in curve position are broken by document id.
    """
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Stage outputs are deleted when the application exits, so write the result out to keep it.
    """
    docs = read_table_all_columns(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
