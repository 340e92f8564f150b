"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions and
mapped to a Hilbert curve index. Documents are concatenated in that order and the token stream is
split into fixed-length sequences, so only the final sequence can be partially filled.

Texts are tokenized once. Only keys and lengths are range-sorted; the tokens are shuffled once, in
the join with their positions.
"""

import json
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from rivalgauge.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    weighted_chunks,
)
from rivalgauge.llm.byte_bpe import SPLIT_PATTERN
from rivalgauge.llm.texts import map_texts, pretokenize, word_starts
from rivalgauge.sources.folders import stored

SEQUENCE_LENGTH = 1024
NUM_FEATURES = 1024
DIMENSIONS = 6

_KEY_BITS = 62
# Equivalent pattern that avoids a regex stack overflow on runs of millions of whitespace chars.
_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{256})*\s{1,256}(?!\S)")


def _load_tokenizer_ranks(tokenizer_path: str | os.PathLike) -> dict[bytes, int]:
    """Load token ranks from a plain byte-level BPE `tokenizers` file with ids in merge order."""
    config = json.loads(Path(tokenizer_path).read_bytes())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    has_non_special = not all(token["special"] for token in config["added_tokens"])
    if (
        config["normalizer"]
        or has_non_special
        or not expected.items() <= pre_tokenizer.items()
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if merged != sorted(merged, key=model["vocab"].get):
        raise ValueError(f"the ids of {tokenizer_path} do not follow its merges")
    # Printable bytes map to themselves; the rest map to code points starting at 256.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = enumerate((byte for byte in range(256) if byte not in printable), 256)
    byte_map = dict(zip(printable, printable)) | dict(remapped)
    tokens = [*map(chr, byte_map), *merged]
    return {
        token.translate(byte_map).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


class _WordTokenizer:
    """Byte-level BPE tokenizer that encodes each distinct word in a batch of texts once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int32)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Special tokens are treated as plain text."""
        words = pretokenize(texts)
        data, offsets = from_binary_array(words.different)
        # Per-call overhead dominates, so concatenate words that the tokenizer will split again.
        can_concat = np.append(word_starts(data), False)[offsets]
        can_concat[:-1] &= np.diff(offsets) > 1
        runs = to_binary_array(data, offsets[~can_concat]).cast(pa.string()).to_pylist()
        ids = np.concatenate(
            [np.empty(0, dtype), *map(self._encoding.encode_to_numpy, runs)]
        )
        word_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return words.spelt_with(ids.astype(dtype), word_offsets)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of coordinates below `2 ** bits`.

    Based on Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = axis >> level & 1 == 1
            swap_bits = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_reflect, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are the key's Gray code.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _compute_document_keys(
    ids: np.ndarray,
    offsets: np.ndarray,
    feature_map: np.ndarray,
    projection: np.ndarray,
) -> np.ndarray:
    n_features, dimensions = projection.shape
    points = np.empty((len(offsets) - 1, dimensions))
    for chunk in weighted_chunks(np.diff(offsets) + n_features, 1 << 20):
        bounds = offsets[chunk.start : chunk.stop + 1]
        bins = (
            offsets_to_run_ids(bounds) * n_features
            + feature_map[ids[bounds[0] : bounds[-1]]]
        )
        counts = np.bincount(bins, minlength=(len(bounds) - 1) * n_features).reshape(
            -1, n_features
        )
        # Integer-valued sums are exact in any order, so keys are deterministic across task retries.
        vectors = np.rint(16 * np.sqrt(counts))
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        points[chunk] = vectors @ projection / norms
    bits = _KEY_BITS // dimensions
    return hilbert_keys((np.tanh(points) + 1) / 2 * ((1 << bits) - 1), bits)


def _positions(tokenized: DataFrame) -> DataFrame:
    """Return each `row` with its start `position` in the Hilbert-ordered token stream."""
    sort_keys = ["curve_key", "id", "row"]
    # Range boundaries are sampled, so materialize: both passes must see the same partitions.
    partitioned = stored(
        tokenized.select(*sort_keys, "doc_tokens")
        .repartitionByRange(*sort_keys)
        .withColumn("slice", spark_partition_id())
    )
    totals = partitioned.groupBy("slice").agg(F.sum("doc_tokens").alias("tokens"))
    # This global window holds only one row per partition.
    running_total = F.sum("tokens").over(Window.orderBy("slice"))
    partition_offsets = totals.select(
        "slice", (running_total - col("tokens")).alias("shift")
    )
    local_end = F.sum("doc_tokens").over(
        Window.partitionBy("slice").orderBy(*sort_keys)
    )
    position = col("shift") + local_end - col("doc_tokens")
    return partitioned.join(partition_offsets, "slice").select(
        "row", position.alias("position")
    )


def _split_into_pieces(
    batch: pa.RecordBatch, length: int, dtype: np.dtype
) -> pa.RecordBatch:
    ids, offsets = from_binary_array(batch["tokens"], dtype)
    starts = batch["position"].to_numpy()
    ends = starts + np.diff(offsets)
    counts = (ends - 1) // length - starts // length + 1
    doc_idx = offsets_to_run_ids(lengths_to_offsets(counts))
    seq_ids = concat_ranges(starts // length, counts)
    piece_starts = np.maximum(starts[doc_idx], seq_ids * length)
    lengths = np.minimum(ends[doc_idx], (seq_ids + 1) * length) - piece_starts
    return pa.record_batch(
        {
            "id": batch["id"].take(doc_idx),
            "start": piece_starts - starts[doc_idx],
            "length": lengths,
            "doc_tokens": batch["doc_tokens"].take(doc_idx),
            "sequence_id": seq_ids,
            "offset": piece_starts % length,
            "curve_key": batch["curve_key"].take(doc_idx),
            "tokens": to_binary_array(ids.astype("<u4"), lengths_to_offsets(lengths)),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    length: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
    dimensions: int = DIMENSIONS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents, each followed by `separator_id`, into sequences of `length` tokens.

    Returns one row per piece (the part of a document in one sequence) with the document id,
    `start` (token offset in the document), `length`, `doc_tokens`, `sequence_id`, `offset` in the
    sequence, `curve_key`, and `tokens` as little-endian unsigned 32-bit integers.

    A null or empty text yields only the separator, and a long text spans multiple sequences.
    Key ties are broken by id, so a large group of duplicates is spread across tasks. Every row is
    packed, including duplicate rows and rows with a null id. Other columns are ignored; empty
    input yields no pieces.
    """
    tokenizer = _WordTokenizer(_load_tokenizer_ranks(tokenizer_path))
    dtype = np.min_scalar_type(max(tokenizer.size, separator_id))
    rng = np.random.default_rng(0)
    feature_map = rng.integers(NUM_FEATURES, size=tokenizer.size)
    # Each projection vector sums to zero, which cancels the component common to all texts.
    signs = np.resize([-1.0, 1.0], NUM_FEATURES)
    projection = np.stack([rng.permutation(signs) for _ in range(dimensions)], axis=1)

    def tokenize(texts: pa.Array) -> Sequence[pa.Array | np.ndarray]:
        ids, offsets = tokenizer.encode(texts, dtype)
        keys = _compute_document_keys(ids, offsets, feature_map, projection)
        sizes = np.diff(offsets) + 1
        return (
            keys,
            sizes,
            to_binary_array(
                np.insert(ids, offsets[1:], separator_id), lengths_to_offsets(sizes)
            ),
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in weighted_chunks(batch["doc_tokens"].to_numpy(), 1 << 21):
                yield _split_into_pieces(batch[chunk], length, dtype)

    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    tokenized_schema = "curve_key bigint, doc_tokens bigint, tokens binary"
    tokenized = map_texts(texts, tokenize, tokenized_schema)
    tokenized = stored(tokenized.withColumn("row", monotonically_increasing_id()))
    schema = f"""
        id {texts.dtypes[0][1]}, start bigint, length bigint, doc_tokens bigint,
        sequence_id bigint, offset bigint, curve_key bigint, tokens binary"""
    with_positions = tokenized.join(_positions(tokenized), "row")
    return with_positions.mapInArrow(split_batches, schema).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens`, `piece_offsets` and `tokens`.

    Sequences are padded to `length` unless their token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "tokens"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    tokens = aggregate("pieces.tokens", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length)
    padding = lit(pad_id.to_bytes(4, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        rpad(tokens, (4 * padded_length).cast("int"), padding).alias("tokens"),
    )
