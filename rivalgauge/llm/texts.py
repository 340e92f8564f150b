"""Helpers for mapping a function over slices of texts and splitting texts into words.

Words repeat, so both splitters dictionary-encode their output as distinct words plus indices.
Expensive per-word operations then run only once per distinct word.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rivalgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    weighted_chunks,
)

SLICE_BYTES = 8 << 20

# Possible leading bytes of a whitespace character in UTF-8.
_MAY_START_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Text `i` consists of `different[j]` for each `j` in `indices[offsets[i]:offsets[i + 1]]`.
    """

    different: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.different.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def spelt_with(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the tokens and offsets of the distinct words into those of the full texts."""
        expanded = to_list_array(tokens, offsets).take(self.indices)
        return expanded.values.to_numpy(), expanded.offsets.to_numpy()[
            self.offsets
        ].astype(np.int64)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each holding about `slice_bytes` or a single longer text."""
    return weighted_chunks(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    result_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the trailing text column with the `result_schema` columns that `func` computes.

    `func` receives one slice of texts at a time, with nulls replaced by empty strings.
    """
    schema = StructType(
        [*df.schema.fields[:-1], *StructType.fromDDL(result_schema).fields]
    )
    names = schema.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch.columns[-1], slice_bytes):
                *passthrough, texts = batch[chunk].columns
                yield pa.record_batch([*passthrough, *func(texts.fill_null(""))], names)

    return df.mapInArrow(apply, schema)


def split_ascii_words(texts: pa.Array) -> EncodedWords:
    """Lowercase A-Z and split the texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = word_lists.value_lengths().fill_null(0).to_numpy()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces in UTF-8 bytes that are definitely not followed by whitespace.

    The split pattern of byte-level tokenizers always starts a new match at such a space, and
    the preceding matches are the same as if the text ended there.
    """
    starts = data == ord(" ")
    starts[:-1] &= ~_MAY_START_SPACE[data[1:]]
    starts[-1:] = False
    return starts


def pretokenize(texts: pa.Array) -> EncodedWords:
    """Split the texts at their `word_starts` so that each piece can be tokenized independently."""
    data, offsets = from_binary_array(texts)
    is_boundary = np.append(word_starts(data), True)
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    dictionary = encoded.dictionary.cast(pa.string())
    return EncodedWords(
        dictionary, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )
