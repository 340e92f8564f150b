"""Vectorized byte-level BPE encoding and decoding.

Each task concatenates the distinct words of a batch into one linked list of byte tokens. An
inverted index maps each mergeable pair to its positions. Merges are applied in rank order, each to
all of its positions at once, and only the two pairs adjacent to a merge are reindexed. No shuffle
is needed, and the token ids do not depend on how the corpus is partitioned or batched.
"""

import base64
import heapq
import os
import sys
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from rivalgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    chunks,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    position_in_run,
    run_start_mask,
    weighted_chunks,
)
from rivalgauge.llm.texts import SLICE_BYTES, map_texts, pretokenize

# Pre-tokenization pattern. Merges never cross the boundary between two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1
# One placeholder per UTF-8 byte length. None of them is a letter, a digit or whitespace.
_SYMBOLS = {1: "#", 2: "¤", 3: "€", 4: "𝄞"}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def _stand_ins() -> dict[int, str]:
    """Map each letter and digit unknown to tiktoken to a placeholder of the same UTF-8 length.

    tiktoken applies the rank files at serving time, so splitting must match its Unicode version.
    """
    all_chars = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    byte_ranks, unknown = {bytes([byte]): byte for byte in range(256)}, set()
    for category in (r"\p{L}", r"\p{N}"):
        encoding = tiktoken.Encoding(
            category, pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        known = encoding.decode(encoding.encode_ordinary(all_chars))
        unknown |= set(regex.findall(category, all_chars)).difference(known)
    return {ord(char): _SYMBOLS[len(char.encode())] for char in unknown}


class _MergeTable:
    """Lookup from a token pair to its merged token. A token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(pair_ranks, np.int64))
        self._ranks = np.array([*pair_ranks.values(), _NONE], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id of each pair, or `_NONE` if it cannot be merged."""
        return self._ranks[self._pairs.get_indexer(left.astype(np.int64) << 32 | right)]


class _PairIndex:
    """Inverted index from merge rank to the positions of the pairs with that rank."""

    def __init__(self, size: int) -> None:
        self.rank_at = np.full(size, _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []

    def file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs that now start at `positions`, invalidating earlier entries for them."""
        self.rank_at[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        positions, ranks = positions[order], ranks[order]
        run_starts = np.flatnonzero(run_start_mask(ranks))
        bounds = pairwise([*run_starts.tolist(), len(ranks)])
        for rank, (start, end) in zip(ranks[run_starts].tolist(), bounds):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._pending, rank)
            self._positions[rank].append(positions[start:end])

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank and its sorted valid positions until the index is empty."""
        while self._pending:
            rank = heapq.heappop(self._pending)
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                yield rank, np.sort(positions)


def _apply_merges(
    data: np.ndarray, offsets: np.ndarray, merges: _MergeTable
) -> np.ndarray:
    """Apply BPE merges to the words in `data`, which are delimited by `offsets`.

    Returns the id of the token starting at each byte, or `_NONE` where no token starts.
    """
    # Append a sentinel with no token. The links at both ends of every word point to it.
    tokens = np.append(merges.of_byte[data], np.int32(_NONE))
    positions = np.arange(len(data), dtype=np.int32)
    prev_pos = np.append(positions - 1, np.int32(_NONE))
    next_pos = positions + 1
    prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = _NONE
    index = _PairIndex(len(data))

    def reindex(left_pos: np.ndarray) -> None:
        index.file(left_pos, merges.rank(tokens[left_pos], tokens[next_pos[left_pos]]))

    for chunk in chunks(len(data), 1 << 20):
        reindex(positions[chunk])
    for rank, left_pos in index.in_rank_order():
        overlaps = next_pos[left_pos[:-1]] == left_pos[1:]
        if overlaps.any():
            # In a run such as "aaaaa", merge every other pair, starting from the left.
            left_pos = left_pos[position_in_run(np.append(True, ~overlaps)) % 2 == 0]
        right_pos = next_pos[left_pos]
        tokens[left_pos], tokens[right_pos], index.rank_at[right_pos] = (
            rank,
            _NONE,
            _NONE,
        )
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[right_pos]] = left_pos
        predecessors = prev_pos[left_pos]
        is_unmerged = (predecessors != _NONE) & np.append(
            True, predecessors[1:] != left_pos[:-1]
        )
        reindex(np.concatenate([predecessors[is_unmerged], left_pos]))
    return tokens[:-1]


class _Encoder:
    """Encodes a batch of texts by splitting its distinct words and applying the BPE merges."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._merges = _MergeTable(ranks)
        self._stand_ins = _stand_ins()

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pretokenize(texts)
        data, word_offsets = from_binary_array(words.different)
        lengths = np.fromiter(self._match_lengths(words.different), int)
        tokens = _apply_merges(data, lengths_to_offsets(lengths), self._merges)
        starts = np.flatnonzero(tokens != _NONE)
        return to_list_array(
            *words.spelt_with(tokens[starts], np.searchsorted(starts, word_offsets))
        )

    def _match_lengths(self, words: pa.Array) -> Iterator[int]:
        split = regex.compile(SPLIT_PATTERN).findall
        for word in words.to_numpy(zero_copy_only=False):
            for match in split(
                word if word.isascii() else word.translate(self._stand_ins)
            ):
                yield len(match.encode())


class _Decoder:
    """Decodes lists of token ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ids = pa.array(list(ranks.values()))
        self._tokens = pa.array(list(ranks), pa.binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        tokens = self._tokens.take(pc.index_in(ids, self._ids.cast(ids.type)))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(tokens, offsets), b""),
            None,
        )


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
    replay_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's id and the `token_ids` of its full text, without special tokens.

    `ranks` must come from BPE training and contain all 256 single bytes. When pairs of the same
    rank overlap, the leftmost merges first. A null or empty text produces no tokens, and a text
    longer than `replay_bytes` is encoded in one piece. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    encoder = _Encoder(ranks)
    return map_texts(
        docs.select(id_column, text_column),
        lambda texts: [encoder.encode(texts)],
        "token_ids array<int>",
        replay_bytes,
    )


def decode(token_ids: Column | str, ranks: dict[bytes, int]) -> Column:
    """Decode an array of token ids to bytes, or to null if it is null or has an unknown id."""
    decoder = _Decoder(ranks)

    @arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        batches = weighted_chunks(
            id_lists.value_lengths().fill_null(0).to_numpy(), 1 << 20
        )
        return pa.concat_arrays([decoder.decode(id_lists[batch]) for batch in batches])

    return decoded(token_ids)


def encode_and_decode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode in one pass, returning each row's id, `tokens` and `decoded` bytes.

    Tokens are packed as little-endian uint32, the format that training data loaders memory-map.
    Pairs of equal rank merge left to right. A null or empty text produces two empty values, and
    long texts are not truncated. Each input row produces one output row, including duplicates.
    Other columns are ignored.
    """
    encoder = _Encoder(ranks)
    decoder = _Decoder(ranks)

    def round_trip(texts: pa.Array) -> Sequence[pa.Array]:
        id_lists = encoder.encode(texts)
        ids, offsets = from_list_array(id_lists)
        return to_binary_array(ids.astype("<i4", copy=False), offsets), decoder.decode(
            id_lists
        )

    return map_texts(
        docs.select(id_column, text_column), round_trip, "tokens binary, decoded binary"
    )
