"""Packing preserves every token, fills sequences, and orders documents by Hilbert key."""

import zlib
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivalgauge.llm.byte_bpe import resolve_tokenizer_path
from rivalgauge.llm.jobs import TOKENIZER_FILE, packed_pieces
from rivalgauge.llm.packing import hilbert_keys, pack_documents, assemble_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def unpack_token_ids(tokens):
    return np.frombuffer(tokens, "<u4").tolist()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_concatenate_documents_in_hilbert_order(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x ",
        " y",
        "z  ",
        random_text(30_000, 1),
        *["a copy"] * 300,
    ]
    texts += [
        "\n" * num_newlines + "x"
        for num_newlines in (255, 256, 257, 258, 513, 1_100_000)
    ]
    pieces_df = pack_documents(
        documents(spark, texts), resolve_tokenizer_path(TOKENIZER_FILE), length=64
    )
    curve_order = sorted({(row.curve_key, row.doc_id) for row in pieces_df.collect()})
    expected_ids = sum(
        reference_token_ids(texts[doc_id] for _, doc_id in curve_order), []
    )
    rows = assemble_sequences(pieces_df, 64).orderBy("sequence_id").collect()
    assert len(curve_order) == len(texts)
    assert [row.sequence_id for row in rows] == list(range(-(-len(expected_ids) // 64)))
    assert [token for row in rows for token in unpack_token_ids(row.tokens)][
        : len(expected_ids)
    ] == expected_ids


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b c d", 11)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, padding):
    pieces_df = pack_documents(
        documents(spark, [text]), resolve_tokenizer_path(TOKENIZER_FILE), length=16
    )
    [row] = assemble_sequences(pieces_df, 16, pad_id=300).collect()
    assert (
        unpack_token_ids(row.tokens) == reference_token_ids([text])[0] + [300] * padding
    )


def test_packs_duplicate_and_null_rows(spark):
    docs_df = with_clashing_columns(
        documents(spark, ["a", "a", None], [1, 1, None]), "tokens", "start"
    )
    pieces = (
        pack_documents(docs_df, resolve_tokenizer_path(TOKENIZER_FILE))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.length) for row in pieces] == [(None, 1), (1, 2), (1, 2)]
    assert len({row.offset for row in pieces}) == 3
    assert (
        pack_documents(docs_df.limit(0), resolve_tokenizer_path(TOKENIZER_FILE)).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, ["a"]), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_sample_pieces_cover_documents_and_cluster_by_language(spark, sample):
    docs = (
        spark.read.parquet(str(sample / "documents.parquet"))
        .orderBy("doc_id")
        .collect()
    )
    expected = dict(
        zip((doc.doc_id for doc in docs), reference_token_ids(doc.text for doc in docs))
    )
    pieces = packed_pieces(spark, sample).orderBy("sequence_id", "offset").collect()
    position, doc_order = 0, []
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        token_ids = np.array(expected.pop(doc_id), "<u4")
        start = 0
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (start, len(token_ids))
            assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
            assert 0 < piece.length <= 1024 - piece.offset
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[start : start + piece.length]
            )
            start = start + piece.length
            position = position + piece.length
        assert start == len(token_ids)
        doc_order.append(doc_id)
    lang_by_id = {doc.doc_id: doc.lang for doc in docs}
    assert not expected
    assert (
        np.mean([lang_by_id[a] == lang_by_id[b] for a, b in pairwise(doc_order)]) > 0.8
    )
