"""Test byte-level BPE encoding against tiktoken, and the encode/decode round trip."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from rivalgauge.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode,
    encode,
    encode_and_decode,
    read_ranks,
    resolve_tokenizer_path,
)
from rivalgauge.llm.jobs import RANK_FILE, token_round_trip
from rivalgauge.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aab  \n\t'.0é漢😀\u00a0\u2028\u3000",
    "'s",
    "the",
    " the",
    "ing",
    "==",
    "\r\n",
    " —",
]


def reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, name):
    rng = random.Random(1)
    ranks = read_ranks(resolve_tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(60_000, 1),
        "a" * 10_001,
        "ab" * 3000,
        " " * 999 + "x",
        "=" * 777,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    texts += [token.decode(errors="ignore") for token in list(ranks)[::7]]
    encoded_df = encode(documents(spark, texts), ranks, replay_bytes=20_000)
    rows = (
        encoded_df.withColumn("decoded", decode("token_ids", ranks))
        .orderBy("doc_id")
        .collect()
    )
    reference_encode = reference_encoder(ranks)
    assert [row.token_ids for row in rows] == [
        reference_encode(text or "") for text in texts
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]


def test_pretokenization_matches_tiktoken_across_code_points(spark):
    # With these ranks, a letter or digit merges with the next byte unless pre-tokenization splits them.
    pairs = [bytes([first, byte]) for first in b"a0" for byte in range(256)]
    tokens = [*(bytes([byte]) for byte in range(256)), *pairs]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{char} 0{char} " for char in characters[offset::6])
        for offset in range(6)
    ]
    actual_ids = (
        encode(documents(spark, texts), ranks).toArrow().sort_by("doc_id")["token_ids"]
    )
    reference_encode = reference_encoder(ranks)
    assert all(
        np.array_equal(ids.values, reference_encode(text))
        for ids, text in zip(actual_ids, texts)
    )


def test_merges_lowest_rank_first_and_breaks_ties_left_to_right(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
    }
    rows = (
        encode(documents(spark, ["abc", "aaaaa", "aab"]), ranks)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == [[97, 256], [258, 258, 97], [97, 257]]


def test_handles_edge_case_rows_and_unknown_token_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    docs_df = with_clashing_columns(
        documents(spark, ["a", "a", None], [1, 1, None]), "token_ids"
    )
    assert encode(docs_df, ranks).collect() == [(1, [97]), (1, [97]), (None, [])]
    assert encode(docs_df.limit(0), ranks).count() == 0
    id_rows = [{"ids": ids} for ids in ([104, 105], [], None, [104, 999], [-1], [None])]
    ids_df = local_table(spark, id_rows, "ids array<bigint>").coalesce(1)
    decoded_df = ids_df.select(decode("ids", ranks))
    assert [row[0] for row in decoded_df.collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_single_pass_round_trip_handles_edge_case_rows(spark):
    ranks = read_ranks(resolve_tokenizer_path(RANK_FILE))
    texts = [*EDGE_CASE_TEXTS * 2, random_text(60_000, 1)]
    docs_df = with_clashing_columns(
        documents(spark, texts, [None] * len(texts)), "tokens", "decoded"
    )
    packed_ids = (
        np.array(reference_encoder(ranks)(text or ""), "<u4").tobytes()
        for text in texts
    )
    expected = [
        (None, id_bytes, (text or "").encode())
        for id_bytes, text in zip(packed_ids, texts)
    ]
    assert encode_and_decode(docs_df, ranks).collect() == expected
    assert encode_and_decode(docs_df.limit(0), ranks).count() == 0


def test_sample_digests_match_reference(spark, sample):
    reference_encode = reference_encoder(read_ranks(resolve_tokenizer_path(RANK_FILE)))

    def build_expected_row(doc):
        ids = np.array(reference_encode(doc.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        )
        return doc.doc_id, len(ids), *digests

    docs = spark.read.parquet(str(sample / "documents.parquet")).collect()
    assert sorted(token_round_trip(spark, sample).collect()) == sorted(
        map(build_expected_row, docs)
    )
