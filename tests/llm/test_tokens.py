"""Tests for tokenization, the token count cache, the entropy coder and the token store."""

import json
import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.errors import MissingInputError, UnreadableInputError
from riskframe.llm import queries
from riskframe.llm.__main__ import main
from riskframe.llm.rans import PRECISION, FrequencyTable
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.token_store import read_token_store, write_token_store
from riskframe.llm.tokenizer import Encoder, Tokenizer, resolve_tokenizer_path
from riskframe.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def library(name):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=str(tokenizer_path(name))
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return Encoder(tokenizer_path(name).read_bytes(), name != PIECES)


TEXT_FRAGMENTS = [
    *"aZéßÿ×Σİ中😀 \n\t\r.,!?;:'<|09\u0301\u00a0\u0085\u2003\u2028\u3000\u1680\u180e\x1c\x00",
    *(
        " ",
        "  ",
        " the",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECES])
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=8,
    )
)
@settings(max_examples=400, deadline=None, database=None)
def test_token_ids_match_reference_tokenizer_on_full_texts(name, texts):
    expected = list(map(library(name), texts))
    column = pa.array(texts, pa.string())
    assert encoder(name).by_piece == (name != PIECES)
    assert [ids.tolist() for ids in encoder(name).encode(column)] == expected
    assert encoder(name).count(column).tolist() == list(map(len, expected))


def test_add_prefix_space_disables_piecewise_encoding():
    config = json.loads(tokenizer_path(BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert not Encoder(json.dumps(config).encode(), True).by_piece


def test_caches_only_new_distinct_texts(spark, tmp_path):
    def check_counts_and_get_cache_size(name, texts):
        tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(name))
        rows = sorted(
            count_tokens(documents(spark, texts), tokenizer, str(tmp_path)).collect()
        )
        assert [row.n_tokens for row in rows] == [
            len(library(name)(text or "")) for text in texts
        ]
        return spark.read.parquet(str(tmp_path)).count()

    assert (
        check_counts_and_get_cache_size(BYTE_BPE, ["a b", "a b", "a  b", None, ""]) == 3
    )
    assert (
        check_counts_and_get_cache_size(BYTE_BPE, ["a b", "new words", "new words"])
        == 4
    )
    assert check_counts_and_get_cache_size(PIECES, ["a b"]) == 5


def test_uses_cached_count_instead_of_encoding(spark, tmp_path):
    tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(BYTE_BPE))
    cache_df = spark.range(2).selectExpr(
        "unhex(sha2('a b', 256)) AS digest", "99L AS n_tokens"
    )
    cache_df.write.parquet(f"{tmp_path}/tokenizer_version={tokenizer.version}")
    counts_df = count_tokens(documents(spark, ["a b"]), tokenizer, str(tmp_path))
    assert counts_df.collect() == [(0, 3, 99)]


def test_count_tokens_handles_edge_cases_and_empty_input(spark, tmp_path):
    tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(BYTE_BPE))
    assert count_tokens(documents(spark, []), tokenizer, str(tmp_path)).collect() == []
    actual = count_tokens(
        make_edge_case_documents(spark), tokenizer, str(tmp_path)
    ).collect()
    texts = [(row[0], row[1] or "") for row in EDGE_CASE_ROWS]
    expected = (
        (doc_id, len(text.encode()), len(library(BYTE_BPE)(text)))
        for doc_id, text in texts
    )
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("count", [0, 1, 511, 513, 1025, 40_000, 1_200_001])
@pytest.mark.parametrize("alphabet", [1, 2, 70_000])
def test_decodes_full_and_partial_blocks(count, alphabet):
    symbols = np.random.default_rng(count).zipf(1.2, count) % alphabet
    table = FrequencyTable.of_counts(np.bincount(symbols, minlength=alphabet))
    assert table.frequencies.sum() == (1 << PRECISION if count else 0)
    block = table.encode(symbols)
    for start, end in [(0, count), (count // 2, count * 19 // 20), (count, count)]:
        assert np.array_equal(table.decode(block, start, end), symbols[start:end])


def test_encoded_size_is_close_to_entropy_bound():
    symbols = np.random.default_rng(0).zipf(1.2, 1 << 20) % 5000
    counts = np.bincount(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert len(FrequencyTable.of_counts(counts).encode(symbols)) < 1.03 * entropy_bytes


def test_detects_corruption_and_mismatched_frequency_table():
    table = FrequencyTable.of_counts(np.array([5, 3, 0, 1]))
    block = table.encode(np.resize([0, 1, 0, 3], 3000))
    # Flip one bit in each copy to simulate corruption.
    bit_flipped_blocks = (
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :]
        for i in range(0, len(block), 7)
    )
    for corrupt_block in [*bit_flipped_blocks, block[:-4], b""]:
        with pytest.raises(UnreadableInputError):
            table.decode(corrupt_block)
    with pytest.raises(UnreadableInputError, match="another table"):
        FrequencyTable.of_counts(np.array([5, 3, 0, 2])).decode(block)
    with pytest.raises(ValueError, match="does not occur"):
        table.encode(np.array([2]))


def stored(df):
    rows = sorted(df.collect(), key=lambda row: row.start)
    assert [row.start for row in rows[1:]] == [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def test_multi_block_store_preserves_order_and_supports_range_reads(spark, tmp_path):
    texts = [generate_text(seed, seed % 90) for seed in range(300)]
    tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(WORD_BPE))
    path = str(tmp_path)
    write_token_store(
        documents(spark, texts), tokenizer, 70_000, path, block_tokens=700
    )
    expected = [
        (doc_id, [*library(WORD_BPE)(text), 70_000])
        for doc_id, text in enumerate(texts)
    ]
    assert spark.read.parquet(f"{path}/shards").count() > 1
    assert stored(read_token_store(spark, path)) == expected
    offsets = [0, *accumulate(len(ids) for _, ids in expected)]
    assert (
        stored(read_token_store(spark, path, offsets[100] + 1, offsets[200]))
        == expected[101:201]
    )
    assert stored(read_token_store(spark, path, offsets[50] + 1, offsets[50] + 2)) == []


def test_token_store_handles_edge_cases_and_empty_input(spark, tmp_path):
    tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(WORD_BPE))
    write_token_store(
        make_edge_case_documents(spark),
        tokenizer,
        2,
        f"{tmp_path}/odd",
        block_tokens=1000,
    )
    actual = stored(read_token_store(spark, f"{tmp_path}/odd"))
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        11,
        2**62,
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], [*library(WORD_BPE)(row[1] or ""), 2]) for row in EDGE_CASE_ROWS
    )
    write_token_store(documents(spark, []), tokenizer, 2, f"{tmp_path}/empty")
    assert read_token_store(spark, f"{tmp_path}/empty").collect() == []
    with pytest.raises(MissingInputError):
        read_token_store(spark, f"{tmp_path}/unfinished")


def test_queries_match_reference_tokenizer(spark, tiny_dir):
    expected_counts = []
    expected_index = []
    offset = 0
    for doc_id, text in sorted(
        load_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    ):
        n_tokens = len(library(BYTE_BPE)(text))
        ids = np.array([*library(WORD_BPE)(text), 2], "<u4")
        expected_counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 512))
        expected_index.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.token_counts(spark, tiny_dir).collect()) == expected_counts
    assert sorted(queries.packed_token_ids(spark, tiny_dir).collect()) == expected_index


def test_cli_persists_token_store(spark, tiny_dir, tmp_path):
    path_args = [
        "--data",
        tiny_dir,
        "--output",
        f"{tmp_path}/index",
        "--keep",
        f"{tmp_path}/store",
    ]
    main(["packed_token_ids", *path_args])
    index = queries.token_store_index(spark, f"{tmp_path}/store")
    assert sorted(index.collect()) == sorted(
        spark.read.parquet(f"{tmp_path}/index").collect()
    )
