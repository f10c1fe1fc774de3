"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwise.llm import bpe, queries
from reelwise.llm.kernels import bpe as kernel
from reelwise.llm.kernels.arrays import to_byte_buffer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_conflicting_columns,
    make_unique_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


@pytest.fixture(scope="module")
def codec():
    return queries.default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def assert_same_encoding(codec, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    actual = codec.encode(pa.array(texts, pa.string())).to_pylist()
    assert [
        text
        for text, ids, expected_ids in zip(texts, actual, expected, strict=True)
        if ids != expected_ids
    ][:5] == []


def test_encodes_edge_case_texts(codec, library):
    repeated_texts = [
        symbol * n
        for symbol in ("a", "-", " ", "\n", "0", "ab", "ÃÂ", "=")
        for n in (*range(1, 70), 129, 5000)
    ]
    special_texts = [
        "<|endoftext|>",
        "a  <|endoftext|> b<|endoftext|><|endoftext|>'s",
        "<|endoftext",
        "it's  I'LL 'tis \n\n x ",
    ]
    assert_same_encoding(
        codec,
        library,
        [
            *EDGE_CASE_TEXTS,
            *repeated_texts,
            *special_texts,
            make_unique_text(0, 8000).replace(" ", ""),
            make_unique_text(1, 60_000),
        ],
    )


def test_encodes_all_tokens_and_random_token_pairs(codec, library):
    tokens = [
        token_bytes.decode(errors="ignore")
        for token_bytes in codec.spellings.to_pylist()
    ]
    rng = random.Random(0)
    assert_same_encoding(
        codec,
        library,
        [
            *tokens,
            *(a + b.strip() for a, b in zip(tokens, rng.sample(tokens, len(tokens)))),
        ],
    )


def test_character_classes_match_library(codec, library):
    chars = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x34000))
    ]
    probes = [f"{char}'s 1{char}'s\n\n{char}" for char in chars]
    assert_same_encoding(
        codec,
        library,
        [" ".join(probes[start : start + 16]) for start in range(0, len(probes), 16)],
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n\t'stdmlrve1.é "), max_size=8))
def test_encodes_arbitrary_text(codec, library, texts):
    assert_same_encoding(codec, library, texts)


def test_only_incorrect_speculations_fall_back_to_exact_merge(codec, library):
    words = [f" {word}" for word in make_unique_text(2, 3000).split()]
    tokens, word_indices, failed = codec.speculate(*to_byte_buffer(pa.array(words)))
    is_mismatch = [
        tokens[word_indices == n].tolist() != library.encode(word).ids
        for n, word in enumerate(words)
    ]
    assert failed.tolist() == is_mismatch and 0 < sum(is_mismatch) < len(words)


def test_decodes_arbitrary_token_ids(codec, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60000, 1234], k=rng.randint(0, 9))
        for _ in range(3000)
    ]
    decoded = kernel.decode(
        codec.spellings,
        pa.array([*id_lists, None, [None, -1, 64]], pa.list_(pa.int32())),
    )
    assert decoded.to_pylist() == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_library(spark, sample_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        row["doc_id"]: library.encode(row["text"], add_special_tokens=False).ids
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert to_sorted_rows(queries.token_round_trip(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "rows",
    [[*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")], [(1, None)], []],
)
def test_edge_case_rows_round_trip(spark, codec, rows):
    result = bpe.decode(
        bpe.encode(
            with_conflicting_columns(corpus(spark, rows), "token_ids", "decoded"), codec
        ),
        codec,
    )
    assert preserves_conflicting_columns(result)
    assert to_sorted_rows(result.select("doc_id", "decoded")) == to_sorted_rows(
        [(doc_id, text or "") for doc_id, text in rows]
    )
    single_pass_df = bpe.encode_and_decode(result, codec)
    columns = ["doc_id", "token_ids", "decoded"]
    assert preserves_conflicting_columns(single_pass_df) and to_sorted_rows(
        single_pass_df.select(columns)
    ) == to_sorted_rows(result.select(columns))
    checked_df = bpe.encode_checked(result, codec)
    assert to_sorted_rows(checked_df.select("token_ids", "round_trips")) == [
        (ids, True) for (ids,) in to_sorted_rows(result.select("token_ids"))
    ]
