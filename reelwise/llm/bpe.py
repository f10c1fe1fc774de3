"""Byte-level BPE encoding and decoding for corpora, using speculative tokenization.

A token sequence is the BPE encoding of a word if and only if each adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). Greedy longest match proposes candidate tokens, a vectorized check verifies all
pairs, and only words with an invalid pair fall back to the merge rules. Encoding and decoding each take a single
pass with no shuffle.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, size, struct
from tokenizers.pre_tokenizers import ByteLevel

from reelwise.llm.corpus import configure, unwrap_keyed_rows
from reelwise.llm.kernels import bpe as kernel
from reelwise.llm.kernels.bpe import Codec

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder code points (U+0100 and up) to the unprintable and space bytes they encode."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {256 + i: byte for i, byte in enumerate(remapped_bytes)}


def _unsupported_alphanumerics() -> str:
    """Return the letters and digits from newer Unicode versions that the tokenizers library treats as symbols."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    new_chars = (
        char
        for char in regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
        if unicodedata.category(char) == "Cn"
    )
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    return "".join(
        char
        for char in new_chars
        if len(pre_tokenizer.pre_tokenize_str(f"{char}?")) == 1
    )


def _is_supported(spec: dict) -> bool:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    return (
        spec["model"].get("type") == "BPE"
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(spec["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    )


def load_tokenizer(path: str | Path) -> Codec:
    """Load a byte-level BPE tokenizer from a driver-local file in the tokenizers library's JSON format.

    Truncation, padding and post-processing settings are ignored. Raises ``ValueError`` for other tokenizer types.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_supported(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocabulary = spec["model"]["vocab"]
    alphabet = _byte_alphabet()
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    bytes_by_id = {
        token: text.translate(alphabet).encode("latin-1")
        for text, token in vocabulary.items()
        if text not in added
    }
    bytes_by_id |= {token: text.encode() for text, token in added.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    rules = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    token_bytes = [bytes_by_id.get(token) for token in range(max(bytes_by_id) + 1)]
    return Codec(
        token_bytes,
        np.array(rules, np.int64).reshape(-1, 3),
        added,
        _unsupported_alphanumerics(),
    )


def encode(
    documents: DataFrame,
    tokenizer: Codec,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Tokenize each full text into ``output_col``, replacing that column if it exists and preserving all others.

    Special tokens are not inserted, but any that appear literally in the text are encoded to their ids. Null and
    empty texts produce no tokens. Rows are encoded independently, so duplicate rows and empty tables pass through.
    """
    tokenizer_bc = configure(documents.sparkSession).sparkContext.broadcast(tokenizer)

    @arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return tokenizer_bc.value.encode(texts)

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each downstream use of the ids.
    return documents.withColumn(output_col, bpe_encode.asNondeterministic()(text_col))


def decode(
    df: DataFrame,
    tokenizer: Codec,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into ``output_col``, replacing that column if it exists and preserving all others.

    Special tokens are included in the output. Null lists are treated as empty, null and unknown ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes_bc = configure(df.sparkSession).sparkContext.broadcast(
        tokenizer.spellings
    )

    @arrow_udf("string")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return kernel.decode(token_bytes_bc.value, ids)

    return df.withColumn(output_col, bpe_decode(ids_col))


def encode_and_decode(documents: DataFrame, tokenizer: Codec) -> DataFrame:
    """Add token_ids and decoded as in ``encode`` and ``decode``, using one Python worker per task instead of two."""
    tokenizer_bc = configure(documents.sparkSession).sparkContext.broadcast(tokenizer)

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def bpe_encode_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        decoded = kernel.decode(tokenizer_bc.value.spellings, ids)
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    df = documents.select(
        struct("*").alias("row"),
        bpe_encode_decode.asNondeterministic()("text").alias("result"),
    )
    return unwrap_keyed_rows(
        df, token_ids=col("result.ids"), decoded=col("result.decoded")
    )


def encode_checked(documents: DataFrame, tokenizer: Codec) -> DataFrame:
    """Add token_ids as in ``encode``, plus n_tokens and round_trips (whether the ids decode to the original text).

    Encoding and decoding run in the same Python worker, so the decoded text is never sent back to the JVM.
    """
    tokenizer_bc = configure(documents.sparkSession).sparkContext.broadcast(tokenizer)

    @arrow_udf("struct<ids: array<int>, is_same: boolean>")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        is_same = pc.equal(
            kernel.decode(tokenizer_bc.value.spellings, ids), texts.fill_null("")
        )
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays([ids, is_same], ["ids", "is_same"])

    df = documents.select(
        struct("*").alias("row"),
        bpe_round_trip.asNondeterministic()("text").alias("result"),
    )
    ids = col("result.ids")
    return unwrap_keyed_rows(
        df,
        token_ids=ids,
        n_tokens=size(ids).cast("bigint"),
        round_trips=col("result.is_same"),
    )
