"""Hashed character n-gram features and error-correcting output code (ECOC) decoding for language identification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BUCKET_BITS = 16
N_BUCKETS = 1 << BUCKET_BITS
LONGEST_GRAM = 4
_CHARACTERS_AT_ONCE = 1 << 15
# Pseudocount of zero-weight n-grams added to every text, so very short texts never get a confident prediction.
_NEUTRAL_GRAMS = 24
# Softmax inverse temperature. Codeword bits are highly correlated, so it scales the mean loss rather than the sum.
_SHARPNESS = 2.0


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all 1- to 4-grams in the lowercased, space-padded text, in bounded chunks."""
    code_points = np.maximum(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32),
        np.uint32(ord(" ")),
    )
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        hashes = np.zeros(min(_CHARACTERS_AT_ONCE, len(code_points) - start), np.uint32)
        buckets = []
        for offset in range(LONGEST_GRAM):
            last_chars = code_points[
                start + offset : start + offset + _CHARACTERS_AT_ONCE
            ]
            hashes = (hashes[: len(last_chars)] ^ last_chars) * np.uint32(0x9E3779B1)
            buckets.append(hashes)
        yield np.concatenate(buckets) >> np.uint32(32 - BUCKET_BITS)


def count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (lang, bucket, count) rows, aggregated within each batch of labelled texts."""
    for batch in batches:
        counts_by_lang = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if lang not in counts_by_lang:
                counts_by_lang[lang] = np.zeros(N_BUCKETS, np.int64)
            for buckets in ngram_buckets(text):
                np.add.at(counts_by_lang[lang], buckets, 1)
        for lang, counts in counts_by_lang.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )


class OutputCodeModel(NamedTuple):
    """ECOC model with one linear classifier per bit of the language codewords.

    ``code`` (languages x bits) holds the codewords as -1 and 1, ``weights`` (buckets x bits) holds the classifier
    coefficients, and ``trust`` (languages x bits, rows sum to 1) holds the weight of each bit for each language.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each classifier's margin per text: the smoothed mean of its n-gram weights. Nulls are treated as empty."""
    result = np.zeros((len(texts), weights.shape[1]))
    for row, text in zip(result, texts.to_pylist()):
        n_grams = _NEUTRAL_GRAMS
        for buckets in ngram_buckets(text or ""):
            row += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
            n_grams += len(buckets)
        row /= n_grams
    return result


def decode(
    model: OutputCodeModel, outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's nearest codeword index, its probability, and the gap to the second-highest probability.

    The distance to a codeword is the logistic loss of the outputs against its bits, weighted by ``trust``.
    """
    distances = sum(
        np.logaddexp(0, -bit * outputs) @ (model.trust * (model.code == bit)).T
        for bit in (-1, 1)
    )
    probs = np.exp(_SHARPNESS * (distances.min(axis=1, keepdims=True) - distances))
    probs /= probs.sum(axis=1, keepdims=True)
    second_prob, top_prob = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)[:, -2:].T
    return distances.argmin(axis=1), top_prob, top_prob - second_prob
