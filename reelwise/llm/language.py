"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a binary naive Bayes classifier over character
n-grams. Loss-weighted decoding (Escalera et al., 2010) picks the nearest codeword, weighting each bit by its training
accuracy for that language. This makes predictions robust to a few bit errors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from reelwise.kernels.batches import to_lists
from reelwise.llm.corpus import configure, unwrap_keyed_rows
from reelwise.llm.kernels import ngrams
from reelwise.llm.kernels.ngrams import N_BUCKETS, OutputCodeModel
from reelwise.scratch import store

UNDETERMINED = "und"
MAX_TEXTS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 256
MIN_SCORE_GAP = 0.2
_LETTER = r"\p{L}"
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_SMOOTHING = 0.02
_TYPICAL_MARGIN = 4.0


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a -1/+1 code matrix with one row per language.

    Uses an exhaustive code for a few languages, otherwise the best-separated of several seeded random codes.
    """
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.resize([1, -1], n_languages)[:, None].repeat(
        math.ceil(10 * math.log2(n_languages)), axis=1
    )
    candidates = (
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(200)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _sample_per_language(documents: DataFrame, max_texts: int) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts per language, one from each hash bucket."""
    labelled = documents.filter(isnotnull("lang") & col("text").rlike(_LETTER))
    labelled = labelled.select("lang", "text", xxhash64("text").alias("draw"))
    buckets = labelled.groupBy("lang", pmod("draw", lit(max_texts)).alias("lot"))
    sampled_hashes = store(buckets.agg(F.min("draw").alias("draw")), "language-draws")
    if sampled_hashes.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    sample = labelled.join(broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
    return store(sample.select("lang", "text").distinct(), "language-sample")


def _fit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute log-odds weights per bucket and bit, centred and scaled so margins are comparable across bits."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = frequencies + _SMOOTHING * frequencies.mean(axis=0) + 1 / N_BUCKETS
    positive_probs, negative_probs = (
        smoothed.T @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
    )
    log_odds = np.log(positive_probs / negative_probs)
    expected = frequencies @ log_odds
    midpoint = (
        np.where(code > 0, expected, np.inf).min(axis=0)
        + np.where(code < 0, expected, -np.inf).max(axis=0)
    ) / 2
    scale = _TYPICAL_MARGIN / np.maximum(np.abs(expected - midpoint).mean(axis=0), 1e-3)
    return ((log_odds - midpoint) * scale * counts.any(axis=0)[:, None]).astype(
        np.float32
    )


def _compute_accuracy_weights(
    sample: DataFrame, languages: list[str], code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each classifier's training accuracy per language, normalised to sum to 1 for each language."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)

    @arrow_udf("array<double>")
    def compute_margins(texts: pa.Array) -> pa.Array:
        return to_lists(ngrams.margins(broadcast_weights.value, texts))

    bits = sample.select(
        "lang", posexplode(compute_margins("text")).alias("bit", "margin")
    )
    accuracy = np.zeros(code.shape)
    for lang, bit, positive_rate in (
        bits.groupBy("lang", "bit").agg(avg((col("margin") > 0).cast("int"))).collect()
    ):
        lang_idx = languages.index(lang)
        accuracy[lang_idx, bit] = max(
            positive_rate if code[lang_idx, bit] > 0 else 1 - positive_rate, 1e-6
        )
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def fit(
    documents: DataFrame, max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE
) -> OutputCodeModel:
    """Train a model on ``text`` and ``lang``, sampling up to ``max_texts_per_language`` full texts per language.

    Rows with a null lang or no letters are ignored, and texts are deduplicated. If no rows remain, the model has no
    languages. Model size depends only on the number of languages, which is limited to 256.
    """
    configure(documents.sparkSession)
    sample = _sample_per_language(documents, max_texts_per_language)
    partial_counts = sample.mapInArrow(
        ngrams.count_grams, "lang string, bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    code = build_codewords(len(languages))
    if len(languages) < 2:
        return OutputCodeModel(
            tuple(languages),
            code,
            np.zeros((N_BUCKETS, 0), np.float32),
            np.zeros(code.shape),
        )
    counts = np.zeros((len(languages), N_BUCKETS))
    lang_idx = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts[lang_idx, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    weights = _fit_classifiers(counts, code)
    return OutputCodeModel(
        tuple(languages),
        code,
        weights,
        _compute_accuracy_weights(sample, languages, code, weights),
    )


def identify_language(
    documents: DataFrame, model: OutputCodeModel, min_score_gap: float = MIN_SCORE_GAP
) -> DataFrame:
    """Predict each row's language from its full ``text``, adding lang_pred, score (0 to 1) and ambiguous.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``; ties are broken alphabetically.
    Null texts and texts with no letters get ``und`` with score 0 and are not ambiguous. The same applies to all texts
    if the model has no languages. Existing columns with the three output names are overwritten; others are preserved.
    Duplicate rows get identical predictions, and empty input returns no rows.
    """
    broadcast_model = configure(documents.sparkSession).sparkContext.broadcast(model)

    @arrow_udf("struct<lang: string, score: double, lead: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        best_idx, score, gap = ngrams.decode(
            broadcast_model.value, ngrams.margins(broadcast_model.value.weights, texts)
        )
        labels = pa.array(broadcast_model.value.languages).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, score.round(6), gap.round(6)], ["lang", "score", "lead"]
        )

    undetermined = struct(
        lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"), lit(1.0).alias("lead")
    )
    # Marked nondeterministic only to stop Spark from re-evaluating the UDF when its result is filtered.
    pred = (
        predict_language.asNondeterministic()("text")
        if model.languages
        else undetermined
    )
    rows = documents.select(struct("*").alias("row"), pred.alias("guess"))
    pred = when(col("row.text").rlike(_LETTER), col("guess")).otherwise(undetermined)
    return unwrap_keyed_rows(
        rows, lang_pred=pred.lang, score=pred.score, ambiguous=pred.lead < min_score_gap
    )


def drop_unidentified(
    documents: DataFrame, model: OutputCodeModel, min_score_gap: float = MIN_SCORE_GAP
) -> DataFrame:
    """Keep rows whose text contains a letter and is unambiguous per ``identify_language``. Columns are unchanged."""
    predictions = identify_language(
        documents.select("text", struct("*").alias("original")), model, min_score_gap
    )
    return predictions.filter(col("text").rlike(_LETTER) & ~col("ambiguous")).select(
        "original.*"
    )
