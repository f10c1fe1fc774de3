"""Tests for language identification: held-out accuracy, bit error correction and flagging of ambiguous texts."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from reelwise.llm import language, queries
from reelwise.llm.corpus import read_table
from reelwise.llm.kernels import ngrams
from tests.llm.support import (
    corpus,
    preserves_conflicting_columns,
    collect_dicts,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return language.fit(
        read_table(spark, sample_dir, "documents"), max_texts_per_language=60
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = collect_dicts(queries.language_predictions(spark, sample_dir))
    assert len(predictions) == len(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        and 0 <= row["score"] <= 1
        for row in predictions
    )
    held_out = [
        row for row in predictions if row["held_out"] and row["lang_pred"] != "und"
    ]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out]) > 0.99
    )
    assert np.mean([row["ambiguous"] for row in held_out]) < 0.01


def test_accuracy_with_many_languages(spark):
    """Check accuracy on synthetic languages, each generated from its own set of syllables."""
    rng = random.Random(0)
    syllables_by_lang = {
        f"l{n:02d}": ["".join(rng.choices("aeioubdgklmnprst", k=2)) for _ in range(30)]
        for n in range(14)
    }
    rows = [
        (" ".join("".join(rng.choices(syllables, k=3)) for _ in range(40)), lang)
        for lang, syllables in syllables_by_lang.items()
        for _ in range(30)
    ]
    fitted_model = language.fit(make_df(spark, rows[::2], LABELLED_SCHEMA))
    predictions = collect_dicts(
        language.identify_language(
            make_df(spark, rows[1::2], LABELLED_SCHEMA), fitted_model
        )
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) > 0.99


@pytest.mark.parametrize("n_languages, n_wrong", [(4, 1), (6, 7), (30, 7)])
def test_decoding_corrects_bit_errors(n_languages, n_wrong):
    codewords = language.build_codewords(n_languages)
    outputs = 4.0 * codewords
    outputs[:, :n_wrong] *= -1
    predictions, _, _ = ngrams.decode(
        ngrams.OutputCodeModel(
            (), codewords, None, np.full(codewords.shape, 1 / codewords.shape[1])
        ),
        outputs,
    )
    assert predictions.tolist() == list(range(n_languages))


def test_fit_ignores_ids_row_order_and_duplicates(spark, sample_dir, model):
    documents = read_table(spark, sample_dir, "documents").withColumn("doc_id", lit(0))
    refitted_model = language.fit(
        documents.union(documents).repartition(5), max_texts_per_language=60
    )
    assert np.array_equal(refitted_model.weights, model.weights) and np.array_equal(
        refitted_model.trust, model.trust
    )


def test_edge_case_rows(spark, sample_dir, model):
    texts = {
        row["lang"]: row["text"]
        for row in read_table_rows(sample_dir, "documents")
        if len(row["text"]) > 5000
    }
    mostly_german = f"{texts['en'] * 8} {texts['de'] * 200}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34"),
        (4, "東京大学"),
        (5, mostly_german),
        (None, texts["fr"]),
        (None, texts["fr"]),
    ]
    documents = with_conflicting_columns(
        corpus(spark, rows), "score", "guess", "original"
    )
    result = language.identify_language(documents, model)
    assert preserves_conflicting_columns(result)
    actual = to_sorted_rows(
        result.select("doc_id", when(~col("ambiguous"), col("lang_pred")))
    )
    assert actual == [
        (None, "fr"),
        (None, "fr"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, None),
        (5, "de"),
    ]
    identified_df = language.drop_unidentified(documents, model)
    assert identified_df.dtypes == documents.dtypes
    assert to_sorted_rows(identified_df.select("doc_id")) == [(None,), (None,), (5,)]


@pytest.mark.parametrize(
    "rows, answer",
    [([], ("und", 0.0)), ([("abc", "xx"), ("def", None), (None, "yy")], ("xx", 1.0))],
)
def test_fit_with_fewer_than_two_languages(spark, rows, answer):
    fitted_model = language.fit(make_df(spark, rows, LABELLED_SCHEMA))
    assert to_sorted_rows(
        language.identify_language(corpus(spark, [(1, "word")]), fitted_model).select(
            "lang_pred", "score"
        )
    ) == [answer]
    assert (
        collect_dicts(language.identify_language(corpus(spark, []), fitted_model)) == []
    )
