"""Tests on a small, hand-verifiable example, plus parity checks against Spark ML features and metrics."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.ml.feature import IDF, HashingTF, Normalizer, Tokenizer

from reelwise.functions.numeric import dot, mae, rmse
from reelwise.operators import similarity, tfidf
from reelwise.plans import evaluation as evaluation_jobs
from reelwise.plans import text
from reelwise.scratch import materialize
from reelwise.sources.schemas import TABLES
from tests.support import assert_same_rows, make_df, to_sorted_rows

MOVIES = [
    (1, "Red Planet (2001)", "Action|Sci-Fi"),
    (2, "Red Harbour, The (1999)", "Action|Sci-Fi"),
    (3, 'Quiet "Room", A (2010)', "Drama"),
    (4, "Orbit (2015)", "Drama|Sci-Fi"),
    (5, "100% Cotton (1988)", "Comedy"),
    (6, "Second Orbit (2018)", "Action|Sci-Fi"),
]
TAGS = [(1, "space"), (1, "Space"), (4, "deep space")]
TRAIN = [(1, 1, 5.0), (1, 3, 3.5), (1, 5, 2.0), (2, 2, 4.0), (2, 4, 4.0), (3, 5, 3.0)]
SHORTLISTS = [(1, [2, 5], [4.5, 1.0]), (2, [3], [3.0]), (3, [1], [2.0])]
EXPECTED_BLENDED_ROWS = [
    (1, 1, 2, 4.5, 0.359561, 2.843824),
    (1, 2, 5, 1.0, 0.0, 0.6),
    (1, 3, 4, 0.0, 0.483020, 0.193208),
    (1, 4, 6, 0.0, 0.359561, 0.143824),
    (2, 1, 3, 3.0, 0.479807, 1.991923),
    (2, 2, 6, 0.0, 1.0, 0.4),
    (2, 3, 1, 0.0, 0.483020, 0.193208),
    (3, 1, 1, 2.0, 0.0, 1.2),
]


@pytest.fixture(scope="module")
def vectors(spark):
    movies_df = make_df(spark, MOVIES, TABLES["movies"])
    tags_df = make_df(spark, TAGS, "movie_id bigint, tag string")
    return materialize(tfidf.catalogue_vectors(movies_df, tags_df))


@pytest.fixture(scope="module")
def train(spark):
    return make_df(spark, TRAIN, "user_id bigint, movie_id bigint, rating double")


@pytest.fixture(scope="module")
def shortlists(spark):
    return make_df(
        spark,
        SHORTLISTS,
        "user_id bigint, movie_ids array<bigint>, als_scores array<double>",
    )


def test_cosine_pairs_above_threshold(vectors):
    expected = [
        (2, 6, 1.0),
        (1, 4, 0.483020),
        (3, 4, 0.479807),
        (1, 2, 0.359561),
        (1, 6, 0.359561),
    ]
    assert_same_rows(similarity.cosine_pairs(vectors), expected)


def test_error_metrics_ignore_null_predictions(spark):
    df = make_df(
        spark,
        [(4.0, 3.5), (2.0, 3.0), (5.0, 5.0), (1.0, None)],
        "rating double, guess double",
    )
    assert_same_rows(
        df.agg(rmse("guess"), mae("guess")), [(0.645497, 0.5)], tolerance=1e-6
    )


def test_dot_product_with_null_vector_is_zero(spark):
    df = make_df(
        spark,
        [([1, 2], [3, 4]), (None, [3, 4]), ([1, 2], None)],
        "a array<float>, b array<float>",
    )
    assert to_sorted_rows(df.select(dot("a", "b"), dot("a", "b", width=2))) == [
        (0.0, 0.0),
        (0.0, 0.0),
        (11.0, 11.0),
    ]


def test_tfidf_vectors_match_spark_ml_on_full_documents(spark, awkward_dir):
    stages = [
        Tokenizer(inputCol="text_features", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=2000),
        IDF(inputCol="counts", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="unit"),
    ]
    documents_df = text.movie_documents(spark, awkward_dir)
    rows = Pipeline(stages=stages).fit(documents_df).transform(documents_df).collect()
    expected = [
        (row.movie_id, int(i), float(w))
        for row in rows
        for i, w in zip(row.unit.indices, row.unit.values)
    ]
    assert_same_rows(
        text.tfidf_vectors(spark, awkward_dir).select("movie_id", "bucket", "weight"),
        expected,
    )


def test_ranking_metrics_match_spark_ml(spark, awkward_dir):
    rankings_df = evaluation_jobs.evaluation_lists(spark, awkward_dir).selectExpr(
        "model",
        "CAST(predicted AS array<double>) AS prediction",
        "CAST(actual AS array<double>) AS label",
    )
    spark_metric_names = {"map": "meanAveragePrecision", "ndcg_at_20": "ndcgAtK"}
    for row in evaluation_jobs.stored_model_comparison(spark, awkward_dir).collect():
        evaluator = RankingEvaluator(metricName=spark_metric_names[row.metric], k=20)
        assert (
            0
            < row.score
            == pytest.approx(
                evaluator.evaluate(rankings_df.filter(rankings_df.model == row.model))
            )
        )
