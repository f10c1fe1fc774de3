"""Job tests on small tables with hand-computed expected results."""

import hashlib
from itertools import count, islice

import pytest

from reelwise.jobs import all_jobs
from tests.support import assert_same_rows, write_tables

MOVIES = [(n, f"Movie {n}", "Drama") for n in (1, 2, 3, 4)]


def find_users_in_split(split, movie_id, n):
    """Return the first ``n`` user IDs whose rating of the movie hashes to the given train/test split."""

    def get_split(user_id):
        return (
            "test"
            if int(hashlib.md5(f"42:{user_id}:{movie_id}".encode()).hexdigest()[:8], 16)
            % 100
            > 79
            else "train"
        )

    return list(
        islice((user_id for user_id in count(1) if get_split(user_id) == split), n)
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, tables, **settings: all_jobs()[name](
        spark, write_tables(tmp_path, tables), **settings
    )


def test_exposure_includes_unrecommended_movies(run):
    recommendations = [
        (1, 1, 4.0, 0.0, 2.4),
        (1, 2, 0.0, 1.0, 0.4),
        (2, 1, 3.0, 0.0, 1.8),
        (2, 9, 5.0, 0.0, 3.0),
    ]
    expected = [
        (1, 2, 0, 1, 0.25, 6 / 8),
        *((cutoff, 3, 1, 2, 0.5, 7 / 12) for cutoff in (5, 10, 20)),
    ]
    assert_same_rows(
        run(
            "recommendation_exposure",
            {"stored_recommendations": recommendations, "movies": MOVIES},
        ),
        expected,
    )


def test_cold_start_movie_targets_users_who_liked_similar_movies(run):
    ratings = [
        (7, 1, 4.0, 0),
        (8, 1, 5.0, 0),
        (8, 2, 3.5, 0),
        (9, 3, 3.0, 0),
        (9, 5, 5.0, 0),
    ]
    tables = {
        "movies": [*MOVIES, (5, "Other", "Comedy")],
        "movie_tags": [],
        "ratings": ratings,
    }
    assert_same_rows(
        run("cold_movie_audience", tables), [(4, 1, 8, 2, 2.0), (4, 2, 7, 1, 1.0)]
    )


def test_short_lists_are_backfilled_with_popular_movies(run):
    recommendations = [(1, 2, 1.0, 0.0, 0.6), (1, 1, 5.0, 0.0, 3.0)]
    tables = {
        "movies": MOVIES,
        "stored_recommendations": recommendations,
        "ratings": [(1, 1, 2.0, 0), (2, 4, 4.0, 0)],
    }
    expected = [
        (1, 1, 2, "stored"),
        (1, 2, 4, "popular"),
        (2, 1, 1, "popular"),
        (2, 2, 2, "popular"),
    ]
    assert_same_rows(run("backfill_short_lists", tables, k=2), expected)


def test_explanation_selects_liked_movie_by_similarity_then_rating(run):
    tables = {
        "movies": MOVIES,
        "stored_recommendations": [(1, 4, 1.0, 1.0, 1.0), (2, 4, 1.0, 1.0, 1.0)],
        "stored_similarities": [(1, 4, 0.5), (2, 4, 0.5), (3, 4, 0.9), (9, 4, 0.9)],
        "ratings": [(1, 1, 4.0, 0), (1, 2, 5.0, 0), (1, 3, 3.0, 0), (1, 9, 5.0, 0)],
    }
    assert_same_rows(
        run("explain_recommendations", tables),
        [(1, 4, 2, 2, "Movie 2", 0.5), (2, 4, 0, None, None, None)],
    )


def test_blend_weights_recover_exact_linear_coefficients(run):
    users = [*find_users_in_split("train", 1, 3), *find_users_in_split("test", 1, 1)]
    examples = list(
        zip(users, [(0.0, 0.0, 1.0), (4.0, 0.0, 3.0), (0.0, 1.0, 3.0), (2.0, 0.5, 4.0)])
    )
    tables = {
        "stored_recommendations": [
            (user, 1, als, content, 1.5) for user, (als, content, _) in examples
        ],
        "ratings": [(user, 1, rating, 0) for user, (_, _, rating) in examples],
    }
    assert_same_rows(
        run("learn_blend_weights", tables), [(3, 1, 1.0, 0.5, 2.0, 1.0, 2.5)]
    )


def test_biases_are_damped_towards_the_mean(run):
    high_rater, low_rater = find_users_in_split("train", 1, 2)
    expected = [
        ("movie", 1, 2, 0.0, 3.5),
        ("user", high_rater, 1, 0.25, 3.75),
        ("user", low_rater, 1, -0.25, 3.25),
    ]
    assert_same_rows(
        run(
            "bias_model_fit",
            {"ratings": [(high_rater, 1, 5.0, 0), (low_rater, 1, 2.0, 0)]},
        ),
        expected,
    )


def test_temporal_split_holds_out_latest_twenty_percent(run):
    ratings = [
        (1, 1, 4.0, 30),
        (1, 2, 4.0, None),
        (1, 4, 4.0, 10),
        (1, 3, 4.0, 10),
        (1, 5, 4.0, 20),
        (2, 1, 4.0, 99),
    ]
    expected = [
        (1, movie, position, 4.0, "train")
        for position, movie in enumerate([2, 3, 4, 5], 1)
    ]
    assert_same_rows(
        run("temporal_split", {"ratings": ratings}),
        [*expected, (1, 1, 5, 4.0, "test"), (2, 1, 1, 4.0, "train")],
    )
