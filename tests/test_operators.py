"""Compare ranking, graph and search operators with pure Python on inputs that stress their partitioning."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from reelwise.operators import documents, graph, matching, ranking, search
from reelwise.sources.schemas import TABLES
from tests.support import assert_same_rows, make_df, to_sorted_rows


def test_running_offsets_span_range_partitions_of_skewed_key(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    groups = {"hot": [n % 4 for n in range(500)], "a": [2, 3], "z": [1]}
    rows = [
        (key, n, size) for key, sizes in groups.items() for n, size in enumerate(sizes)
    ]
    df = make_df(spark, rows, "key string, n int, size int")
    expected = [
        (key, n, size, end - size, sum(sizes))
        for key, sizes in groups.items()
        for n, (size, end) in enumerate(zip(sizes, accumulate(sizes)))
    ]
    assert_same_rows(
        ranking.running_offset(df, ["key"], ["n"], col("size"), total="total"), expected
    )
    numbered = ranking.number_rows(df, [], ["key", "n"], "number")
    assert to_sorted_rows(numbered) == [
        (*row, number) for number, row in enumerate(sorted(rows), 1)
    ]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_with_small_and_large_k(spark, k):
    ranked = ranking.top_k(
        spark.range(4000).withColumn("key", col("id") % 2), ["key"], [desc("id")], k
    )
    assert to_sorted_rows(ranked) == [
        (n, n % 2, 2000 - n // 2) for n in range(4000 - 2 * k, 4000)
    ]


@pytest.mark.parametrize("max_leftover_links", [0, 10_000])
def test_connected_components_of_long_chain_star_and_self_loop(
    spark, max_leftover_links
):
    chain = random.Random(8).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (-5, -5),
    ]
    labels = graph.connected_components(
        make_df(spark, edges, "a bigint, b bigint"), max_leftover_links
    )
    components = labels.groupBy("label").agg(F.min("node"), count("*")).drop("label")
    assert to_sorted_rows(components) == [(-5, 1), (0, 300), (1000, 100)]


def brute_force_matches(patterns, texts, wildcards):
    wildcard_to_regex = {"%": ".*", "_": "."} if wildcards else {}
    return [
        (pattern, movie_id)
        for pattern in patterns
        for movie_id, text in texts.items()
        if re.search(
            "".join(wildcard_to_regex.get(char, re.escape(char)) for char in pattern),
            text,
            re.DOTALL,
        )
    ]


@pytest.mark.parametrize("wildcards", [False, True])
@pytest.mark.parametrize(
    "automaton_characters", [0, 10_000], ids=["gram_join", "automaton"]
)
def test_substring_search_matches_brute_force(
    spark, monkeypatch, wildcards, automaton_characters
):
    monkeypatch.setattr(matching, "WINDOW_CHARACTERS", 5)
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("aab😀\n\\.%_(", k=rng.randrange(30))) for _ in range(60)
    ]
    patterns = {
        "".join(rng.choices("aab😀\n\\.%_(", k=rng.randrange(6))) for _ in range(150)
    }
    patterns |= {text[3:14] for text in texts}
    matches = matching.containing(
        make_df(spark, [(pattern,) for pattern in [*patterns, None]], "pattern string"),
        make_df(spark, list(enumerate([*texts, None])), "movie_id bigint, text string"),
        wildcards,
        automaton_characters,
    )
    assert_same_rows(
        matches, brute_force_matches(patterns, dict(enumerate(texts)), wildcards)
    )


@pytest.mark.parametrize("wildcards", [False, True])
def test_chunking_documents_preserves_matches(spark, wildcards):
    rng = random.Random(10)
    tags = [
        (n % 4, "".join(rng.choices("abc😀 ", k=rng.randrange(5)))) for n in range(80)
    ] + [(0, "b")] * 90
    tags = make_df(
        spark,
        [*tags, (4, "ab"), (1, "cab" * 30), (9, "a" * 50)],
        "movie_id bigint, tag string",
    )
    movies = make_df(
        spark, [(n, "T", ["x|y", None][n % 2]) for n in range(6)], TABLES["movies"]
    )
    texts = {
        row[0]: row[2]
        for row in to_sorted_rows(documents.movie_documents(movies, tags))
    }
    substrings = [
        text[start : start + rng.randrange(9)]
        for text in texts.values()
        for start in range(0, len(text), 3)
    ]
    patterns = {
        *substrings,
        "%",
        "x_y%%_",
        *(text[-6:] + " " for text in texts.values()),
    }
    patterns |= {
        "%".join(rng.sample(substrings, n)) for n in (2, 3) for _ in range(150)
    }
    corpus = matching.Corpus.of_documents(movies, tags, passage_characters=16)
    matches = corpus.containing(
        make_df(spark, [(pattern,) for pattern in patterns], "pattern string"),
        wildcards,
    )
    assert corpus.texts.count() == 2
    assert_same_rows(matches, brute_force_matches(patterns, texts, wildcards))


def test_search_folds_case_per_character_and_avoids_backtracking(spark):
    movies = make_df(
        spark,
        [(1, "ΟΔΟΣΤΡΩΤΗΡΑΣ"), (2, "İZMİR"), (3, "b" + "a" * 5000)],
        "movie_id bigint, title string",
    )
    queries = make_df(
        spark,
        [(1, "οδος"), (2, "_zm_r"), (3, "a%" * 40 + "b")],
        "request_id int, search_text string",
    )
    assert to_sorted_rows(
        search.search(queries, matching.Corpus.of_field(movies, "title"), 5)
    ) == [(1, 1, 1), (2, 1, 2)]


def test_labels_of_high_frequency_tag_are_numbered_consecutively(spark):
    tags = spark.range(25_000).select(
        lit(1).alias("movie_id"), lit("so good").alias("tag")
    )
    labels = to_sorted_rows(
        documents.labels(make_df(spark, [(1, "T", "Drama")], TABLES["movies"]), tags)
    )
    assert [row[1:3] for row in labels] == list(
        enumerate(["Drama", *["so", "good"] * 25_000])
    )


def test_match_all_search_limits_rows_per_task(spark):
    texts = make_df(
        spark,
        [(n, "any text") for n in reversed(range(200))],
        "movie_id bigint, text string",
    )
    matches = matching.containing(
        make_df(spark, [("%",), ("any",)], "pattern string"),
        texts,
        wildcards=True,
        limit=3,
    )
    assert to_sorted_rows(matches) == [
        (pattern, n) for pattern in ("%", "any") for n in range(3)
    ]
