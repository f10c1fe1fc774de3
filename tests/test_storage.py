"""Tests for table publishing and CSV ingestion and export."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, raise_error

from reelwise.plans import (
    deliveries,
    exchange,
    lookups,
    ratings,
    recommendations,
    reports,
)
from reelwise.plans.text import label_tokens
from reelwise.sources import csv_files
from reelwise.sources.releases import Table
from reelwise.sources.schemas import MOVIES_EXPORT, RATINGS_CSV, RATINGS_EXPORT
from reelwise.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df, to_sorted_rows


def test_failed_write_preserves_previous_release(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(
            spark.range(9).filter(
                assert_true(col("id") < 8, "stopped on purpose").isNull()
            )
        )
    assert to_sorted_rows(table.read()) == [(0,), (1,)]
    assert to_sorted_rows(table.replace(table.read().filter("id > 0"))) == [(1,)]
    assert len(table.superseded()) == 2 and table.current() not in table.superseded()


@pytest.mark.parametrize(
    "job", [ratings.merge_rating_feed, deliveries.merge_movie_delivery]
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_df, second_df = (job(spark, awkward_dir, str(tmp_path)) for _ in range(2))
    assert_same_rows(first_df.drop("outcome"), second_df.drop("outcome"))
    assert to_sorted_rows(first_df.select("outcome").distinct()) == [
        ("inserted",),
        ("kept",),
        ("updated",),
    ]
    assert to_sorted_rows(second_df.select("outcome").distinct()) == [("kept",)]


def test_refresh_active_users_is_idempotent(spark, awkward_dir, tmp_path):
    assert_same_rows(
        *(
            recommendations.refresh_active_users(spark, awkward_dir, str(tmp_path))
            for _ in range(2)
        )
    )


def test_downstream_job_reads_published_tables(spark, awkward_dir, tmp_path):
    conformed_df = ratings.current_ratings(spark, awkward_dir, str(tmp_path))
    assert_same_rows(ratings.current_ratings(spark, str(tmp_path)), conformed_df)
    problem_counts_df = (
        Table(spark, f"{tmp_path}/quarantine/ratings").read().groupBy("problem").count()
    )
    assert to_sorted_rows(problem_counts_df) == [("bad_rating", 4), ("null_id", 3)]


def test_missing_serving_tables_count_as_empty(spark, tmp_path):
    assert {
        row[1:]
        for row in to_sorted_rows(reports.serving_table_counts(spark, str(tmp_path)))
    } == {(0, 0)}
    assert lookups.recommended_users(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        lookups.user_history(spark, str(tmp_path))


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, setting):
    contents = {
        "a b+c.csv": [f"line {n}" * (n % 3) for n in range(400)],
        "b.csv": ["only"],
    }
    for name, lines in {**contents, "c.csv.tmp": ["ignored"]}.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in lines))
    setting("spark.sql.files.maxPartitionBytes", "500")
    expected = [
        (name, n, line)
        for name, lines in contents.items()
        for n, line in enumerate(lines, 1)
    ]
    assert to_sorted_rows(csv_files.read_lines(spark, str(tmp_path))) == [
        (n, *line) for n, line in enumerate(expected, 1)
    ]


def test_csv_ingest_quarantines_bad_records(spark, tmp_path):
    # The last two lines are synthetic bad records: one invalid, one malformed.
    (tmp_path / "ratings.csv").write_text(
        f"\ufeff{RATINGS_CSV.header}\n1,2,3.5,4\n1,2,9,4\n1,x,3,4\n"
    )
    deliveries.ingest_ratings_csv(
        spark, str(tmp_path), f"{tmp_path}/out", csv_path=str(tmp_path)
    )
    assert to_sorted_rows(Table(spark, f"{tmp_path}/out/delivered_ratings").read()) == [
        (1, 2, 3.5, 4)
    ]
    assert to_sorted_rows(
        Table(spark, f"{tmp_path}/out/quarantine/ratings_lines").read()
    ) == [
        (3, "ratings.csv", 3, "1,2,9,4", "invalid"),
        (4, "ratings.csv", 4, "1,x,3,4", "malformed"),
    ]
    assert to_sorted_rows(Warehouse(spark, str(tmp_path)).read("ratings")) == [
        (1, 2, 3.5, 4),
        (1, 2, 9.0, 4),
    ]


def test_csv_catalogue_is_deduplicated_by_movie_id(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        "movieId,title,genres\n1,Draft,Drama\n,No id,Drama\n1,Final,\n"
    )
    assert to_sorted_rows(Warehouse(spark, str(tmp_path)).read("movies")) == [
        (1, "Final", None)
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_exported_text_round_trips_with_spark_and_python_readers(
    spark, tmp_path, single_file
):
    texts = [
        " padded ",
        'say "hi", then',
        "back\\",
        '\\"',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    texts += ["#1", "\t", "é😀", "null"]
    rows = [(n, text, text + ",") for n, text in enumerate(texts)] + [
        (-1, None, "x" * 100_000)
    ]
    tables = {MOVIES_EXPORT: make_df(spark, rows, MOVIES_EXPORT.schema).repartition(3)}
    folder = Path(
        csv_files.publish_export(spark, str(tmp_path), tables, single_file),
        MOVIES_EXPORT.name,
    )
    assert_same_rows(csv_files.read_folder(spark, MOVIES_EXPORT, str(folder)), rows)
    assert len(list(folder.glob("*.csv"))) == (1 if single_file else 3)
    records = []
    for path in folder.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [
                (int(r["movieId"]), r["title"] or None, r["text_features"])
                for r in csv.DictReader(file)
            ]
    assert_same_rows(records, rows)


def test_export_folders_are_replaced_atomically(spark, tmp_path):
    def write_export(title, rating):
        df = spark.range(1).selectExpr(
            "id AS user_id",
            "id AS movie_id",
            "id AS rated_at",
            "'text' AS text_features",
        )
        df = df.withColumns({"title": lit(title), "rating": rating.cast("double")})
        csv_files.publish_export(
            spark, str(tmp_path), {MOVIES_EXPORT: df, RATINGS_EXPORT: df}
        )

    def read_export():
        folders = csv_files.resolve_export_folders(spark, str(tmp_path))
        dfs = (
            csv_files.read_folder(spark, spec, folders[spec.name])
            for spec in (MOVIES_EXPORT, RATINGS_EXPORT)
        )
        return [row for df in dfs for row in to_sorted_rows(df)]

    write_export("First", lit(1))
    with pytest.raises(Exception, match="stopped on purpose"):
        write_export("Second", raise_error("stopped on purpose").isNull())
    assert read_export() == [(0, "First", "text"), (0, 0, 1.0, 0)]
    write_export("Third", lit(3))
    assert read_export() == [(0, "Third", "text"), (0, 0, 3.0, 0)]


def test_lookup_results_match_after_export_and_load(spark, sample_dir, tmp_path):
    serving_dir = str(tmp_path)
    exchange.export_serving_csv(spark, sample_dir, serving_dir)
    report_df = exchange.load_serving_tables(
        spark, serving_dir, serving_dir, csv_paths=f"{serving_dir}/exports", strict=True
    )
    assert report_df.agg(F.sum("n_malformed")).first()[0] == 0
    (tmp_path / "lookup_requests.parquet").symlink_to(
        f"{sample_dir}/lookup_requests.parquet"
    )
    for lookup in (
        lookups.user_recommendations,
        lookups.similar_movies,
        lookups.movies_by_keyword,
    ):
        assert_same_rows(
            lookup(spark, serving_dir), lookup(spark, sample_dir), tolerance=0
        )
    first_user_id = (
        lookups.recommended_users(spark, serving_dir)
        .filter("row_no = 1")
        .first()
        .user_id
    )
    assert (
        lookups.user_history(spark, serving_dir, k=5, user_ids=[first_user_id]).count()
        == 5
    )


def test_load_preserves_table_when_csv_files_are_missing(spark, awkward_dir, tmp_path):
    table = Table(spark, f"{tmp_path}/stored_similarities")
    table.replace(spark.range(1))
    with pytest.raises(FileNotFoundError, match="similarities"):
        exchange.load_serving_tables(spark, awkward_dir, str(tmp_path), strict=True)
    assert to_sorted_rows(table.read()) == [(0,)]
    assert not Table(spark, f"{tmp_path}/movies").read().isEmpty()


def test_balanced_quotes_in_unquoted_field_are_literal(spark, tmp_path):
    # The last line is a synthetic malformed record with an unclosed quote.
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n1,The "Big" One,Drama\n2,Un"closed,Drama\n'
    )
    assert to_sorted_rows(Warehouse(spark, str(tmp_path)).read("movies")) == [
        (1, 'The "Big" One', "Drama")
    ]


def test_loaded_catalogue_preserves_newlines_and_serves_without_raw_tables(
    spark, tmp_path
):
    serving_dir = str(tmp_path)
    rows = [(1, 'Two\nLines, "Quoted"', "A B\r\nC d"), (2, None, "E")]
    csv_files.publish_export(
        spark,
        f"{serving_dir}/exports",
        {MOVIES_EXPORT: make_df(spark, rows, MOVIES_EXPORT.schema)},
    )
    exchange.load_serving_tables(
        spark, serving_dir, serving_dir, csv_paths=f"{serving_dir}/exports"
    )
    assert to_sorted_rows(Table(spark, f"{serving_dir}/movies").read()) == rows
    assert [row[2:] for row in to_sorted_rows(label_tokens(spark, serving_dir))][
        2:
    ] == [("C", "genre"), ("d", "tag"), ("E", "genre")]
    assert to_sorted_rows(
        lookups.search_titles(spark, serving_dir, texts=["none", "o_l"])
    ) == [(1, 1, 1, rows[0][1])]
    pages_df = lookups.served_search_job(
        spark, serving_dir, served_dir=serving_dir, keywords=["e"]
    )
    assert to_sorted_rows(pages_df) == [
        ("keyword", "e", 1, 2, None, ["E"], [], [], [], [])
    ]
    Table(spark, f"{serving_dir}/ratings").replace(
        make_df(spark, [(1, 1, 5.0, 0)], RATINGS_EXPORT.schema)
    )
    with pytest.raises(AnalysisException, match="genres"):
        reports.approx_genre_audience(spark, serving_dir)
