"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

import random
import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from reelwise.jobs import all_jobs
from reelwise.operators.factor_model import AlsParams
from reelwise.sources import files
from reelwise.sources.releases import Table
from reelwise.streaming.context import INTERVAL_SETTING, StreamJob
from reelwise.streaming.feed import stream_rating_upserts
from reelwise.streaming.model import LiveModel, stream_model_updates
from reelwise.streaming.requests import stream_recommendation_hits
from reelwise.streaming.sinks import AppendTable, UpsertTable
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    to_sorted_rows,
    get_reference_sql,
    write_table,
    write_tables,
)

STREAM_INPUT_TABLES = {
    "stream_rating_upserts": ["rating_feed"],
    "stream_user_profiles": ["rating_feed"],
    "stream_like_recommendations": ["rating_feed"],
    "stream_daily_movie_activity": ["rating_feed"],
    "stream_csv_ingest": ["source_lines"],
    "stream_movie_documents": ["movie_tags"],
    "stream_lookup_responses": ["lookup_requests"],
    "stream_recommendation_hits": ["lookup_requests", "rating_feed"],
}


def write_input_batches(folder, table_names, batch_ids):
    """Split each table's shuffled rows into three batches and write the selected ones as Parquet files."""
    for name in table_names:
        rows = awkward_tables.build()[name]
        random.Random(name).shuffle(rows)
        for batch_id in batch_ids:
            write_table(
                folder / f"{name}.parquet" / f"{batch_id}.parquet",
                name,
                rows[batch_id::3],
            )


@pytest.fixture(scope="module")
def stops():
    """Inject a one-time failure before or just after a job writes the commit marker for version 2."""
    pending_failures = {}
    original_write_text = files.write_text

    def write_or_fail(spark, path, text=""):
        root = next(
            (
                root
                for root in list(pending_failures)
                if path.startswith(root) and "release-00000002" in path
            ),
            None,
        )
        failure_point = pending_failures.pop(root, None)
        if failure_point != "before":
            original_write_text(spark, path, text)
        if failure_point:
            raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_text", write_or_fail)
        yield pending_failures


@pytest.fixture(scope="module")
def interrupted(request, spark, background, stops, tmp_path_factory):
    def run_with_restart(job_name, failure_point, folder):
        job = all_jobs()[job_name]
        output_dir = str(folder / "out")
        static_tables = {
            table: rows
            for table, rows in awkward_tables.build().items()
            if table not in STREAM_INPUT_TABLES[job_name]
        }
        data_dir = write_tables(folder, static_tables)
        write_input_batches(folder, STREAM_INPUT_TABLES[job_name], [0, 1])
        stops[output_dir] = failure_point
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(spark, data_dir, output_dir)
        job(spark, data_dir, output_dir)
        write_input_batches(folder, STREAM_INPUT_TABLES[job_name], [2])
        return job(spark, data_dir, output_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "interrupted" in item.fixturenames
    ]
    keys = [(case["name"], case["moment"]) for case in cases]
    return {
        key: background.submit(
            run_with_restart, *key, tmp_path_factory.mktemp("stream")
        )
        for key in keys
    }


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
@pytest.mark.parametrize("moment", ["before", "after"])
def test_job_recovers_from_failure_and_processes_new_files(
    interrupted, awkward_dir, name, moment
):
    assert_matches_sql(
        interrupted[name, moment].result(),
        awkward_dir,
        get_reference_sql(all_jobs()[name]),
    )


def test_live_model_recovers_and_retains_earlier_versions(
    spark, stops, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    params = AlsParams(n_factors=3, n_sweeps=2)
    model = LiveModel(
        StreamJob("model_updates", spark, awkward_dir, output_dir), params
    )
    stops[f"{output_dir}/model_updates/factors"] = "before"
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        stream_model_updates(spark, awkward_dir, output_dir, params)
    factors_at_failure = to_sorted_rows(model.at().factor_table())
    stream_model_updates(spark, awkward_dir, output_dir, params)
    assert model.factors.latest_version() == 3
    assert to_sorted_rows(model.at(1).factor_table()) == factors_at_failure
    assert_same_rows(
        model.at().users.select("id").subtract(model.at(0).users.select("id")),
        [(44,), (50,), (51,), (52,)],
    )


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, background, setting, awkward_dir, tmp_path
):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 300
        while not (
            tmp_path / f"out/rating_upserts/checkpoint/commits/{batch_id}"
        ).exists():
            assert not job_future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    setting(INTERVAL_SETTING, "1 second")
    write_input_batches(tmp_path, ["rating_feed"], [0, 1])
    write_input_batches(tmp_path / "later", ["rating_feed"], [2])
    job_future = background.submit(
        stream_rating_upserts, spark, str(tmp_path), f"{tmp_path}/out"
    )
    try:
        wait_for_batch(0)
        (tmp_path / "rating_feed.parquet/2.parquet").hardlink_to(
            tmp_path / "later/rating_feed.parquet/2.parquet"
        )
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.stop()
    assert_matches_sql(
        job_future.result(), awkward_dir, get_reference_sql(stream_rating_upserts)
    )


def test_large_max_delay_drops_no_hits(spark, awkward_dir):
    hits_df = stream_recommendation_hits(spark, awkward_dir, max_delay="3 days")
    assert_matches_sql(
        hits_df, awkward_dir, get_reference_sql(stream_recommendation_hits)
    )


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    for version in (1, 2, 2):
        table.append(spark.range(version), version)
    assert to_sorted_rows(table.read()) == [(0,), (0,), (1,)]


def test_compaction_keeps_highest_priority_rows_and_reduces_files_read(spark, tmp_path):
    schema = "k int, priority int, note string"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["k"], [desc("priority")], compact_every=3
    )
    for version, row in enumerate(
        [(1, 5, "kept"), (2, 1, "old"), (1, 4, "stale"), (2, 1, "new")]
    ):
        table.upsert(make_df(spark, [row], schema), version)
    assert to_sorted_rows(table.read()) == [(1, 5, "kept"), (2, 1, "new")]
    assert to_sorted_rows(table.read(1)) == [(1, 5, "kept"), (2, 1, "old")]
    active_files = table.read().inputFiles()
    assert len(active_files) == len(table.superseded()) == 2
    assert not any(path in file for path in table.superseded() for file in active_files)


def test_rerun_ingests_new_rows_from_republished_table(spark, awkward_dir, tmp_path):
    feed_df = spark.read.parquet(f"{awkward_dir}/rating_feed.parquet")
    for release_df in (feed_df.filter("event_id % 2 = 0"), feed_df):
        Table(spark, f"{tmp_path}/rating_feed").replace(release_df)
        result_df = stream_rating_upserts(spark, str(tmp_path), f"{tmp_path}/out")
    assert_matches_sql(result_df, awkward_dir, get_reference_sql(stream_rating_upserts))


def test_model_update_refits_cold_start_pair_and_popular_movie(spark, tmp_path):
    history = [(user_id, 1, 4.0, 0) for user_id in range(100)]
    feed = [(1, 500, 600, 5.0, 1, None), (2, 0, 1, 1.0, 1, None)]
    data_dir = write_tables(tmp_path, {"ratings": history})
    write_table(tmp_path / "rating_feed.parquet/0.parquet", "rating_feed", feed)
    refitted_df = stream_model_updates(
        spark, data_dir, params=AlsParams(n_factors=3, n_sweeps=1)
    ).filter("fitted_version = 1")
    factors = {
        (side, key): vector
        for side, key, vector in to_sorted_rows(
            refitted_df.select("side", "id", "factors")
        )
    }
    assert list(factors) == [("movie", 1), ("movie", 600), ("user", 0), ("user", 500)]
    assert sum(
        a * b for a, b in zip(factors["user", 500], factors["movie", 600])
    ) == pytest.approx(5, abs=0.3)


def test_batch_prunes_buckets_and_avoids_directory_listing(
    spark, tmp_path, monkeypatch, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    table = UpsertTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(1000), 0)
    monkeypatch.delattr(files, "names_in")
    table.upsert(spark.range(7, 8), 1)
    result_df = table.look_up(spark.range(7, 8), 1)
    assert (
        "EqualTo(_bucket," in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_sorted_rows(result_df) == [(7,)]


def test_lookup_shuffles_only_matching_rows(spark, tmp_path, monkeypatch, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = UpsertTable(spark, str(tmp_path), "note bigint, id bigint", ["id"])
    table.upsert(spark.range(1000).selectExpr("id * 2 AS note", "id"), 0)
    keys_df = make_df(spark, [(7,), (7,), (None,), (5000,)], "id bigint")
    result_df = table.look_up(keys_df, 0)
    assert (
        "BroadcastHashJoin" in result_df._jdf.queryExecution().executedPlan().toString()
    )
    monkeypatch.setattr("reelwise.streaming.sinks.MAX_BROADCAST_KEYS", 0)
    assert (
        to_sorted_rows(result_df)
        == to_sorted_rows(table.look_up(keys_df, 0))
        == [(14, 7)]
    )


def test_compaction_never_rewrites_initial_load(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, note int", ["id"], compact_every=2
    )
    table.upsert(spark.range(0, 1000, 1, 1).withColumn("note", lit(0)), 0)
    versions = [1, 2, 3, 4, 5, 7, 8, 8, 9, 10, 11]
    for version in versions:
        table.upsert(
            make_df(spark, [(version % 3, version)], "id bigint, note int"), version
        )
    compacted_df = spark.read.parquet(f"{tmp_path}/folds-of-2/*")
    assert compacted_df.agg(count("*"), F.min("_version")).first() == (2 + 3 + 3 + 2, 1)
    assert len(table.read().inputFiles()) == 4
    for as_of in (3, 6, 8, 11):
        expected = dict.fromkeys(range(1000), 0) | {
            version % 3: version for version in versions if version <= as_of
        }
        assert to_sorted_rows(table.read(as_of)) == list(expected.items())


def test_snapshot_supersedes_prior_files_and_is_excluded_from_compaction(
    spark, tmp_path
):
    schema = "id bigint, note int"
    table = UpsertTable(spark, str(tmp_path), schema, ["id"], compact_every=2)
    for version, key in enumerate([0, 1, 2, 1]):
        table.upsert(make_df(spark, [(key, version)], schema), version)
    table.snapshot()
    assert len(table.read().inputFiles()) == 1
    for path in table.superseded():
        shutil.rmtree(path)
    reopened_table = UpsertTable(spark, str(tmp_path), schema, ["id"], compact_every=2)
    reopened_table.upsert(make_df(spark, [(3, 4)], schema), 4)
    assert to_sorted_rows(reopened_table.read()) == [(0, 0), (1, 3), (2, 2), (3, 4)]
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/folds-of-2/*").select("id")
    ) == [(1,), (2,), (3,)]
