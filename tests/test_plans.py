"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from reelwise.operators.frames import as_skew_join_lookup
from reelwise.plans import lookups as lookup_jobs
from reelwise.plans import recommendations
from reelwise.scratch import get_checkpoint_dir
from reelwise.sources.schemas import TABLES


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "job",
    [
        lookup_jobs.search_titles,
        recommendations.backfill_short_lists,
        recommendations.preference_matches,
    ],
)
def test_matching_jobs_avoid_nested_loop_joins_and_row_wise_udfs(
    spark, awkward_dir, monkeypatch, job
):
    df_class, plans = type(spark.range(1)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    plans.append(get_executed_plan(job(spark, awkward_dir)))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_user_lookup_pushes_down_filter_and_limits_before_shuffle(
    spark, awkward_dir, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(
        lookup_jobs.user_history(spark, awkward_dir, user_ids=[1, 2])
    )
    assert re.search(r"PushedFilters: .*In\(user_id, \[1,2\]\)", plan)
    assert len(re.findall("WindowGroupLimit.*Partial", plan)) == 2


@pytest.fixture
def hot_ratings(spark, setting):
    """Return ratings with half the rows on one movie, after disabling auto-broadcast and lowering skew thresholds."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    setting("spark.sql.shuffle.partitions", "16")
    df = spark.range(0, 40_000, 1, 8)
    return df.selectExpr(
        "id AS user_id",
        "if(id % 2 = 0, 0, id % 1000) AS movie_id",
        "double(id % 5) AS rating",
    )


def test_skewed_partition_is_split_when_joining_back_aggregate(hot_ratings):
    means = hot_ratings.groupBy("movie_id").agg(avg("rating").alias("mean"))

    def join_and_aggregate(lookup):
        return (
            hot_ratings.join(lookup, "movie_id")
            .groupBy("movie_id")
            .agg(F.max(col("user_id") * col("mean")))
        )

    assert "skew=true" not in get_final_plan(join_and_aggregate(means))
    assert "skew=true" in get_final_plan(join_and_aggregate(as_skew_join_lookup(means)))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
