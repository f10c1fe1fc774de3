"""Jobs that evaluate the served recommendations against held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import baselines, evaluation, ratings
from reelwise.plans.context import Job
from reelwise.scratch import materialize


def _compute_stored_metrics(job: Job, test: DataFrame) -> DataFrame:
    return evaluation.user_metrics(
        evaluation.stored_lists(job.stored_recommendations()), ratings.likes(test)
    )


def evaluation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each user's collaborative and hybrid lists with the movies they liked in the test set."""
    job = Job(spark, data_dir)
    return evaluation.paired_lists(
        evaluation.stored_lists(job.stored_recommendations()), ratings.likes(job.test())
    )


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user average precision and NDCG@20 for the stored ALS and hybrid rankings.

    Only users with recommendations and at least one like in the test set are evaluated.
    """
    job = Job(spark, data_dir)
    return _compute_stored_metrics(job, job.test())


def stored_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report MAP and NDCG@20 of the served lists, and the hybrid's lift over the collaborative ranking."""
    return evaluation.compare_models(user_ranking_metrics(spark, data_dir))


def metrics_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment ranking metrics by each user's training rating count, to check whether blending helps sparse profiles."""
    job = Job(spark, data_dir)
    return evaluation.metrics_by_activity(
        _compute_stored_metrics(job, job.test()), job.train()
    )


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank the stored candidates under eleven blend weight settings and compute ranking metrics for each.

    The setting with the highest mean NDCG is flagged as best.
    """
    job = Job(spark, data_dir)
    return evaluation.weight_sweep(
        job.stored_recommendations(), ratings.likes(job.test())
    )


def learn_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blend weights to actual ratings, and compare their test RMSE with the stored blend's.

    Uses ordinary least squares on the training ratings. The fitted results are null if there is no unique solution.
    """
    job = Job(spark, data_dir)
    return evaluation.learn_blend(
        materialize(job.stored_recommendations().join(job.split(), ratings.KEY))
    )


def rating_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored collaborative scores' test error with mean baselines that any model should beat."""
    job = Job(spark, data_dir)
    return baselines.error_report(
        *ratings.get_train_test(materialize(job.split())), job.stored_recommendations()
    )
