"""Training and inference jobs for the factor model. Each saves the model that it trains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from reelwise.functions.dates import day_of_timestamp
from reelwise.functions.ratings import is_held_out
from reelwise.operators import (
    activity,
    baselines,
    cold_movies,
    evaluation,
    hybrid,
    ratings,
    refit,
    training,
)
from reelwise.operators.factor_model import (
    N_CANDIDATES,
    AlsParams,
    FactorModel,
    explode_shortlists,
)
from reelwise.operators.frames import filter_to_catalogue
from reelwise.operators.hybrid import LIST_LENGTH, SCORES, BlendWeights
from reelwise.operators.similarity import MIN_RECALL, N_NEIGHBOURS
from reelwise.operators.training import Trainer, TuningConfig
from reelwise.plans.context import Job
from reelwise.scratch import compact, materialize
from reelwise.session import run_concurrently


def train_model(job: Job, train: DataFrame, params: AlsParams) -> FactorModel:
    """Fit a model to materialized ratings, save it and return the reloaded model."""
    return Trainer(train).fit(params).save(job.path("model"))


def tune_model(
    job: Job, split: DataFrame, tuning: TuningConfig
) -> tuple[FactorModel, DataFrame]:
    """Cross-validate on a materialized split's training set, refit the best candidate and evaluate on the test set.

    Publishes the model, ``tuning_report`` and ``model_report``. Returns the model and ``model_report``.
    """
    train, test = ratings.get_train_test(split)
    trainer = Trainer(train)
    trials = trainer.cross_validate(tuning)
    best = training.best_trial(trials)
    model = trainer.fit(best.params).save(job.path("model"))
    job.table("tuning_report").replace(
        training.tuning_report(job.spark, trials, trainer.n_ratings)
    )
    report = model.predict(test, keep_unknown=True).agg(
        lit(best.params.n_factors).alias("n_factors"),
        lit(best.params.reg_param).alias("reg_param"),
        lit(best.cv_rmse).cast("double").alias("cv_rmse"),
        lit(trainer.n_ratings).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        *evaluation.prediction_errors(baselines.mean_rating(train), "test_rmse"),
    )
    return model, job.table("model_report").replace(report)


def load_or_train_model(
    job: Job, params: AlsParams, model_path: str | None = None
) -> FactorModel:
    """Load the model from ``model_path`` if given; otherwise fit one to the training ratings and save it."""
    if model_path:
        return FactorModel.load(job.spark, model_path)
    # Parquet is much faster to re-read. A checkpoint preserves row order, which affects Spark ML's floating-point rounding.
    is_large = job.read("ratings").count() > training.PACKED_FIT_RATINGS
    return train_model(
        job,
        compact(job.train(), "train") if is_large else materialize(job.train()),
        params,
    )


def als_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Train the non-negative factor model and publish its user and movie factors."""
    return load_or_train_model(Job(spark, data_dir, output_dir), params).factor_table()


def als_test_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = AlsParams(),
    model_path: str | None = None,
) -> DataFrame:
    """Predict the test ratings whose user and movie were both seen in training.

    Predictions are not clipped to the rating scale.
    """
    job = Job(spark, data_dir, output_dir)
    train, test = ratings.get_train_test(materialize(job.split()))
    return (
        FactorModel.load(spark, model_path)
        if model_path
        else train_model(job, train, params)
    ).predict(test)


def als_top_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = AlsParams(),
    k: int = N_CANDIDATES,
    model_path: str | None = None,
) -> DataFrame:
    """Return the top ``k`` movies by ALS score for every user in the model.

    Already-rated movies are not filtered out. The top twenty are the pure collaborative filtering recommendations.
    """
    return explode_shortlists(
        load_or_train_model(
            Job(spark, data_dir, output_dir), params, model_path
        ).shortlists(k)
    )


def approx_als_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = AlsParams(),
    k: int = N_CANDIDATES,
    min_recall: float = MIN_RECALL,
    model_path: str | None = None,
) -> DataFrame:
    """Retrieve each user's approximate top ``k`` movies without scoring every user-movie pair."""
    model = load_or_train_model(Job(spark, data_dir, output_dir), params, model_path)
    return explode_shortlists(model.approximate_shortlists(k, min_recall))


def als_similar_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = AlsParams(),
    k: int = N_NEIGHBOURS,
    model_path: str | None = None,
) -> DataFrame:
    """Find each movie's nearest neighbours in the latent factor space."""
    return load_or_train_model(
        Job(spark, data_dir, output_dir), params, model_path
    ).similar_movies(k)


def als_fold_in_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend movies to new users in the feed, using frozen movie factors instead of retraining.

    Uses the model saved at ``model_path``, or trains one. Also publishes the new users' factors.
    """
    job = Job(spark, data_dir, output_dir)
    model = load_or_train_model(job, AlsParams(), model_path)
    known_users = model.users.select(col("id").alias("user_id"))
    new_user_ratings = materialize(
        ratings.current(job.read("rating_feed")).join(
            known_users, "user_id", "left_anti"
        )
    )
    user_factors = refit.fit_users(
        new_user_ratings, model.movies, model.params.reg_param
    )
    new_users = job.table("newcomer_factors").replace(user_factors)
    shortlists = model.with_users(new_users).shortlists(k, seen=new_user_ratings)
    recommendations = explode_shortlists(shortlists).join(
        new_users.select(col("id").alias("user_id"), "n_ratings"), "user_id"
    )
    return recommendations.select(
        "user_id", "rank", "n_ratings", "movie_id", "als_score"
    )


def als_feed_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Report the model's daily coverage and prediction error on the feed, to help decide when to retrain.

    Uses the model saved at ``model_path``, or trains one.
    """
    job = Job(spark, data_dir, output_dir)
    train = materialize(job.train())
    model = (
        FactorModel.load(spark, model_path)
        if model_path
        else train_model(job, train, AlsParams())
    )
    events = activity.valid_events(job.read("rating_feed"))
    return (
        model.predict(events, keep_unknown=True)
        .groupBy(day_of_timestamp("received_at").alias("received_day"))
        .agg(
            count("*").alias("n_events"),
            *evaluation.prediction_errors(baselines.mean_rating(train)),
        )
    )


def als_convergence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Report the objective and RMSE per iteration, to help choose the number of iterations."""
    job = Job(spark, data_dir, output_dir)
    split = compact(job.split(), "split")
    models = list(refit.iterate_als(ratings.get_train_test(split)[0], params))
    models[-1].save(job.path("model"))
    return training.compute_convergence_metrics(models, split)


def als_tuning_report(
    spark: SparkSession, data_dir: str, tuning: TuningConfig = TuningConfig()
) -> DataFrame:
    """Report the cross-validated RMSE of each combination of factor count and regularization, flagging the best."""
    trainer = Trainer(compact(Job(spark, data_dir).train(), "train"))
    trials = trainer.cross_validate(tuning)
    return training.tuning_report(spark, trials, trainer.n_ratings)


def collaborative_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Select hyperparameters by cross-validation, refit and save the model, and report its test error."""
    job = Job(spark, data_dir, output_dir)
    return tune_model(job, compact(job.split(), "split"), tuning)[1]


def bias_model_fit(
    spark: SparkSession,
    data_dir: str,
    n_sweeps: int = baselines.BIAS_SWEEPS,
    damping: float = baselines.BIAS_DAMPING,
) -> DataFrame:
    """Fit damped user and movie biases, which give a cheap fallback predictor and a bias-adjusted movie ranking."""
    return baselines.fit_biases(
        materialize(Job(spark, data_dir).train()), n_sweeps, damping
    )


def cold_movie_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Predict the ratings of held-out movies from their genres and tags alone, simulating a cold start."""
    job = Job(spark, data_dir, output_dir)
    catalogue_ratings = materialize(
        filter_to_catalogue(job.current_ratings().drop("rated_at"), job.read("movies"))
    )
    train = catalogue_ratings.filter(~is_held_out("movie_id"))
    held_out = catalogue_ratings.filter(is_held_out("movie_id"))
    model, vectors = run_concurrently(
        spark,
        lambda: Trainer(train).fit(params).save(job.path("cold_movie_model")),
        lambda: materialize(job.vectors()),
    )
    return cold_movies.predict(held_out, model, train, job.read("movies"), vectors)


def saved_model_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    weights: BlendWeights = BlendWeights(),
    all_outputs: bool = False,
) -> DataFrame:
    """Rescore and re-rank the stored recommendations with the model at ``model_path``, or with a newly trained one.

    Pairs with an unknown user or movie get an ALS score of 0. With ``all_outputs``, also publishes the same
    model's test predictions, top candidates and similar movies.
    """
    job = Job(spark, data_dir, output_dir)
    model = load_or_train_model(job, AlsParams(), model_path)
    if all_outputs:
        job.table("test_predictions").replace(model.predict(job.test()))
        job.table("top_candidates").replace(explode_shortlists(model.shortlists()))
        job.table("similar_movies").replace(model.similar_movies())
    predictions = model.predict(job.stored_recommendations(), keep_unknown=True)
    scored = predictions.withColumns(
        {"scored": isnotnull("prediction"), "als_score": zeroifnull("prediction")}
    )
    ranked = hybrid.rerank(scored.withColumn("hybrid_score", weights.score()))
    return job.table("rescored_recommendations").replace(
        ranked.select(*ratings.KEY, "rank", "scored", *SCORES)
    )
