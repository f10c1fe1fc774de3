"""Cold-start rating prediction for unrated movies, based on their genres and tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
)

from reelwise.functions.ratings import MAX_RATING, MIN_RATING
from reelwise.operators import similarity
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.frames import as_skew_join_lookup, filter_to_catalogue
from reelwise.scratch import materialize

# Number of ratings at which a movie's factors get a confidence weight of 0.5.
HALF_WEIGHT_RATINGS = 5
PRIOR_WEIGHT = 0.02


def impute_factors(
    model: FactorModel, movies: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Impute each movie's factors as a weighted mean of its trained content neighbours, not from its own ratings.

    Neighbour weights increase with similarity and rating count. The mean over all trained movies acts as a
    weak prior, and as the fallback for movies without neighbours.
    """
    dims = range(model.params.n_factors)
    confidence = col("n_ratings") / (col("n_ratings") + HALF_WEIGHT_RATINGS)
    priors = model.movies.agg(
        *(F.sum(confidence * col("factors")[i]) / F.sum(confidence) for i in dims)
    ).first()
    trained_vectors = filter_to_catalogue(
        vectors, model.movies.withColumnRenamed("id", "movie_id")
    )
    neighbours = similarity.cosine_neighbours_among(vectors, trained_vectors).join(
        model.movies.withColumnRenamed("id", "similar_movie_id"), "similar_movie_id"
    )
    weight = col("similarity") * col("similarity") * confidence

    def smoothed_sum(value: Column, prior: float | None) -> Column:
        return coalesce(F.sum(value), lit(0.0)) + PRIOR_WEIGHT * (prior or 0.0)

    factors = array(
        *(
            smoothed_sum(weight * col("factors")[i], priors[i])
            / smoothed_sum(weight, 1.0)
            for i in dims
        )
    )
    by_movie = movies.join(neighbours, "movie_id", "left").groupBy(
        col("movie_id").alias("id")
    )
    return by_movie.agg(factors.cast("array<float>").alias("factors"))


def predict(
    pairs: DataFrame,
    model: FactorModel,
    train: DataFrame,
    movies: DataFrame,
    vectors: DataFrame,
) -> DataFrame:
    """Add a ``prediction``, clipped to the rating scale, to the pairs whose user is in the model.

    Imputed factors capture a movie's content but not its quality. To correct for this, mean residuals on the
    ``train`` movies are regressed on log document length, since heavily tagged movies are rated differently.
    """
    content_model = FactorModel(
        model.params, model.users, materialize(impute_factors(model, movies, vectors))
    )
    doc_lengths = vectors.groupBy("movie_id").agg(F.sum("tf").alias("n_tokens"))
    log_length = log1p(coalesce("n_tokens", lit(0)))
    residual = col("rating") - col("prediction")
    residuals = (
        content_model.predict(train)
        .groupBy("movie_id")
        .agg(avg(residual).alias("miss"))
    )
    coefficients = residuals.join(doc_lengths, "movie_id", "left").agg(
        coalesce(regr_intercept("miss", log_length), avg("miss"), lit(0.0)),
        coalesce(regr_slope("miss", log_length), lit(0.0)),
    )
    intercept, slope = coefficients.first()
    corrected = col("prediction") + intercept + slope * log_length
    clipped = greatest(lit(MIN_RATING), least(lit(MAX_RATING), corrected))
    predictions = content_model.predict(pairs).join(
        as_skew_join_lookup(doc_lengths), "movie_id", "left"
    )
    return predictions.select(*pairs.columns, clipped.alias("prediction"))
