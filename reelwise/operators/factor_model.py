"""A fitted collaborative filtering model with one non-negative factor vector per user and per movie."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reelwise.functions.numeric import dot
from reelwise.functions.ratings import SEED
from reelwise.operators import dense_search, similarity
from reelwise.session import concurrently
from reelwise.sources import files
from reelwise.sources.releases import Releases

N_CANDIDATES = 50
SHORTLIST_COLUMNS = ["user_id", "movie_ids", "als_scores"]
FACTORS_SCHEMA = "id bigint, n_ratings bigint, factors array<float>"
SPARK_ML, SPREAD = "spark_ml", "spread"


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. These and the ratings fully determine the model, regardless of data volume or cluster.

    Each vector's regularization weight is ``reg_param`` times its number of ratings. The ``spark_ml`` solver
    initializes user factors in ``n_blocks`` blocks and iterates with at least that many tasks, more for large
    inputs. It keeps all ratings for an id together. The ``spread`` solver splits a hot movie or user across tasks
    and produces the same model under any partitioning.
    """

    n_factors: int = 12
    reg_param: float = 0.1
    n_sweeps: int = 10
    seed: int = SEED
    solver: str = SPARK_ML
    n_blocks: int = 4

    def __post_init__(self):
        if min(self.n_factors, self.n_sweeps, self.n_blocks) < 1 or self.reg_param <= 0:
            raise ValueError(
                f"n_factors, reg_param, n_sweeps and n_blocks must be positive: {self}"
            )
        if self.solver not in (SPARK_ML, SPREAD):
            raise ValueError(f"solver must be {SPARK_ML} or {SPREAD}: {self}")


def _to_search_vectors(factors: DataFrame) -> DataFrame:
    """Convert user or movie factors to the (id, vector) schema used by ``dense_search``."""
    return factors.select("id", col("factors").alias("vector"))


def explode_shortlists(shortlists: DataFrame) -> DataFrame:
    """Explode user shortlists into one row per candidate: user_id, rank, movie_id, als_score."""
    match_lists = shortlists.select(SHORTLIST_COLUMNS).toDF("id", "other_ids", "scores")
    return dense_search.explode_matches(match_lists).toDF(
        "user_id", "rank", "movie_id", "als_score"
    )


@dataclass(frozen=True)
class FactorModel:
    """Matrix factorization model that predicts the dot product of user and movie factors.

    ``users`` and ``movies`` each have the columns id, n_ratings and factors.
    """

    params: AlsParams
    users: DataFrame
    movies: DataFrame

    def factor_table(self) -> DataFrame:
        """Union the user and movie factors into one table: side, id, n_ratings, factors."""
        users = self.users.select(
            lit("user").alias("side"), "id", "n_ratings", "factors"
        )
        return users.unionByName(self.movies.withColumn("side", lit("movie")))

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add an unclipped ``prediction`` column.

        Pairs with a user or movie unseen in training are dropped, or get null if ``keep_unknown`` is set.
        """
        join_type = "left" if keep_unknown else "inner"
        users = self.users.select(
            col("id").alias("user_id"), col("factors").alias("taste")
        )
        movies = self.movies.select(
            col("id").alias("movie_id"), col("factors").alias("traits")
        )
        has_factors = col("taste").isNotNull() & col("traits").isNotNull()
        prediction = when(has_factors, dot("taste", "traits", self.params.n_factors))
        joined = pairs.join(movies, "movie_id", join_type).join(
            users, "user_id", join_type
        )
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def shortlists(
        self, k: int = N_CANDIDATES, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return each user's top ``k`` movies by descending score: user_id, movie_ids, als_scores.

        Already rated movies are excluded only if they appear in ``seen``, which may hold any number of pairs.
        """
        excluded_pairs = (
            None
            if seen is None
            else seen.select("user_id", "movie_id").toDF("id", "other_id")
        )
        match_lists = dense_search.top_products(
            _to_search_vectors(self.users),
            _to_search_vectors(self.movies),
            k,
            excluded_pairs,
        )
        return match_lists.toDF(*SHORTLIST_COLUMNS)

    def approximate_shortlists(
        self, k: int = N_CANDIDATES, min_recall: float = similarity.MIN_RECALL
    ) -> DataFrame:
        """Approximate ``shortlists`` by pruning low-norm movie vectors per user. Returned scores are exact."""
        match_lists = dense_search.approximate_top_products(
            _to_search_vectors(self.users),
            _to_search_vectors(self.movies),
            k,
            min_recall,
        )
        return match_lists.toDF(*SHORTLIST_COLUMNS)

    def similar_movies(self, k: int = similarity.N_NEIGHBOURS) -> DataFrame:
        """Return each movie's ``k`` nearest neighbours by the cosine similarity of their factors."""
        matches = dense_search.cosine_neighbours(
            _to_search_vectors(self.movies), k, similarity.COSINE_DECIMALS
        )
        return similarity.neighbour_table(matches)

    def save(self, root: str) -> FactorModel:
        """Publish factors and parameters as the current model under ``root``, and return the reloaded model."""
        spark = self.users.sparkSession
        with Releases(spark, root).publish() as path:
            factor_tables = {
                name: getattr(self, name).drop("squared_error")
                for name in ("users", "movies")
            }
            concurrently(
                spark,
                lambda name: factor_tables[name].write.parquet(f"{path}/{name}"),
                factor_tables,
            )
            files.write_text(
                spark, f"{path}/params.json", json.dumps(asdict(self.params))
            )
        return self.load(spark, root)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> FactorModel:
        """Load the current model under ``root``."""
        path = Releases(spark, root).current()
        users, movies = (
            spark.read.schema(FACTORS_SCHEMA).parquet(f"{path}/{name}")
            for name in ("users", "movies")
        )
        return cls(
            AlsParams(**json.loads(files.read_text(spark, f"{path}/params.json"))),
            users,
            movies,
        )

    def with_users(self, users: DataFrame) -> FactorModel:
        """Return a copy of the model with the user factors replaced."""
        return replace(self, users=users)
