"""Incremental updates to the factor model between full training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from reelwise.functions.ratings import is_valid_rating, latest_rating_order
from reelwise.operators import ratings
from reelwise.operators.factor_model import FACTORS_SCHEMA, AlsParams, FactorModel
from reelwise.operators.refit import SideFitter, init_factors
from reelwise.operators.training import Trainer
from reelwise.scratch import materialize
from reelwise.sources import schemas
from reelwise.streaming.context import StreamJob

_OTHER_SIDE = {"user": "movie", "movie": "user"}


class LiveModel:
    """A versioned factor model and its training ratings. Version 0 is a full training run; each batch adds a version.

    Every user and movie in a batch is refitted on all of its ratings. The ratings are stored twice, keyed by user
    and by movie, to support lookups from either side.
    """

    def __init__(self, job: StreamJob, params: AlsParams):
        self.params = params
        self.ratings = {
            side: job.upsert_table(
                f"ratings_by_{side}",
                schemas.TABLES["ratings"],
                [f"{side}_id", f"{other}_id"],
                latest_rating_order(),
            )
            for side, other in _OTHER_SIDE.items()
        }
        self.factors = job.upsert_table(
            "factors",
            f"side string, {FACTORS_SCHEMA}, fitted_version bigint",
            ["id", "side"],
        )

    def at(self, version: int | None = None) -> FactorModel:
        """Return the model as of ``version`` (default: latest)."""
        factors = self.factors.read(version)
        users, movies = (
            factors.filter(col("side") == side) for side in ("user", "movie")
        )
        return FactorModel(
            self.params,
            *(df.select("id", "n_ratings", "factors") for df in (users, movies)),
        )

    def start(self, history: DataFrame) -> None:
        """Train version 0 on the current ratings, unless a model already exists."""
        if self.factors.latest_version() < 0:
            history = materialize(history)
            self._record(history, 0)
            self.factors.upsert(
                self._stamped(Trainer(history).fit(self.params).factor_table(), 0), 0
            )

    def apply_batch(self, events: DataFrame, version: int) -> None:
        """Refit the batch's users, then its movies, and publish the changed rows as one version."""
        self._record(events, version)
        users = self._refit("user", events, version)
        movies = self._refit("movie", events, version, other_changes=users)
        self.factors.upsert(
            self._stamped(
                FactorModel(self.params, users, movies).factor_table(), version
            ),
            version,
        )

    def _record(self, events: DataFrame, version: int) -> None:
        for table in self.ratings.values():
            table.upsert(events, version)

    @staticmethod
    def _stamped(factors: DataFrame, version: int) -> DataFrame:
        return factors.withColumn("fitted_version", lit(version).cast("bigint"))

    def _refit(
        self,
        side: str,
        events: DataFrame,
        version: int,
        other_changes: DataFrame | None = None,
    ) -> DataFrame:
        """Refit one side's factors for the IDs in ``events``, initializing any missing factors on the other side."""
        other = _OTHER_SIDE[side]
        ratings_df = materialize(self.ratings[side].look_up(events, version))
        initial = init_factors(
            ratings_df, f"{other}_id", self.params
        ).withColumnRenamed("factors", "start")
        current = (
            self.factors.look_up(initial, version - 1)
            .filter(col("side") == other)
            .select("id", "factors")
        )
        if other_changes is not None:
            current = current.join(other_changes, "id", "left_anti").unionByName(
                other_changes.select("id", "factors")
            )
        fixed = initial.join(current, "id", "left").select(
            "id", coalesce("factors", "start").alias("factors")
        )
        return SideFitter(ratings_df, f"{side}_id", f"{other}_id").fit(
            fixed, self.params.reg_param
        )


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: AlsParams = AlsParams(),
) -> DataFrame:
    """Update user and movie factors from the rating feed, publishing one model version per micro-batch.

    Returns the latest factors, each with the version in which it was fitted. All valid events are processed.
    """
    job = StreamJob("model_updates", spark, data_dir, output_dir)
    model = LiveModel(job, params)
    model.start(job.current_ratings())
    job.run(
        job.stream("rating_feed").filter(is_valid_rating()).select(ratings.COLUMNS),
        model.apply_batch,
    )
    return model.factors.read()
