"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelwise.session import is_local, releasing_shuffles
from reelwise.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to truncate its lineage and avoid recomputing it on each read."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(frame, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


def materialize_shuffles(frame: DataFrame) -> DataFrame:
    """Eagerly run the shuffle stages of ``frame`` so that later queries reuse the shuffle files."""
    spark = frame.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(frame._jdf.rdd(), frame._jdf.schema()),
        spark,
    )


def compact(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as a temporary Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner reliable size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, purpose)
    frame.write.parquet(path, compression="zstd")
    files.remove_at_exit(spark, path)
    return spark.read.schema(frame.schema).parquet(path)


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Run ``compact`` and clean up its shuffle files immediately. Not safe for concurrent steps."""
    with releasing_shuffles(frame.sparkSession):
        return compact(frame, purpose)


def store_with_metrics(
    frame: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Store ``frame`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    stored_df = store(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        purpose,
    )
    return stored_df, observation.get
