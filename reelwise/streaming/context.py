"""Helpers for reading tables as streams and running streaming queries until they catch up."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from reelwise.operators.ranking import Order
from reelwise.plans.context import Job
from reelwise.scratch import materialize_with_count
from reelwise.session import is_local, get_task_slots
from reelwise.sources import files, schemas
from reelwise.streaming.sinks import AppendTable, UpsertTable

INTERVAL_SETTING = "spark.reelwise.streamInterval"
CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(Job):
    """A single run of a streaming job. Its tables and checkpoint are stored under ``<output_dir>/<name>``."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
    ):
        super().__init__(spark, data_dir, output_dir)
        self.name = name
        self.interval = spark.conf.get(INTERVAL_SETTING, None)

    def path(self, name: str) -> str:
        return super().path(f"{self.name}/{name}")

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return an append-only table in this job's output directory."""
        return AppendTable(self.spark, self.path(name), schema)

    def upsert_table(
        self, name: str, schema: str, key: Sequence[str], precedence: Order = ()
    ) -> UpsertTable:
        """Return a keyed upsert table in this job's output directory."""
        return UpsertTable(self.spark, self.path(name), schema, key, precedence)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream, spreading the backlog over several micro-batches.

        If ``<name>.parquet`` is a directory, it is monitored for new files. Otherwise the table is replayed from a
        multi-file copy, so a restart sees the same files. Each run first appends any new source rows to that copy.
        As with any stream, rows deleted from the source are not retracted.
        """
        source_path = f"{self.data_dir}/{name}.parquet"
        if not files.is_folder(self.spark, source_path):
            source_path = self._replay_folder(name)
        max_files = MAX_FILES_PER_BATCH
        if not self.interval:
            n_files = len(
                self.spark.read.schema(schemas.TABLES[name])
                .parquet(source_path)
                .inputFiles()
            )
            max_files = min(max_files, max(1, math.ceil(n_files / CATCH_UP_BATCHES)))
        return self.spark.readStream.schema(schemas.TABLES[name]).load(
            source_path, "parquet", maxFilesPerTrigger=max_files
        )

    def _replay_folder(self, name: str) -> str:
        replay_dir = self.path(f"replay/{name}")
        df = self.read(name)
        n_files = CATCH_UP_BATCHES * max(1, len(df.inputFiles()))
        needs_write = True
        if files.names_in(self.spark, replay_dir):
            existing_df = self.spark.read.schema(df.schema).parquet(f"{replay_dir}/*")
            df, needs_write = materialize_with_count(df.exceptAll(existing_df))
        if needs_write:
            df.repartition(n_files, xxhash64(*df.columns)).write.parquet(
                f"{replay_dir}/{uuid.uuid4().hex}"
            )
        return f"{replay_dir}/*"

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Run the stream, calling ``process_batch`` with each micro-batch and its 1-based version.

        Blocks until all available data is processed or, if ``interval`` is set, until the query is stopped.
        State is stored off-heap in RocksDB unless the session configures another state store provider.
        """
        writer = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
            )
            .trigger(
                **(
                    {"processingTime": self.interval}
                    if self.interval
                    else {"availableNow": True}
                )
            )
        )
        state_settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        if is_local(self.spark):
            state_settings["spark.sql.shuffle.partitions"] = str(
                get_task_slots(self.spark)
            )
        with _temporary_defaults(self.spark, state_settings):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
