"""Exactly-once table sinks for streaming micro-batches.

Each batch is published atomically as a numbered release. When Spark retries a batch after a failure, its
release is either already committed or was never visible to readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_set,
    desc,
    lit,
    pmod,
)

from reelwise.operators.frames import empty_dataframe, restrict
from reelwise.operators.ranking import Order, first_per_key
from reelwise.sources.releases import Releases

COMPACT_EVERY = 32
N_BUCKETS = 4096
# Lookup keys are broadcast up to this count, so that only matching rows are shuffled.
MAX_BROADCAST_KEYS = 1_000_000


class AppendTable:
    """A versioned, append-only table."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.schema = schema
        self.releases = Releases(spark, root)

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df``, unless this version has already been written."""
        self.releases.claim()
        if self.releases.latest()[0] >= version:
            # Evaluate retried batches too: a stateful stream only commits its state when the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        with self.releases.publish(version) as path:
            df.write.parquet(path)

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the rows at ``paths``, or return an empty DataFrame if there are no paths."""
        spark = self.releases.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, self.schema)
        )

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self.read_paths(list(self.releases.published().values()))


class UpsertTable:
    """A merge-on-read table that stores each version's changed rows and deduplicates by key at read time.

    The first row by ``precedence`` is kept, with ties broken by latest version. Files are sorted by a hash bucket of
    the first key column, so lookups can skip the Parquet pages of all other buckets.

    No batch rewrites the whole table. Every ``compact_every`` versions, recent changes are compacted into a segment
    (a *fold*), and every second, fourth, eighth... segment also merges the smaller ones before it. Read and write
    amplification therefore grow only logarithmically with the number of versions.
    Version 0 is reserved for an initial load and is not included in any segment.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        precedence: Order = (),
        compact_every: int = COMPACT_EVERY,
    ):
        self._key = key
        self._precedence = precedence
        self._compact_every = compact_every
        self._changes = AppendTable(
            spark, f"{root}/changes", f"{schema}, _version bigint, _bucket int"
        )
        self._folds = Releases(spark, f"{root}/folds-of-{compact_every}")
        self._snapshots = Releases(spark, f"{root}/snapshots")

    def latest_version(self) -> int:
        """Return the latest version written, or -1 if there is none."""
        return self._changes.releases.latest()[0]

    def _bucket(self) -> Column:
        return pmod(F.hash(self._key[0]), lit(N_BUCKETS))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, unless this version has already been written."""
        changes_df = df.withColumns(
            {"_version": lit(version).cast("bigint"), "_bucket": self._bucket()}
        )
        self._changes.append(changes_df.sortWithinPartitions("_bucket"), version)
        self._folds.claim()
        self._snapshots.claim()
        if version % self._compact_every == 0 and version > max(
            self._folds.latest()[0], 0
        ):
            self._merge(self._folds, version, after=self._before_fold(version))

    def snapshot(self) -> None:
        """Compact the whole table into a single snapshot. Run as maintenance, only while no stream is writing."""
        if (version := self.latest_version()) > self._snapshots.latest()[0]:
            self._merge(self._snapshots, version)

    def superseded(self) -> list[str]:
        """Return the paths a retention policy can delete, at the cost of time travel to earlier versions."""
        segment_paths = {*self._folds.superseded(), *self._folds.published().values()}
        older_paths = {
            *self._snapshots.superseded(),
            *self._changes.releases.superseded(),
        }
        return sorted(
            (segment_paths | older_paths) - set(self._paths(self.latest_version()))
        )

    def _before_fold(self, version: int) -> int:
        """Return the exclusive start version of the compacted segment that ends at ``version``."""
        segment_index = version // self._compact_every
        return version - (segment_index & -segment_index) * self._compact_every

    def _merge(self, target: Releases, version: int, after: int = -1) -> None:
        clustered = self._winners(self._stored(version, after)).hint(
            "rebalance", "_bucket"
        )
        with target.publish(version) as path:
            clustered.sortWithinPartitions("_bucket").write.parquet(path)

    def _paths(self, version: int, after: int = -1) -> list[str]:
        """Return the minimal list of release paths covering the version range ``(after, version]``."""
        snapshots = self._snapshots.published(after)
        segments = self._folds.published(after)
        changes = self._changes.releases.published(after)
        paths = []
        base_version = max((v for v in snapshots if v <= version), default=after)
        while version > base_version:
            if version in segments:
                paths.append(segments[version])
                version = self._before_fold(version)
            else:
                paths.append(changes.get(version))
                version -= 1
        return [path for path in (*paths, snapshots.get(base_version)) if path]

    def _stored(self, version: int, after: int = -1) -> DataFrame:
        return self._changes.read_paths(self._paths(version, after)).filter(
            col("_version") > after
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self._key, [*self._precedence, desc("_version")])

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        stored = self._stored(self.latest_version() if version is None else version)
        return self._winners(stored).drop("_version", "_bucket")

    def look_up(self, keys_df: DataFrame, version: int) -> DataFrame:
        """Return the rows, as of ``version``, that match ``keys_df`` on the first key column."""
        key = self._key[0]
        buckets, n_keys = keys_df.agg(
            collect_set(self._bucket()), approx_count_distinct(key)
        ).first()
        # Versions written before bucketing was introduced have a null bucket and are always read.
        bucket_filter = (
            f"_bucket IS NULL OR _bucket IN ({', '.join(map(str, buckets or [-1]))})"
        )
        stored = self._stored(version).filter(bucket_filter)
        if n_keys <= MAX_BROADCAST_KEYS:
            stored = stored.join(
                broadcast(keys_df.select(key).distinct()), key, "left_semi"
            ).select(stored.columns)
        else:
            stored = restrict(stored, keys_df, key)
        return self._winners(stored).drop("_version", "_bucket")
