"""Publish results atomically so that readers never see a partial write.

Every write goes to a new versioned directory, a *release*, which is committed by writing a marker file. A job
that fails midway therefore leaves the previous release in place, and a job may read the table it is
replacing. Nothing is ever deleted here; ``Releases.superseded`` lists what a retention policy may drop.
Assumes a single writer per table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import files

MARKER = "_PUBLISHED"
_RELEASE_NAME_PATTERN = re.compile(r"release-(\d+)-[0-9a-f]+")


class Releases:
    """Versioned releases under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[tuple[int, str], bool] | None = None

    def claim(self) -> None:
        """Cache the release listing in memory, assuming this instance is the only writer from now on."""
        if self._known is None:
            self._known = {
                attempt: self._is_published(*attempt) for attempt in self._attempts()
            }

    def _attempts(self) -> list[tuple[int, str]]:
        if self._known is not None:
            return sorted(self._known)
        matches = (
            _RELEASE_NAME_PATTERN.fullmatch(name)
            for name in files.names_in(self.spark, self.root)
        )
        return sorted(
            (int(match[1]), f"{self.root}/{match[0]}") for match in matches if match
        )

    def _is_published(self, version: int, path: str) -> bool:
        return (
            files.exists(self.spark, f"{path}/{MARKER}")
            if self._known is None
            else self._known[version, path]
        )

    def published(self, after: int = -1) -> dict[int, str]:
        """Return published release paths keyed by version, oldest first, for versions greater than ``after``."""
        return dict(
            attempt
            for attempt in self._attempts()
            if attempt[0] > after and self._is_published(*attempt)
        )

    def latest(self) -> tuple[int, str | None]:
        """Return the version and path of the latest published release, or ``(-1, None)`` if there is none."""
        published_releases = (
            attempt
            for attempt in reversed(self._attempts())
            if self._is_published(*attempt)
        )
        return next(published_releases, (-1, None))

    def current(self) -> str:
        """Return the path of the latest published release."""
        path = self.latest()[1]
        if path is None:
            raise FileNotFoundError(f"Nothing has been published under {self.root}")
        return path

    def superseded(self) -> list[str]:
        """Return the paths of releases and uncommitted writes superseded by the current release."""
        latest_version, latest_path = self.latest()
        return [
            path
            for version, path in self._attempts()
            if version <= latest_version and path != latest_path
        ]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new release path to write to, and publish it if the block exits without an error."""
        version = self.latest()[0] + 1 if version is None else version
        path = f"{self.root}/release-{version:08d}-{uuid.uuid4().hex[:12]}"
        yield path
        files.write_text(self.spark, f"{path}/{MARKER}")
        if self._known is not None:
            self._known[version, path] = True


class Table(Releases):
    """A Parquet table in which each release is a full snapshot."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a new snapshot and return it as read back from storage."""
        with self.publish() as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.spark.read.parquet(self.current())

    def read_or_create(self, initial_df: DataFrame) -> DataFrame:
        """Read the current snapshot, initializing the table from ``initial_df`` if none has been published."""
        return self.replace(initial_df) if self.latest()[1] is None else self.read()
