"""Access to a job's input and output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import ingest, upserts
from reelwise.operators.frames import empty_dataframe
from reelwise.scratch import materialize, new_scratch_path
from reelwise.session import apply_session_defaults
from reelwise.sources import csv_files, files, schemas
from reelwise.sources.releases import Table


class Warehouse:
    """Input tables under ``data_dir`` and output tables under ``output_dir``.

    If ``output_dir`` is omitted, output is written to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = apply_session_defaults(spark)
        self.data_dir = data_dir.rstrip("/")
        self.output_dir = (output_dir or new_scratch_path(spark, "results")).rstrip("/")
        self._inputs: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the output path for ``name``."""
        return f"{self.output_dir}/{name}"

    def table(self, name: str) -> Table:
        """Return the output table called ``name``."""
        return Table(self.spark, self.path(name))

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for rows rejected while loading ``name``."""
        return self.table(f"quarantine/{name}")

    def read(self, name: str, missing_ok: bool = False) -> DataFrame:
        """Read an input table with its declared schema.

        Sources are tried in order: a table published by another job under ``<name>``, then ``<name>.parquet``,
        then source CSV (``ratings.csv``, ``movies.csv`` or ``tags.csv``, each a file or a directory). With
        ``missing_ok``, a missing table is read as empty. Columns missing from a published table are omitted,
        so a job that needs them fails instead of reading nulls.
        """
        if name not in self._inputs:
            self._inputs[name] = self._open(name, missing_ok)
        return self._inputs[name]

    def published(self, name: str) -> str | None:
        """Return the current release path of an input table published by another job, or ``None``."""
        return Table(self.spark, f"{self.data_dir}/{name}").latest()[1]

    def _open(self, name: str, missing_ok: bool) -> DataFrame:
        if release_path := self.published(name):
            df = self.spark.read.schema(schemas.TABLES[name]).parquet(release_path)
            stored_columns = self.spark.read.parquet(release_path).columns
            return df.select(
                *(column for column in df.columns if column in stored_columns)
            )
        if files.exists(self.spark, parquet_path := f"{self.data_dir}/{name}.parquet"):
            return self.spark.read.schema(schemas.TABLES[name]).parquet(parquet_path)
        layout = schemas.SOURCE_LAYOUTS.get(name)
        if layout and files.exists(
            self.spark, csv_path := f"{self.data_dir}/{layout.name}.csv"
        ):
            return self._read_delivery(csv_path, layout)
        if missing_ok:
            return empty_dataframe(self.spark, schemas.TABLES[name])
        raise FileNotFoundError(f"No table {name!r} under {self.data_dir}")

    def _read_delivery(self, path: str, layout: schemas.CsvLayout) -> DataFrame:
        """Parse CSV input and quarantine its malformed lines.

        Only the catalogue is deduplicated: jobs validate ratings and tags themselves, but assume unique movie IDs.
        """
        is_catalogue = layout == schemas.MOVIES_CSV
        lines = csv_files.read_lines(self.spark, path)
        records = materialize(
            ingest.parse_records(
                lines, layout, ingest.has_key(layout) if is_catalogue else None
            )
        )
        self.quarantine(f"{layout.name}_lines").replace(ingest.filter_rejected(records))
        valid_df = ingest.filter_accepted(records)
        return (
            upserts.get_latest_records(valid_df, layout.key)
            if is_catalogue
            else valid_df
        ).select(layout.columns)
