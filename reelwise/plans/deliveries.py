"""CSV ingestion jobs.

Lines are read from the ``source_lines`` table or, if ``csv_path`` is given, from that file or directory.
Accepted records are published as ``delivered_ratings``, ``delivered_movies`` or ``delivered_tags``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import ingest, upserts
from reelwise.plans.context import Job
from reelwise.scratch import materialize
from reelwise.sources import csv_files
from reelwise.sources.schemas import MOVIES_CSV, RATINGS_CSV, TAGS_CSV, CsvLayout


def _ingest(job: Job, layout: CsvLayout, csv_path: str | None) -> DataFrame:
    if csv_path is None:
        records = job.delivery(layout)
    else:
        records = ingest.parse_records(
            csv_files.read_lines(job.spark, csv_path), layout, ingest.is_usable(layout)
        )
    records = materialize(records)
    job.quarantine(f"{layout.name}_lines").replace(ingest.filter_rejected(records))
    job.table(f"delivered_{layout.name}").replace(
        ingest.filter_accepted(records).select(layout.columns)
    )
    return records.select("line_id", "status", *layout.columns)


def ingest_ratings_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Ingest ratings into a typed table, quarantine rejected lines and return each line's validation status.

    A line is malformed if it can't be parsed, and invalid if an id is missing or the rating is missing or out of range.
    """
    return _ingest(Job(spark, data_dir, output_dir), RATINGS_CSV, csv_path)


def ingest_movies_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Ingest movies into a typed table, quarantine rejected lines and return each line's validation status.

    A line is malformed if it can't be parsed, and invalid if the id is missing. Text is preserved verbatim.
    """
    return _ingest(Job(spark, data_dir, output_dir), MOVIES_CSV, csv_path)


def ingest_tags_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Ingest tags into a typed table, quarantine rejected lines and return each line's validation status.

    A line is malformed if it can't be parsed, and invalid if the movie id or the tag is missing.
    """
    return _ingest(Job(spark, data_dir, output_dir), TAGS_CSV, csv_path)


def infer_csv_schema(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Infer each source file's column types from all its records, to detect schema drift."""
    job = Job(spark, data_dir)
    return ingest.infer_types(
        job.read("source_lines")
        if csv_path is None
        else csv_files.read_lines(spark, csv_path)
    )


def merge_movie_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected movies into the catalogue, and quarantine rejected lines.

    Lines are deduplicated by movie, keeping the last one. Each row is marked inserted, updated or kept.
    """
    job = Job(spark, data_dir, output_dir)
    table = job.table("movies")
    records = materialize(job.delivery(MOVIES_CSV))
    catalogue = table.read_or_create(job.read("movies"))
    job.quarantine("movies_lines").replace(ingest.filter_rejected(records))
    return table.replace(
        upserts.merge_movies(catalogue, ingest.filter_accepted(records))
    )
