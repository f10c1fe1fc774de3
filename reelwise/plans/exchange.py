"""Jobs that export results to CSV folders and load them into keyed serving tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, lit

from reelwise.operators import ingest, quality, upserts
from reelwise.operators.frames import empty_dataframe, union_all
from reelwise.plans.context import Job
from reelwise.scratch import materialize
from reelwise.session import concurrently
from reelwise.sources import csv_files, schemas
from reelwise.sources.schemas import EXPORTS, CsvLayout

log = logging.getLogger(__name__)


def export_serving_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Overwrite the export with four folders of CSV files with headers, and return column stats of the written files.

    Rows are exported unchanged, including duplicates and invalid values. ``single_file`` writes one file per folder.
    """
    job = Job(spark, data_dir, output_dir)
    tables = {
        schemas.RECOMMENDATIONS_EXPORT: job.read("stored_recommendations"),
        schemas.SIMILARITIES_EXPORT: job.read("stored_similarities"),
        schemas.MOVIES_EXPORT: job.documents(),
        schemas.RATINGS_EXPORT: job.read("ratings"),
    }
    path = csv_files.publish_export(spark, job.path("exports"), tables, single_file)

    def profile_folder(layout: CsvLayout) -> DataFrame:
        exported_df = csv_files.read_folder(
            spark, layout, f"{path}/{layout.name}"
        ).toDF(*layout.header.split(","))
        return quality.column_profile(exported_df).select(
            lit(layout.name).alias("folder"), "*"
        )

    return union_all(profile_folder(layout) for layout in tables)


def _read_export_lines(
    job: Job, layout: CsvLayout, paths: Mapping[str, str] | None
) -> DataFrame:
    if paths is None:
        return job.read("export_lines").filter(
            (col("folder") == layout.name) & col("file_name").endswith(".csv")
        )
    if layout.name in paths and csv_files.contains_csv(job.spark, paths[layout.name]):
        return csv_files.read_lines(job.spark, paths[layout.name], layout)
    return empty_dataframe(job.spark, schemas.TABLES["export_lines"])


def _load_folder(
    job: Job, layout: CsvLayout, lines: DataFrame
) -> tuple[int, DataFrame]:
    """Load one export folder, unless it has no files. Return the file count and a row of load statistics."""
    parsed_df = materialize(ingest.parse_lines(lines, layout, ingest.has_key(layout)))
    counts = parsed_df.agg(
        count_distinct("file_name").alias("n_files"), *ingest.status_counts()
    ).first()
    loaded_df = upserts.get_latest_records(
        ingest.filter_accepted(parsed_df), layout.key
    ).select(layout.columns)
    if counts.n_files:
        job.quarantine(f"{layout.name}_lines").replace(
            ingest.filter_rejected(parsed_df)
        )
        loaded_df = job.table(schemas.SERVING_TABLE_BY_EXPORT[layout]).replace(
            loaded_df
        )
    control_field = layout.fields[2]
    control_expr = (
        length(control_field.column)
        if control_field.data_type == "string"
        else col(control_field.column)
    )
    input_counts = {
        "n_files": counts.n_files,
        "n_lines": counts.n_ok + counts.n_invalid + counts.n_malformed,
        "n_malformed": counts.n_malformed,
        "n_null_key": counts.n_invalid,
    }
    return counts.n_files, loaded_df.agg(
        lit(layout.name).alias("folder"),
        *(
            lit(value).cast("bigint").alias(name)
            for name, value in input_counts.items()
        ),
        (counts.n_ok - count("*")).alias("n_superseded"),
        count("*").alias("n_loaded"),
        coalesce(F.sum(control_expr).cast("double"), lit(0.0)).alias("control_total"),
    )


def load_folders(
    job: Job,
    layouts: Sequence[CsvLayout],
    paths: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the serving table of each given export folder, and return one row of load statistics per folder."""
    results = concurrently(
        job.spark,
        lambda layout: _load_folder(
            job, layout, _read_export_lines(job, layout, paths)
        ),
        layouts,
    )
    if missing := [
        layout.name for layout, (n_files, _) in zip(layouts, results) if not n_files
    ]:
        message = (
            f"No CSV files for {', '.join(missing)}; the tables being served were kept"
        )
        log.error(message)
        if strict:
            raise FileNotFoundError(message)
    return union_all(report for _, report in results)


def load_serving_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_paths: str | Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the four keyed serving tables from an export, and return a row count reconciliation report.

    Lines come from the ``export_lines`` table unless ``csv_paths`` names the export's folder, or maps each
    of its four folder names to a CSV file or folder. If a folder has no CSV files, its table is left unchanged
    and an error is logged; with ``strict`` the job also fails, after loading the others.
    """
    paths = (
        csv_files.resolve_export_folders(spark, csv_paths)
        if isinstance(csv_paths, str)
        else csv_paths
    )
    return load_folders(Job(spark, data_dir, output_dir), EXPORTS, paths, strict)
