"""Read CSV files as numbered lines, and write CSV exports with headers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from reelwise.operators.ranking import running_offset
from reelwise.scratch import materialize
from reelwise.session import concurrently
from reelwise.sources import files
from reelwise.sources.releases import Releases
from reelwise.sources.schemas import EXPORTS, CsvLayout

# Embedded quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Marks a directory written by write_folder, where quoted fields may contain newlines.
EXPORT_MARKER = "_EXPORTED"


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a directory containing at least one."""
    if files.is_folder(spark, path):
        return any(name.endswith(".csv") for name in files.names_in(spark, path))
    return path.endswith(".csv") and files.exists(spark, path)


def _read_exported_records(
    spark: SparkSession, layout: CsvLayout, path: str
) -> tuple[DataFrame, Column]:
    """Return the exported records and an expression that serializes each to CSV, preserving embedded newlines."""
    schema = ", ".join(f"{name} string" for name in layout.columns)
    reader = (
        spark.read.schema(schema)
        .options(**DIALECT)
        .options(header=False, multiLine=True, mode="FAILFAST")
    )

    def format_field(name: str) -> Column:
        quoted = concat(lit('"'), replace(name, lit('"'), lit('""')), lit('"'))
        return when(col(name).rlike('[",]'), quoted).otherwise(coalesce(name, lit("")))

    return reader.csv(path, pathGlobFilter="*.csv"), concat_ws(
        ",", *map(format_field, layout.columns)
    )


def read_lines(
    spark: SparkSession, path: str, layout: CsvLayout | None = None
) -> DataFrame:
    """Read a CSV file, or all ``*.csv`` files in a directory, as (line_id, file_name, line_no, line_text) rows.

    ``line_id`` is ordered by file name, then position. Large files are read in parallel splits, and line
    numbers are derived from the row counts of preceding splits, so the text itself is never sorted. If
    ``layout`` is given for files written by ``write_folder``, quoted newlines do not start a new line.
    """
    if not contains_csv(spark, path):
        raise FileNotFoundError(f"No CSV file at {path}")
    directory = path if files.is_folder(spark, path) else path.rpartition("/")[0]
    if (
        layout
        and layout.has_text
        and files.exists(spark, f"{directory}/{EXPORT_MARKER}")
    ):
        source_df, line_expr = _read_exported_records(spark, layout, path)
    else:
        source_df = spark.read.text(path, pathGlobFilter="*.csv")
        line_expr = col("value")
    lines = materialize(
        source_df.select(
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            line_expr.alias("line_text"),
        )
    )
    splits = lines.groupBy("file_name", "split_start").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    splits = running_offset(
        splits, ["file_name"], ["split_start"], col("size"), offset="in_file"
    )
    splits = running_offset(
        splits, [], ["file_name", "split_start"], col("size"), offset="overall"
    )
    split_line_no = col("serial") - col("first") + 1
    return lines.join(splits, ["file_name", "split_start"]).select(
        (col("overall") + split_line_no).alias("line_id"),
        "file_name",
        (col("in_file") + split_line_no).alias("line_no"),
        "line_text",
    )


def write_folder(
    df: DataFrame, layout: CsvLayout, path: str, single_file: bool = False
) -> None:
    """Write ``df`` as CSV files with headers. ``single_file`` uses one task, so it suits small tables only."""
    export_df = df.select(
        *(col(field.column).alias(field.header) for field in layout.fields)
    )
    (export_df.repartition(1) if single_file else export_df).write.options(
        **DIALECT
    ).csv(path)
    files.write_text(df.sparkSession, f"{path}/{EXPORT_MARKER}")


def read_folder(spark: SparkSession, layout: CsvLayout, path: str) -> DataFrame:
    """Read the output of ``write_folder``, including multiline values. Fail on malformed records."""
    return (
        spark.read.schema(layout.schema)
        .options(**DIALECT, multiLine=layout.has_text, mode="FAILFAST")
        .csv(path)
    )


def publish_export(
    spark: SparkSession,
    root: str,
    tables: Mapping[CsvLayout, DataFrame],
    single_file: bool = False,
) -> str:
    """Publish a new export under ``root`` with one CSV directory per table, and return the release path.

    The directories are published atomically, so readers never see a mix of old, new and partially written files.
    """
    with Releases(spark, root).publish() as path:
        concurrently(
            spark,
            lambda layout: write_folder(
                tables[layout], layout, f"{path}/{layout.name}", single_file
            ),
            tables,
        )
    return path


def resolve_export_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Return each export's path in the current release, or directly under ``root`` if there is no release."""
    base_path = Releases(spark, root).latest()[1] or root.rstrip("/")
    return {layout.name: f"{base_path}/{layout.name}" for layout in EXPORTS}
