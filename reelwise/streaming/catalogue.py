"""Streaming jobs that ingest source CSV files and movie tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelwise.operators import documents, ingest
from reelwise.scratch import materialize
from reelwise.session import concurrently
from reelwise.sources.schemas import SOURCE_LAYOUTS
from reelwise.streaming.context import StreamJob

QUARANTINE_SCHEMA = "dataset string, line_id bigint, file_name string, line_no int, line_text string, status string"
LEDGER_SCHEMA = "dataset string, file_name string, n_ok bigint, n_invalid bigint, n_malformed bigint, n_skipped bigint"
TAG_COUNTS_SCHEMA = "movie_id bigint, tag string, copies bigint, tagged_at bigint"
DOCUMENTS_SCHEMA = (
    "movie_id bigint, n_tags bigint, last_tagged_at bigint, text_features string"
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route incoming CSV lines to three typed tables or a quarantine table, and track status counts per file."""
    job = StreamJob("csv_ingest", spark, data_dir, output_dir)
    typed_tables = {
        layout: job.append_table(name, layout.schema)
        for name, layout in SOURCE_LAYOUTS.items()
    }
    quarantine = job.append_table("quarantine", QUARANTINE_SCHEMA)
    ledger = job.append_table("ledger", LEDGER_SCHEMA)

    def process_batch(lines: DataFrame, version: int) -> None:
        lines = materialize(lines)
        rows_by_table = {
            table: ingest.filter_accepted(lines)
            .filter(col("dataset") == layout.name)
            .select(layout.columns)
            for layout, table in typed_tables.items()
        }
        rows_by_table[quarantine] = ingest.filter_rejected(lines, "dataset")
        rows_by_table[ledger] = lines.groupBy("dataset", "file_name").agg(
            *ingest.status_counts()
        )
        concurrently(
            spark,
            lambda table: table.append(rows_by_table[table], version),
            rows_by_table,
        )

    job.run(ingest.parse_deliveries(job.stream("source_lines")), process_batch)
    entries = ledger.read()
    return entries.groupBy("dataset", "file_name").agg(
        *(F.sum(name).alias(name) for name in entries.columns[2:])
    )


def stream_movie_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally rebuild the documents of newly tagged movies, so search stays current without a full refresh."""
    job = StreamJob("movie_documents", spark, data_dir, output_dir)
    movies = job.read("movies")
    tag_counts = job.upsert_table("tag_counts", TAG_COUNTS_SCHEMA, ["movie_id", "tag"])
    table = job.upsert_table("documents", DOCUMENTS_SCHEMA, ["movie_id"])

    def process_batch(tags: DataFrame, version: int) -> None:
        previous_counts = tag_counts.look_up(tags, version - 1)
        totals = materialize(
            tags.withColumns({"copies": lit(1), "is_new": lit(True)})
            .unionByName(previous_counts, allowMissingColumns=True)
            .groupBy("movie_id", "tag")
            .agg(
                F.sum("copies").alias("copies"),
                *(F.max(name).alias(name) for name in ("tagged_at", "is_new")),
            )
        )
        tag_counts.upsert(totals.filter("is_new").drop("is_new"), version)
        tags_by_movie = totals.groupBy("movie_id").agg(
            F.sum("copies").alias("n_tags"),
            F.max("tagged_at").alias("last_tagged_at"),
            documents.tag_text().alias("tag_text"),
        )
        updated_docs = tags_by_movie.join(movies, "movie_id").withColumn(
            "text_features", documents.document_text()
        )
        table.upsert(
            updated_docs.select(
                "movie_id", "n_tags", "last_tagged_at", "text_features"
            ),
            version,
        )

    job.run(job.stream("movie_tags").dropna(subset=["movie_id", "tag"]), process_batch)
    return table.read()
