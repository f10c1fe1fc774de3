"""Cleaned inputs shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelwise.operators import documents, ingest, ratings, tfidf
from reelwise.operators.matching import Corpus
from reelwise.sources.schemas import CsvLayout
from reelwise.sources.warehouse import Warehouse


class Job(Warehouse):
    """Context for a single job run, providing its tables and their standard views."""

    def current_ratings(self) -> DataFrame:
        """Return the latest valid rating per user and movie."""
        return ratings.current(self.read("ratings"))

    def split(self) -> DataFrame:
        """Return the current ratings, each labelled train or test."""
        return ratings.hash_split(self.current_ratings())

    def train(self) -> DataFrame:
        """Return the training ratings."""
        return ratings.get_train_test(self.split())[0]

    def test(self) -> DataFrame:
        """Return the test ratings."""
        return ratings.get_train_test(self.split())[1]

    def stored_recommendations(self) -> DataFrame:
        """Return the deduplicated stored recommendations."""
        return self.read("stored_recommendations").distinct()

    def stored_neighbours(self) -> DataFrame:
        """Return the deduplicated stored similarities."""
        return self.read("stored_similarities").distinct()

    def catalogue(self) -> tuple[DataFrame, DataFrame]:
        """Return the movies and their tags."""
        return self.read("movies"), self.read("movie_tags")

    def documents(self) -> DataFrame:
        """Return every movie's title and document."""
        return documents.movie_documents(*self.catalogue())

    def served_documents(self) -> DataFrame | None:
        """Return the catalogue with its precomputed documents if it was loaded from an export, otherwise None."""
        published_path = self.published("movies")
        movies = self.spark.read.parquet(published_path) if published_path else None
        return movies if published_path and "text_features" in movies.columns else None

    def corpus(self) -> Corpus:
        """Build a searchable corpus from the movie documents."""
        if (served_docs := self.served_documents()) is not None:
            return Corpus.of_field(served_docs, "text_features")
        return Corpus.of_documents(*self.catalogue())

    def vectors(self) -> DataFrame:
        """Return every movie's L2-normalized TF-IDF vector."""
        return tfidf.catalogue_vectors(*self.catalogue())

    def requests(self, kind: str, texts: Sequence[str] | None = None) -> DataFrame:
        """Read the lookup requests of one kind or, if ``texts`` is given, build one request per text with ids from 0."""
        if texts is not None:
            search_texts = pa.array(
                [texts] if isinstance(texts, str) else texts, pa.string()
            )
            request_table = pa.table(
                {
                    "request_id": pa.array(range(len(search_texts)), pa.int64()),
                    "search_text": search_texts,
                }
            )
            return self.spark.createDataFrame(request_table).withColumn(
                "kind", lit(kind)
            )
        return self.read("lookup_requests").filter(col("kind") == kind)

    def delivery(self, layout: CsvLayout) -> DataFrame:
        """Parse and validate one dataset's source lines."""
        lines = self.read("source_lines").filter(col("dataset") == layout.name)
        return ingest.parse_records(lines, layout, ingest.is_usable(layout))
