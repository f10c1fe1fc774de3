"""Explicit schemas for the tables and CSV files. Input schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

TABLES = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at bigint",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint, received_at timestamp"
    ),
    "user_preferences": "user_id bigint, keywords array<string>",
    "lookup_requests": (
        "request_id bigint, requested_at timestamp, kind string, user_id bigint, movie_id bigint, search_text string"
    ),
    "stored_similarities": "movie_id bigint, similar_movie_id bigint, similarity double",
    "stored_recommendations": (
        "user_id bigint, movie_id bigint, als_score double, content_score double, hybrid_score double"
    ),
    "source_lines": "line_id bigint, dataset string, file_name string, line_no int, line_text string",
    "export_lines": "line_id bigint, folder string, file_name string, line_no int, line_text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


class CsvField(NamedTuple):
    """A CSV field's header name, target column and data type."""

    header: str
    column: str
    data_type: str


@dataclass(frozen=True)
class CsvLayout:
    """The ordered fields and primary key columns of a CSV dataset."""

    name: str
    fields: tuple[CsvField, ...]
    key: tuple[str, ...] = ()

    @property
    def header(self) -> str:
        return ",".join(field.header for field in self.fields)

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def has_text(self) -> bool:
        return any(field.data_type == "string" for field in self.fields)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.data_type}" for field in self.fields)


_USER = CsvField("userId", "user_id", "bigint")
_MOVIE = CsvField("movieId", "movie_id", "bigint")
_TITLE = CsvField("title", "title", "string")

# Layouts of the three source CSV datasets.
RATINGS_CSV = CsvLayout(
    "ratings",
    (
        _USER,
        _MOVIE,
        CsvField("rating", "rating", "double"),
        CsvField("timestamp", "rated_at", "bigint"),
    ),
    key=("user_id", "movie_id"),
)
MOVIES_CSV = CsvLayout(
    "movies",
    (_MOVIE, _TITLE, CsvField("genres", "genres", "string")),
    key=("movie_id",),
)
TAGS_CSV = CsvLayout(
    "tags",
    (
        _USER,
        _MOVIE,
        CsvField("tag", "tag", "string"),
        CsvField("timestamp", "tagged_at", "bigint"),
    ),
)
SOURCE_LAYOUTS = {"ratings": RATINGS_CSV, "movies": MOVIES_CSV, "movie_tags": TAGS_CSV}

# Layouts of the four CSV exports.
RECOMMENDATIONS_EXPORT = CsvLayout(
    "recommendations",
    (
        _USER,
        _MOVIE,
        *(
            CsvField(score, score, "double")
            for score in ("als_score", "content_score", "hybrid_score")
        ),
    ),
    key=("user_id", "movie_id"),
)
SIMILARITIES_EXPORT = CsvLayout(
    "similarities",
    (
        _MOVIE,
        CsvField("similarMovieId", "similar_movie_id", "bigint"),
        CsvField("similarity", "similarity", "double"),
    ),
    key=("movie_id", "similar_movie_id"),
)
MOVIES_EXPORT = CsvLayout(
    "movies_metadata",
    (_MOVIE, _TITLE, CsvField("text_features", "text_features", "string")),
    key=("movie_id",),
)
RATINGS_EXPORT = CsvLayout("ratings_history", RATINGS_CSV.fields, key=RATINGS_CSV.key)
EXPORTS = (RECOMMENDATIONS_EXPORT, SIMILARITIES_EXPORT, MOVIES_EXPORT, RATINGS_EXPORT)

# The serving table that each export is loaded into. The lookup jobs read these table names.
SERVING_TABLE_BY_EXPORT = {
    RECOMMENDATIONS_EXPORT: "stored_recommendations",
    SIMILARITIES_EXPORT: "stored_similarities",
    MOVIES_EXPORT: "movies",
    RATINGS_EXPORT: "ratings",
}
