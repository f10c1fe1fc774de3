"""DuckDB reference queries for the final output of the CSV ingestion and tag streaming jobs."""

from reelwise.plans.context_sql import DOCUMENTS_CTE
from reelwise.plans.deliveries_sql import (
    INGEST_MOVIES_CSV,
    INGEST_RATINGS_CSV,
    INGEST_TAGS_CSV,
)

STREAM_CSV_INGEST = f"""
WITH verdicts AS (
    SELECT line_id, status FROM ({INGEST_RATINGS_CSV})
    UNION ALL SELECT line_id, status FROM ({INGEST_MOVIES_CSV})
    UNION ALL SELECT line_id, status FROM ({INGEST_TAGS_CSV}))
SELECT dataset, file_name, count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'invalid') AS n_invalid,
       count(*) FILTER (status = 'malformed') AS n_malformed, count(*) FILTER (status IS NULL) AS n_skipped
FROM source_lines LEFT JOIN verdicts USING (line_id) WHERE dataset IN ('ratings', 'movies', 'tags') GROUP BY ALL"""

STREAM_MOVIE_DOCUMENTS = f"""
WITH {DOCUMENTS_CTE}
SELECT movie_id, count(*) AS n_tags, max(tagged_at) AS last_tagged_at, any_value(text_features) AS text_features
FROM movie_tags JOIN docs USING (movie_id) WHERE tag IS NOT NULL GROUP BY movie_id"""
