"""Multi-pattern matching against movie texts without a cross join.

Patterns that fit in one task are compiled into an automaton, and every text is scanned once. Larger pattern sets
use an n-gram join: a text can only contain a pattern if it contains all of the pattern's character n-grams,
so each pattern is checked only against the movies that have its rarest n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_first,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_substr,
    rlike,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from reelwise.functions.text import (
    character_ngrams,
    fold_case,
    wildcard_regex,
    split_overlapping_chunks,
)
from reelwise.kernels.patterns import FOUND_SCHEMA, PatternBlock
from reelwise.operators import documents, tiles
from reelwise.operators.frames import as_skew_join_lookup, restrict, union_all
from reelwise.operators.ranking import first_per_key
from reelwise.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

AUTOMATON_CHARACTERS = 4_000_000
GRAM_LENGTHS = (8, 4, 3, 2, 1, 0)
WINDOW_CHARACTERS = 2048
PASSAGE_CHARACTERS = 250_000


def _pattern_ngrams(patterns: DataFrame) -> DataFrame:
    """Extract each pattern's n-grams, using the largest of ``GRAM_LENGTHS`` that fits its longest literal."""
    max_length = array_max(
        transform("literals", lambda literal: F.length(literal))
    ).alias("longest")
    is_literal = (size("literals") == 1).alias("is_literal")
    literals = patterns.select("*", max_length, is_literal).withColumn(
        "piece", explode("literals")
    )
    ngrams = coalesce(
        *(when(col("longest") >= n, character_ngrams("piece", n)) for n in GRAM_LENGTHS)
    )
    return literals.select("pattern", "is_literal", explode(ngrams).alias("gram"))


def _match_by_scan(patterns: DataFrame, texts: DataFrame, n_texts: int) -> DataFrame:
    sized_literals = transform(
        "literals", lambda literal: struct(F.length(literal), literal.alias("piece"))
    )
    regex = when(size("literals") > 1, wildcard_regex("pattern"))
    block = patterns.select(
        "pattern",
        array_max(sized_literals)["piece"].alias("literal"),
        regex.alias("regex"),
        "limit",
    )
    matches = tiles.score_single_block(
        texts.toDF("id", "text"), block, PatternBlock, n_texts, FOUND_SCHEMA
    )
    return matches.toDF("pattern", "movie_id")


def _match_by_ngram_join(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    pattern, text = col("pattern"), col("text")
    pattern_ngrams, metrics = materialize_with_metrics(
        _pattern_ngrams(patterns), lengths=collect_set(F.length("gram"))
    )
    chunks = texts.select(
        "movie_id",
        explode(
            split_overlapping_chunks(text, WINDOW_CHARACTERS, max(GRAM_LENGTHS))
        ).alias("piece"),
    )
    ngrams = concat(
        *(character_ngrams("piece", length) for length in metrics["lengths"])
    )
    postings = materialize(
        chunks.repartition("movie_id", "piece")
        .select("movie_id", explode(ngrams).alias("gram"))
        .transform(restrict, pattern_ngrams, "gram")
    )
    ngram_counts = pattern_ngrams.join(
        as_skew_join_lookup(postings.groupBy("gram").count()), "gram", "left"
    )
    rarest_ngrams = first_per_key(
        ngram_counts, ["pattern"], [asc_nulls_first("count"), "gram"]
    )
    candidates = (
        rarest_ngrams.join(postings, "gram")
        .select("pattern", "is_literal", "movie_id")
        .distinct()
    )
    is_match = when(col("is_literal"), text.contains(pattern)).otherwise(
        rlike(text, wildcard_regex(pattern))
    )
    return (
        candidates.join(texts, "movie_id")
        .filter(is_match)
        .select("pattern", "movie_id")
    )


def containing(
    patterns: DataFrame,
    texts: DataFrame,
    wildcards: bool = False,
    automaton_characters: int = AUTOMATON_CHARACTERS,
    limit: Column | int | None = None,
) -> DataFrame:
    """Return all (pattern, movie_id) pairs where the movie's ``text`` contains the ``pattern``. Nulls never match.

    With ``wildcards``, ``%`` matches any sequence of characters and ``_`` matches exactly one. With a ``limit``,
    each scan task returns only that many of its lowest ids per pattern, which include the lowest ids overall. The
    limit may be a column of ``patterns``, in which case duplicate patterns use their maximum limit.
    """
    limits = (
        patterns.dropna(subset="pattern")
        .groupBy("pattern")
        .agg(F.max(lit(limit).cast("bigint")).alias("limit"))
    )
    distinct_patterns, metrics = materialize_with_metrics(
        limits, n_characters=F.sum(F.length("pattern"))
    )
    distinct_patterns = distinct_patterns.withColumn(
        "literals", split("pattern", "[%_]") if wildcards else array("pattern")
    )
    non_null_texts = texts.select("movie_id", "text").dropna()
    if (metrics["n_characters"] or 0) <= automaton_characters:
        return _match_by_scan(distinct_patterns, non_null_texts, texts.count())
    return _match_by_ngram_join(distinct_patterns, materialize(non_null_texts))


@dataclass(frozen=True)
class Corpus:
    """A search corpus of complete ``texts`` (movie_id, text) and the parts of documents too long for one row."""

    texts: DataFrame
    long_parts: DataFrame | None = None
    passage_characters: int = PASSAGE_CHARACTERS

    @classmethod
    def of_field(cls, movies: DataFrame, field: str) -> Corpus:
        """Build a corpus from one text column of the catalogue."""
        return cls(movies.select("movie_id", col(field).alias("text")))

    @classmethod
    def of_documents(
        cls,
        movies: DataFrame,
        tags: DataFrame,
        passage_characters: int = PASSAGE_CHARACTERS,
    ) -> Corpus:
        """Build a corpus of movie documents. Very heavily tagged movies are never concatenated into a single row."""
        tag_lengths = tags.groupBy("movie_id").agg(
            F.sum(F.length("tag") + 1).alias("volume")
        )
        oversized, n_oversized = materialize_with_count(
            movies.join(
                tag_lengths.filter(col("volume") > passage_characters), "movie_id"
            )
        )
        long_parts = None
        if n_oversized:
            long_parts = documents.document_parts(oversized, tags)
            movies, tags = (
                df.join(oversized, "movie_id", "left_anti") for df in (movies, tags)
            )
        corpus = cls.of_field(documents.movie_documents(movies, tags), "text_features")
        return cls(corpus.texts, long_parts, passage_characters)

    def materialized(self) -> Corpus:
        """Return a copy with ``texts`` materialized for reuse across searches."""
        return replace(self, texts=materialize(self.texts))

    def renumbered(self, id_mapping: DataFrame, new_id_col: str) -> Corpus:
        """Return a copy with movie_id remapped to ``new_id_col``, whose order determines which matches a limit keeps."""

        def remap_ids(df: DataFrame) -> DataFrame:
            joined = df.join(
                id_mapping.select("movie_id", col(new_id_col).alias("_number")),
                "movie_id",
            )
            return joined.withColumn("movie_id", col("_number")).select(df.columns)

        long_parts = None if self.long_parts is None else remap_ids(self.long_parts)
        return replace(self, texts=remap_ids(self.texts), long_parts=long_parts)

    def containing(
        self,
        patterns: DataFrame,
        loosely: bool = False,
        limit: Column | int | None = None,
    ) -> DataFrame:
        """Return all matching (pattern, movie_id) pairs. ``loosely`` case-folds the texts and enables wildcards."""
        text = fold_case("text") if loosely else col("text")
        matches = containing(
            patterns, self.texts.withColumn("text", text), loosely, limit=limit
        )
        if self.long_parts is None:
            return matches
        patterns, metrics = materialize_with_metrics(
            patterns.select("pattern").dropna().distinct(),
            longest=F.max(F.length("pattern")),
        )
        passages = documents.split_passages(
            self.long_parts, self.passage_characters, reach=metrics["longest"] or 0
        )
        return matches.unionByName(
            _match_across_passages(patterns, passages.withColumn("text", text), loosely)
        )


def _match_across_passages(
    patterns: DataFrame, passages: DataFrame, wildcards: bool
) -> DataFrame:
    """Match patterns against documents that are split into overlapping passages.

    Each ``%``-delimited *segment* of a pattern fits within one passage. Segments are matched in order, each at its
    earliest possible offset in the document, and the pattern matches if its last segment does.
    """
    segment_array = (
        split(btrim("pattern", lit("%")), "%+") if wildcards else array("pattern")
    )
    segments, metrics = materialize_with_metrics(
        patterns.select(
            "pattern",
            (size(segment_array) - 1).alias("last"),
            posexplode(segment_array).alias("step", "segment"),
        ),
        last=F.max("step"),
    )
    passages = materialize(
        passages.withColumn("passage", monotonically_increasing_id())
    )
    segment_matches = containing(
        segments.select(col("segment").alias("pattern")),
        passages.select(col("passage").alias("movie_id"), "text"),
        wildcards,
    )
    segment_passages = segments.join(
        materialize(segment_matches).toDF("segment", "passage"), "segment"
    ).join(passages, "passage")
    search_offset = greatest("reached", "start")
    remaining_text = substr(
        "text", (least(search_offset - col("start"), F.length("text")) + 1).cast("int")
    )
    end_offset = when(col("last") == 0, 0).otherwise(
        search_offset
        + F.length(regexp_substr(remaining_text, wildcard_regex("segment")))
    )
    candidates = segment_passages.withColumn("reached", lit(0))
    matches = []
    for step in range((metrics["last"] or 0) + 1):
        grouped = candidates.filter(col("step") == step).groupBy(
            "pattern", "movie_id", "last"
        )
        prefix_matches = materialize(
            grouped.agg(F.min(end_offset).alias("reached")).dropna()
        )
        matches.append(
            prefix_matches.filter(col("last") == step).select("pattern", "movie_id")
        )
        candidates = segment_passages.join(
            prefix_matches.drop("last"), ["pattern", "movie_id"]
        )
    return union_all(matches)
