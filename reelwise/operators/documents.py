"""Build and tokenize movie documents, which consist of a movie's genres followed by its tags.

Only ``movie_documents`` collects a movie's full text into one row. Tokens, labels and passages are derived from
``document_parts``, which keeps a heavily tagged movie distributed across many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    posexplode,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from reelwise.functions.text import has_empty_term, terms, trim_end, words
from reelwise.operators.frames import as_skew_join_lookup, filter_to_catalogue
from reelwise.operators.ranking import collect_in_rank_order, running_offset

N_GENRE_LABELS = 3
_COPIES_PER_PAGE = 10_000


def _genre_text() -> Column:
    return replace("genres", lit("|"), lit(" "))


def tag_counts(tags: DataFrame) -> DataFrame:
    """Count occurrences of each tag per movie: movie_id, tag, copies. Rows with a null movie_id or tag are dropped."""
    return (
        tags.dropna(subset=["movie_id", "tag"])
        .groupBy("movie_id", "tag")
        .agg(count("*").alias("copies"))
    )


def tag_text() -> Column:
    """Aggregate a movie's ``tag_counts`` into a space-separated string, in byte order and keeping duplicates."""

    def repeat_tag(entry: Column) -> Column:
        return concat(
            repeat(concat(entry["tag"], lit(" ")), (entry["copies"] - 1).cast("int")),
            entry["tag"],
        )

    return array_join(
        transform(sort_array(collect_list(struct("tag", "copies"))), repeat_tag), " "
    )


def merge_tags(tags: DataFrame) -> DataFrame:
    """Concatenate each tagged movie's tags into one string: movie_id, n_tags, tag_text."""
    return (
        tag_counts(tags)
        .groupBy("movie_id")
        .agg(F.sum("copies").alias("n_tags"), tag_text().alias("tag_text"))
    )


def document_text() -> Column:
    """Concatenate ``genres`` and ``tag_text`` into a document. An untagged movie keeps a trailing space."""
    return concat_ws(" ", _genre_text(), coalesce("tag_text", lit("")))


def movie_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Build the document for every movie: movie_id, title, text_features."""
    movies_with_tags = movies.join(merge_tags(tags), "movie_id", "left")
    return movies_with_tags.select(
        "movie_id", "title", document_text().alias("text_features")
    )


def document_parts(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the parts that form each document when joined by spaces: movie_id, is_tag, text.

    Within a document, parts are ordered by ``is_tag``, then ``text``. Every movie has a row for its genres, with
    null text if it has none.
    """
    catalogue_tags = filter_to_catalogue(tags.filter(col("tag").isNotNull()), movies)
    genres = movies.select(
        "movie_id", lit(False).alias("is_tag"), _genre_text().alias("text")
    )
    return genres.union(catalogue_tags.select("movie_id", lit(True), "tag"))


def _count_parts(parts: DataFrame) -> DataFrame:
    return (
        parts.dropna()
        .groupBy("movie_id", "is_tag", "text")
        .agg(count("*").alias("copies"))
    )


def split_passages(parts: DataFrame, stride: int, reach: int) -> DataFrame:
    """Split tagged movies' documents into overlapping passages: movie_id, start, text.

    Passages start every ``stride`` characters and overlap by ``reach``, the maximum supported pattern length.
    Repetitions of a tag beyond what such a pattern could distinguish are dropped.
    """
    repeated_text = repeat(
        concat("text", lit(" ")), least("copies", lit(reach + 2)).cast("int")
    )
    runs = _count_parts(parts).withColumn("run", repeated_text)
    with_offsets = running_offset(
        runs, ["movie_id"], ["is_tag", "text"], length("run"), total="total"
    )
    run_start = col("offset")
    run_end = col("offset") + length("run")
    passage_start = col("start")
    first_passage_start = greatest(floor((run_start - reach) / stride), lit(0)) * stride
    passage_runs = with_offsets.withColumn(
        "start", explode(sequence(first_passage_start, run_end - 1, lit(stride)))
    )
    # Exclude the trailing space after a document's last tag.
    slice_start = greatest(run_start, passage_start)
    slice_end = least(run_end, passage_start + stride + reach, col("total") - 1)
    fragment = substr(
        "run",
        (slice_start - run_start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    return passage_runs.groupBy("movie_id", "start").agg(
        array_join(collect_in_rank_order(fragment, "offset"), "").alias("text")
    )


def _empty_token_counts(parts: DataFrame) -> DataFrame:
    """Count the empty tokens before each document's last word. An empty document has one empty token."""
    position = struct("is_tag", "text")
    adds_text = when(col("is_tag"), col("text") != "").otherwise(
        col("text").isNotNull()
    )
    document_ends = parts.groupBy("movie_id").agg(
        F.max(when(trim_end("text") != "", position)).alias("last"),
        ((count("text") <= 1) & (count_if(adds_text) == 0)).alias("is_empty"),
    )
    with_empty_counts = parts.withColumn(
        "n_empty", size(terms("text")) - size(array_remove(terms("text"), ""))
    )
    n_trailing = length("last.text") - length(trim_end("last.text"))
    n_empty_tokens = when(bool_or("is_empty"), 1).otherwise(
        F.sum("n_empty") - F.max(n_trailing)
    )
    return (
        with_empty_counts.filter(has_empty_term("text") | col("text").isNull())
        .join(as_skew_join_lookup(document_ends), "movie_id")
        .filter((position <= col("last")) | col("is_empty"))
        .groupBy("movie_id")
        .agg(n_empty_tokens.alias("n_occurrences"))
        .filter(col("n_occurrences") > 0)
    )


def term_occurrences(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each document's unaggregated token occurrences: movie_id, token, n_occurrences.

    The tokens match those of Spark ML's ``Tokenizer`` on the full document: lower-cased and split on
    every ASCII whitespace character, keeping all empty tokens except trailing ones.
    """
    parts = document_parts(movies, tags)
    tokens = parts.select(
        "movie_id", explode(terms("text")).alias("token"), lit(1).alias("n_occurrences")
    )
    return tokens.filter(col("token") != "").unionByName(
        _empty_token_counts(parts).withColumn("token", lit(""))
    )


def term_counts(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute term frequencies per document: movie_id, token, n_occurrences."""
    by_token = term_occurrences(movies, tags).groupBy("movie_id", "token")
    return by_token.agg(F.sum("n_occurrences").alias("n_occurrences"))


def word_sets(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the distinct case-sensitive words in each document: movie_id, token."""
    return (
        document_parts(movies, tags)
        .select("movie_id", explode(words("text")).alias("token"))
        .distinct()
    )


def labels(
    movies: DataFrame, tags: DataFrame, n_genre_labels: int = N_GENRE_LABELS
) -> DataFrame:
    """Number and label the words of each document in order: movie_id, token_no (zero-based), token, kind.

    The first ``n_genre_labels`` words are labelled ``genre`` and the rest ``tag``.
    """
    parts = _count_parts(document_parts(movies, tags)).withColumn(
        "words", words("text")
    )
    n_words = size("words")
    with_offsets = running_offset(
        parts, ["movie_id"], ["is_tag", "text"], n_words * col("copies")
    )
    # Explode high-frequency tags in pages so the shuffle can distribute them across tasks.
    pages = with_offsets.withColumn(
        "first", explode(sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_PAGE)))
    )
    page_end = least(col("first") + _COPIES_PER_PAGE, col("copies")) - 1
    occurrences = pages.repartition("movie_id", "offset", "first").withColumn(
        "copy", explode(sequence("first", page_end))
    )
    tokens = occurrences.select(
        "movie_id",
        (col("offset") + col("copy") * n_words).alias("start"),
        posexplode("words").alias("place", "token"),
    )
    return _label_tokens(tokens, col("start") + col("place"), n_genre_labels)


def served_labels(
    served_movies: DataFrame, n_genre_labels: int = N_GENRE_LABELS
) -> DataFrame:
    """Compute ``labels`` for a catalogue with precomputed documents in ``text_features``."""
    tokens = served_movies.select(
        "movie_id", posexplode(words("text_features")).alias("place", "token")
    )
    return _label_tokens(tokens, col("place"), n_genre_labels)


def _label_tokens(
    tokens: DataFrame, token_no: Column, n_genre_labels: int
) -> DataFrame:
    return tokens.select(
        "movie_id",
        token_no.cast("int").alias("token_no"),
        "token",
        when(token_no < n_genre_labels, "genre").otherwise("tag").alias("kind"),
    )
