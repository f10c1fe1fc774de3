"""Column expressions for tokenizing and matching text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    split,
    struct,
    to_json,
    unhex,
    when,
)

from reelwise.functions.numeric import column

_ASCII_SPACES = "\t\n\v\f\r "
_WORD = r"\P{IsWhite_Space}+"


def genre_names(genres: Column | str = "genres") -> Column:
    """Return the distinct non-empty names in a ``|``-separated list, unmodified; an empty array for null."""
    return array_distinct(
        array_remove(split(coalesce(column(genres), lit("")), r"\|"), "")
    )


def words(text: Column | str) -> Column:
    """Split text on runs of Unicode whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, lit(_WORD), 0)


def terms(text: Column | str) -> Column:
    """Lowercase text and split it on each ASCII whitespace character, keeping empty tokens."""
    return split(lower(text), f"[{_ASCII_SPACES}]", -1)


def has_empty_term(text: Column | str) -> Column:
    """Check whether ``terms`` would produce an empty token. Unlike splitting, this avoids compiling a regex per row."""
    return column(text).rlike(rf"(?:\A|[{_ASCII_SPACES}])(?:[{_ASCII_SPACES}]|\z)")


def trim_end(text: Column | str) -> Column:
    """Strip trailing ASCII whitespace."""
    return rtrim(text, lit(_ASCII_SPACES))


def fold_case(text: Column | str) -> Column:
    """Case-fold text per character, so that a substring folds the same way regardless of context.

    Plain lowercasing expands a dotted capital I to two characters and picks the sigma form by position in the word.
    """
    lowered = lower(replace(text, lit("İ"), lit("i")))
    return replace(lowered, lit("ς"), lit("σ"))


def split_overlapping_chunks(text: Column | str, stride: int, overlap: int) -> Column:
    """Split text into chunks that start every ``stride`` characters and overlap by ``overlap`` characters."""
    chunks = regexp_extract_all(
        text, lit(f"(?s)(?=(.{{1,{stride + overlap}}})).{{1,{stride}}}"), 1
    )
    return when(octet_length(text) <= stride, array(text)).otherwise(chunks)


def character_ngrams(text: Column | str, length: int) -> Column:
    """Extract the distinct character n-grams of the given ``length`` in a single pass."""
    if length == 0:
        return array(lit(""))
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1))


def wildcard_regex(pattern: Column | str) -> Column:
    """Convert ``pattern`` to a substring-search regex: ``%`` matches any sequence and ``_`` a single character.

    Segments between ``%`` wildcards are matched leftmost in atomic groups, so no search pattern can cause
    catastrophic backtracking.
    """
    escaped = regexp_replace(pattern, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    regex_body = replace(replace(escaped, lit("_"), lit(".")), lit("%"), lit(")(?>.*?"))
    return concat(lit(r"(?s)\A(?>.*?"), regex_body, lit(")"))


def fingerprint(*cols: Column | str) -> Column:
    """Hash the given columns with SHA-256 to get a compact grouping or join key for long arrays."""
    return unhex(sha2(to_json(struct(*cols)), 256))
