"""Parse raw CSV lines into typed records and assign each line a validation status."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from reelwise.functions.csv import parse_as, split_raw_fields, unquote
from reelwise.functions.ratings import is_valid_rating
from reelwise.sources.schemas import (
    SOURCE_LAYOUTS,
    MOVIES_CSV,
    RATINGS_CSV,
    TAGS_CSV,
    CsvLayout,
)

OK = "ok"
INVALID = "invalid"
MALFORMED = "malformed"
SKIPPED = "skipped"
TYPES_NARROWEST_FIRST = ("int", "bigint", "double", "string")


def has_key(layout: CsvLayout) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in layout.key))


def is_usable(layout: CsvLayout) -> Column:
    """Return the validation rule that well-formed records of a source dataset must pass to be accepted."""
    rules = {
        RATINGS_CSV: is_valid_rating(),
        MOVIES_CSV: has_key(MOVIES_CSV),
        TAGS_CSV: col("movie_id").isNotNull() & col("tag").isNotNull(),
    }
    return rules[layout]


def parse_lines(
    lines: DataFrame, layout: CsvLayout, is_valid: Column | None = None
) -> DataFrame:
    """Parse ``line_text`` into the layout's typed columns and add a ``status`` to every row.

    The status is ``skipped`` for empty and header lines; ``malformed`` for bad quoting, a wrong field count
    or a value that can't be parsed as its type; ``invalid`` where ``is_valid`` is false; and ``ok`` otherwise.
    The typed columns are populated only for invalid and ok lines.
    """
    # The one-element explode keeps Catalyst from repeating the split for every field and every downstream filter.
    split_lines = lines.withColumn(
        "_fields", explode(array(split_raw_fields("line_text")))
    )
    raw_values = {field: col(f"_{field.column}") for field in layout.fields}
    typed = split_lines.withColumns(
        {
            f"_{field.column}": unquote(get("_fields", index))
            for index, field in enumerate(layout.fields)
        }
    ).withColumns(
        {
            field.column: parse_as(raw_value, field.data_type)
            for field, raw_value in raw_values.items()
        }
    )
    is_well_formed = reduce(
        operator.and_,
        (
            raw_value.isNull() | col(field.column).isNotNull()
            for field, raw_value in raw_values.items()
        ),
        array_size("_fields").eqNullSafe(len(layout.fields)),
    )
    status = (
        when(col("line_text").isin("", layout.header), SKIPPED)
        .when(~is_well_formed, MALFORMED)
        .when(lit(True) if is_valid is None else is_valid, OK)
        .otherwise(INVALID)
    )
    has_values = col("status").isin(OK, INVALID)
    return typed.withColumn("status", status).select(
        *lines.columns,
        "status",
        *(when(has_values, col(name)).alias(name) for name in layout.columns),
    )


def parse_records(
    lines: DataFrame, layout: CsvLayout, is_valid: Column | None = None
) -> DataFrame:
    """Drop empty and header lines, then apply ``parse_lines``."""
    return parse_lines(
        lines.filter(~col("line_text").isin("", layout.header)), layout, is_valid
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` to lines from multiple datasets, selecting the layout by the ``dataset`` column."""
    parsed = (
        parse_lines(
            lines.filter(col("dataset") == layout.name), layout, is_usable(layout)
        )
        for layout in SOURCE_LAYOUTS.values()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parsed
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return records.filter(col("status") == OK)


def filter_rejected(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return malformed and invalid lines with the source location and raw text needed to fix them."""
    rejected = records.filter(col("status").isin(MALFORMED, INVALID))
    return rejected.select(
        *extra_columns, "line_id", "file_name", "line_no", "line_text", "status"
    )


def status_counts() -> list[Column]:
    """Return aggregate expressions that count rows by status: n_ok, n_invalid, n_malformed and n_skipped."""
    return [
        count_if(col("status") == status).alias(f"n_{status}")
        for status in (OK, INVALID, MALFORMED, SKIPPED)
    ]


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, using the file's first line as the header.

    Returns file_name, field_no, column_name, inferred_type and n_values. Lines that repeat the header or
    have a different field count are ignored.
    """
    headers = lines.filter(col("line_no") == 1).select(
        "file_name",
        col("line_text").alias("header"),
        split_raw_fields("line_text").alias("names"),
    )
    values = (
        lines.join(headers, "file_name")
        .filter(col("line_text") != col("header"))
        .withColumn("fields", split_raw_fields("line_text"))
        .filter(array_size("fields") == array_size("names"))
        .select("file_name", posexplode("fields").alias("place", "field"))
        .select("file_name", "place", unquote(col("field")).alias("value"))
        .filter(col("value").isNotNull())
    )
    narrowest_type_index = coalesce(
        *(
            when(parse_as(col("value"), data_type).isNotNull(), index)
            for index, data_type in enumerate(TYPES_NARROWEST_FIRST)
        )
    )
    column_stats = values.groupBy("file_name", "place").agg(
        F.max(narrowest_type_index).alias("width"), count("*").alias("n_values")
    )
    columns = headers.select("file_name", posexplode("names").alias("place", "name"))
    return columns.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("field_no"),
        unquote(col("name")).alias("column_name"),
        coalesce(
            get(lit(list(TYPES_NARROWEST_FIRST)), col("width")), lit("string")
        ).alias("inferred_type"),
        coalesce("n_values", lit(0)).alias("n_values"),
    )
