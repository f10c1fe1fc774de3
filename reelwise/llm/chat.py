"""Format conversations and build loss masks for fine-tuning, using columnar byte assembly."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
)

from reelwise.llm.corpus import configure
from reelwise.llm.kernels import chat as kernel
from reelwise.llm.kernels.chat import CODES, ESCAPE, Template
from reelwise.operators.ranking import running_offset
from reelwise.scratch import store_with_metrics

# Delimiters used by common chat formats. They are escaped in input text to prevent control token injection.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
ROLE_TAGS = Template("<|", "|>\n", "</s>\n", CONTROL_STRINGS)
CHATML = Template("<|im_start|>", "\n", "<|im_end|>\n", CONTROL_STRINGS)

MAX_PART_BYTES = 1 << 20
_TURN_OVERHEAD = 32


def _validate_template(template: Template) -> None:
    markers = (template.after_role, template.closer)
    if (
        not all((*markers, *template.controls))
        or len(template.controls) > len(CODES) - 2
    ):
        raise ValueError(
            f"A template takes up to {len(CODES) - 2} control strings, and only its opener may be empty"
        )
    if set("".join((template.opener, *markers, *template.controls))) & set(
        ESCAPE + CODES
    ):
        raise ValueError("A template may not use the characters of escapes")
    if not any(control in template.closer for control in template.controls):
        raise ValueError("The closer must hold a control string")
    if any(
        marker.startswith(marker[offset:])
        for marker in markers
        for offset in range(1, len(marker))
    ):
        raise ValueError("A marker that can overlap itself can't be read back")


def _assign_parts(turns: DataFrame, max_part_bytes: int) -> DataFrame:
    """Add ``part``, null for conversations within the limit. Only oversized ones need a range-partitioned sort."""
    size = octet_length("role") + octet_length("text").cast("bigint") + _TURN_OVERHEAD
    sizes = turns.groupBy(col("conv_id").alias("large_id")).agg(
        F.sum(size).alias("size")
    )
    large_ids = sizes.filter(col("size") > max_part_bytes).select("large_id")
    large_ids, metrics = store_with_metrics(
        large_ids, "large-conversations", n=count("*")
    )
    unsplit_df = turns.withColumn("part", lit(None).cast("bigint"))
    if not metrics["n"]:
        return unsplit_df
    is_large = col("conv_id").eqNullSafe(col("large_id"))
    order = [asc_nulls_last("turn"), "role", "text"]
    offsets_df = running_offset(
        turns.join(large_ids, is_large, "left_semi").withColumn(
            "id", struct("conv_id")
        ),
        ["id"],
        order,
        size,
    )
    # The coalesce default is never used. It makes part non-nullable, so the optimiser can prune this branch when
    # filtering on is_whole.
    split_df = offsets_df.select(
        *turns.columns,
        coalesce(floor(col("offset") / max_part_bytes), lit(0)).alias("part"),
    )
    return unsplit_df.join(large_ids, is_large, "left_anti").unionByName(split_df)


def format_conversations(
    turns: DataFrame,
    template: Template = ROLE_TAGS,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_closer: bool = False,
    max_part_bytes: int = MAX_PART_BYTES,
) -> DataFrame:
    """Apply a chat template to rows of conv_id, turn, role and text.

    Returns conv_id, part, n_turns, formatted, loss_spans and is_whole. ``loss_spans`` are half-open code point ranges
    covering the text of ``trained_roles`` turns, including the closing delimiter if ``train_on_closer`` is set.
    Control strings in roles and texts are reversibly escaped.

    Each conversation produces one row with part 0 and ``is_whole`` true, unless it exceeds ``max_part_bytes``. To bound
    task memory, larger conversations are split at turn boundaries into rows of roughly that size with ``is_whole``
    false. Concatenating them in ``part`` order gives the full conversation. Filtering on ``is_whole`` prunes the work
    for the excluded conversations. Individual turns are never split or truncated.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as repeated turns. Null
    roles and texts are treated as empty, and rows with a null conv_id form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    _validate_template(template)
    configure(turns.sparkSession)
    trained_roles = tuple(trained_roles)

    @arrow_udf(
        "struct<formatted: string, loss_spans: array<struct<start: int, stop: int>>>"
    )
    def assemble(turn_lists: pa.Array) -> pa.Array:
        return kernel.format_turns(turn_lists, template, trained_roles, train_on_closer)

    filled_df = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn").alias("is_last"), "turn", "role", "text"))
    )
    parts = (
        _assign_parts(filled_df, max_part_bytes)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    return parts.withColumn("out", assemble("turns")).select(
        "conv_id",
        coalesce("part", lit(0)).alias("part"),
        F.size("turns").cast("bigint").alias("n_turns"),
        "out.*",
        isnull(parts["part"]).alias("is_whole"),
    )


def parse_turns(formatted: Column | str, template: Template = ROLE_TAGS) -> Column:
    """Parse a formatted conversation back into its original turns, as an array of (role, text) structs."""

    @arrow_udf("array<struct<role: string, text: string>>")
    def parse(texts: pa.Array) -> pa.Array:
        return kernel.parse(texts, template)

    return parse(formatted)


def extract_trained_text(
    formatted: Column | str, loss_spans: Column | str, template: Template = ROLE_TAGS
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    @arrow_udf("string")
    def extract_loss_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return kernel.extract_loss_text(texts, spans, template)

    return extract_loss_text(formatted, loss_spans)
