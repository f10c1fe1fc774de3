"""Format a batch of conversations into a single Arrow buffer, and parse formatted conversations back into turns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.llm.kernels.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

# An escape sequence is ESCAPE followed by one of CODES. The first code represents a literal escape character.
ESCAPE = "␛"
CODES = "⓪①②③④⑤⑥⑦⑧⑨⑩⑪⑫⑬⑭⑮⑯⑰⑱⑲⑳"


class Template(NamedTuple):
    """Chat template that renders each turn as ``opener``, role, ``after_role``, text, ``closer``.

    ``controls`` are the strings that must be escaped in roles and texts. ``closer`` must contain one of them.
    """

    opener: str
    after_role: str
    closer: str
    controls: tuple[str, ...]


def _escape_pairs(template: Template) -> list[tuple[str, str]]:
    return [
        (raw, ESCAPE + code)
        for raw, code in zip((ESCAPE, *template.controls, template.after_role), CODES)
    ]


def escape(strings: pa.Array, template: Template, is_role: bool = False) -> pa.Array:
    """Replace control strings, and in a role also the string that ends it, by escapes. Null is empty."""
    strings = strings.fill_null("")
    for raw, escaped in _escape_pairs(template)[: None if is_role else -1]:
        strings = pc.replace_substring(strings, raw, escaped)
    return strings


def unescape(strings: pa.Array, template: Template) -> pa.Array:
    """Reverse ``escape``."""
    for raw, escaped in reversed(_escape_pairs(template)):
        strings = pc.replace_substring(strings, escaped, raw)
    return strings


def _build_struct_lists(lengths: np.ndarray, **fields) -> pa.Array:
    values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def format_turns(
    turns: pa.Array,
    template: Template,
    trained_roles: tuple[str, ...],
    train_on_closer: bool,
) -> pa.Array:
    """Render each list of (role, text) turns as ``formatted`` text, with ``loss_spans`` in code points.

    Each turn has five segments, whose lengths determine their offsets in one preallocated buffer. Each of the five
    columns is then scattered into the buffer with a single indexed assignment.
    """
    flat = turns.flatten()
    n_turns = turns.value_lengths().to_numpy()
    roles = escape(flat.field("role"), template, is_role=True)
    texts = escape(flat.field("text"), template)
    opener, after_role, closer = (
        pa.repeat(delimiter, len(flat)) for delimiter in template[:3]
    )
    segments = [opener, roles, after_role, texts, closer]
    first_segments = lengths_to_offsets(n_turns) * len(segments)

    sources = [to_byte_buffer(segment) for segment in segments]
    lengths = np.stack([np.diff(offsets) for _, offsets in sources], axis=1)
    byte_offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    target = np.frombuffer(buffer, np.uint8)
    for column, (data, _) in enumerate(sources):
        target[
            concat_ranges(byte_offsets[column : -1 : len(segments)], lengths[:, column])
        ] = data
    formatted = pa.LargeStringArray.from_buffers(
        len(turns), pa.py_buffer(byte_offsets[first_segments]), buffer
    )

    char_offsets = lengths_to_offsets(
        np.stack(
            [pc.utf8_length(segment).to_numpy() for segment in segments], axis=1
        ).ravel()
    )
    is_trained = pc.is_in(
        flat.field("role"), pa.array(trained_roles, pa.string())
    ).to_numpy(zero_copy_only=False)
    conv_indexes = np.repeat(np.arange(len(turns)), n_turns)[is_trained]
    text_segments = np.flatnonzero(is_trained) * len(segments) + 3
    start, stop = (
        (char_offsets[segment] - char_offsets[first_segments[conv_indexes]]).astype(
            np.int32
        )
        for segment in (text_segments, text_segments + 1 + train_on_closer)
    )
    spans = _build_struct_lists(
        np.bincount(conv_indexes, minlength=len(turns)), start=start, stop=stop
    )
    return pa.StructArray.from_arrays(
        [formatted.cast(pa.string()), spans], ["formatted", "loss_spans"]
    )


def parse(formatted: pa.Array, template: Template) -> pa.Array:
    """Parse each formatted conversation into (role, text) turns. Null input returns an empty list."""
    splits = pc.split_pattern(formatted.fill_null(""), template.closer)
    n_splits = splits.value_lengths().to_numpy()
    turns = splits.flatten().take(
        concat_ranges(lengths_to_offsets(n_splits)[:-1], n_splits - 1)
    )
    fields = pc.split_pattern(
        pc.utf8_slice_codeunits(turns, len(template.opener)),
        template.after_role,
        max_splits=1,
    )
    role, text = (unescape(pc.list_element(fields, i), template) for i in (0, 1))
    return _build_struct_lists(n_splits - 1, role=role, text=text)


def extract_loss_text(
    formatted: pa.Array, loss_spans: pa.Array, template: Template
) -> pa.Array:
    """Return the text in each conversation's loss spans, unescaped and concatenated without separators."""
    loss_texts = [
        "".join(text[span["start"] : span["stop"]] for span in spans or ())
        for text, spans in zip(
            formatted.fill_null("").to_pylist(), loss_spans.to_pylist()
        )
    ]
    return unescape(pa.array(loss_texts, pa.string()), template)
