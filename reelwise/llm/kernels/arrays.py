"""Utilities for ragged arrays stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and zero-based offsets of a string or binary array. Nulls are treated as empty."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes. Nulls are treated as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def chunk_bounds(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into (start, stop) index ranges, each with a total length of roughly ``size``."""
    boundaries = np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // size)) + 1
    return pairwise([0, *boundaries.tolist(), len(lengths)] if len(lengths) else [])
