"""Conversions between Arrow batches and NumPy arrays, and top-k selection within a batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

MATCH_SCHEMA = "id bigint, other_id bigint, dot double, score double, rank int"
SCORES_AT_ONCE = 1 << 18
_BATCH_BYTES = 4 << 20


def build_match_batch(ids, other_ids, dot_products, scores, ranks) -> pa.RecordBatch:
    """Build a record batch in ``MATCH_SCHEMA``."""
    columns = {
        "id": ids,
        "other_id": other_ids,
        "dot": dot_products,
        "score": scores,
        "rank": ranks.astype(np.int32),
    }
    return pa.record_batch(columns)


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(list_array), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def round_half_up(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round ``values`` to ``decimals`` places, with ties rounded toward positive infinity."""
    return np.floor(values * 10.0**decimals + 0.5) / 10.0**decimals


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of the top ``k`` scores in each group, breaking ties by lowest id."""
    order = np.lexsort((ids, -scores, groups))
    sizes = np.bincount(groups)
    ranks = np.arange(1, len(order) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[ranks <= k], ranks[ranks <= k]


def _split_by_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch["step"].to_numpy())) + 1
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *boundaries, len(batch)])
        )


def run_tiles(
    batches: Iterable[pa.RecordBatch], build_index: Callable
) -> Iterator[pa.RecordBatch]:
    """Process a partition sorted by ``step``: index a tile's targets (even step), then run its queries (next step)."""
    index, indexed_step = None, None
    for step, step_batches in groupby(
        _split_by_step(batches), key=lambda batch: batch["step"][0].as_py()
    ):
        if step % 2 == 0:
            index = build_index(pa.concat_batches(list(step_batches)))
            indexed_step = step
        elif indexed_step == step - 1:
            for queries in step_batches:
                yield from coalesce_batches(index.search(queries))


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into batches of a few megabytes, which transfer to the JVM much faster."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
