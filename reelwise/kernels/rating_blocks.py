"""Array-packed ratings partitioned into user or movie blocks, and the ALS half-step for a single block.

A *tile* holds the ratings from one user block for one movie block. Both blocks read the same tiles, so they
agree on which factors to exchange, sorted by id, and the factors can be shuffled without their ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelwise.kernels.batches import coalesce_batches, to_lists, to_matrix
from reelwise.kernels.least_squares import solve_non_negative

TILE_SCHEMA = "user_block bigint, movie_block bigint, user_ids binary, movie_ids binary, ratings binary"
START_SCHEMA = "block bigint, ids binary, factors binary"
PACKED_SCHEMA = "ids binary, sizes binary, factors binary"

IDS_AT_ONCE = 2000
RATINGS_AT_ONCE = 4096
_PACKED_IDS = 16_384


class BlockMembers(NamedTuple):
    """A block's ids and rating counts, sorted by ascending count, and the member indices each opposite block needs."""

    ids: np.ndarray
    sizes: np.ndarray
    routes: dict[int, np.ndarray]


def _assign_blocks(ids: np.ndarray, n_blocks: int) -> np.ndarray:
    """Assign ids to blocks with a multiplicative hash, so ids with a common stride are still evenly distributed."""
    return (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).view(
        np.int64
    ) * n_blocks >> 31


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys)
    for rows in filter(len, np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)):
        yield int(keys[rows[0]]), rows


def _single_row_batch(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def pack_tiles(
    batches: Iterable[pa.RecordBatch], n_user_blocks: int, n_movie_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows of user_id (int64), movie_id (int64) and rating (float32) into ``TILE_SCHEMA`` rows."""
    for batch in coalesce_batches(batches):
        user_ids, movie_ids, ratings = (column.to_numpy() for column in batch.columns)
        for tile_id, rows in _group_indices(
            _assign_blocks(user_ids, n_user_blocks) * n_movie_blocks
            + _assign_blocks(movie_ids, n_movie_blocks)
        ):
            yield _single_row_batch(
                user_block=tile_id // n_movie_blocks,
                movie_block=tile_id % n_movie_blocks,
                user_ids=user_ids[rows].tobytes(),
                movie_ids=movie_ids[rows].tobytes(),
                ratings=ratings[rows].tobytes(),
            )


def pack_start(
    batches: Iterable[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows of id and initial factors into ``START_SCHEMA`` rows."""
    for batch in coalesce_batches(filter(len, batches)):
        ids = batch["id"].to_numpy()
        factors = to_matrix(batch["factors"]).astype(np.float32)
        for block_id, rows in _group_indices(_assign_blocks(ids, n_blocks)):
            yield _single_row_batch(
                block=block_id, ids=ids[rows].tobytes(), factors=factors[rows].tobytes()
            )


def _concat_buffers(pieces: Iterable[tuple], field_idx: int, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(piece[field_idx] for piece in pieces), dtype)


def build_block(
    tiles: Iterable[tuple[int, bytes, bytes, bytes]],
) -> tuple[BlockMembers, np.ndarray, np.ndarray]:
    """Build a block's (members, factor indices, ratings) from (opposite block, own ids, opposite ids, ratings) tiles.

    Ratings are sorted in member order. A rating's factor index is its opposite id's row in the received factors.
    """
    ids_by_block, member_idx, factor_idx, ratings, n_received = {}, [], [], [], 0
    for opposite_block, group in groupby(
        sorted(tiles, key=itemgetter(0)), key=itemgetter(0)
    ):
        block_tiles = list(group)
        ids_by_block[opposite_block], local_member_idx = np.unique(
            _concat_buffers(block_tiles, 1, np.int64), return_inverse=True
        )
        opposite_ids, local_factor_idx = np.unique(
            _concat_buffers(block_tiles, 2, np.int64), return_inverse=True
        )
        member_idx.append(local_member_idx.astype(np.int32))
        factor_idx.append((local_factor_idx + n_received).astype(np.int32))
        ratings.append(_concat_buffers(block_tiles, 3, np.float32))
        n_received += len(opposite_ids)
    ids, inverse_idx = np.unique(
        np.concatenate(list(ids_by_block.values())), return_inverse=True
    )
    routes = np.split(
        inverse_idx.astype(np.int32),
        np.cumsum([len(member_ids) for member_ids in ids_by_block.values()])[:-1],
    )
    member_idx = np.concatenate(
        [route[local_member_idx] for route, local_member_idx in zip(routes, member_idx)]
    )
    factor_idx = np.concatenate(factor_idx)
    ratings = np.concatenate(ratings)
    counts = np.bincount(member_idx)
    count_order = np.argsort(counts, kind="stable")
    old_to_new = np.argsort(count_order)
    rating_order = np.argsort(old_to_new[member_idx] * n_received + factor_idx)
    routes = {
        opposite_block: old_to_new[route].astype(np.int32)
        for opposite_block, route in zip(ids_by_block, routes)
    }
    return (
        BlockMembers(ids[count_order], counts[count_order], routes),
        factor_idx[rating_order],
        ratings[rating_order],
    )


def start_block(
    block: tuple, pieces: Iterable[tuple[bytes, bytes]]
) -> tuple[BlockMembers, np.ndarray]:
    """Return a block's members and their initial factors. The packed ids and factors must cover every member."""
    members = block[0]
    ids = _concat_buffers(pieces, 0, np.int64)
    id_order = np.argsort(ids)
    factors = _concat_buffers(pieces, 1, np.float32).reshape(len(ids), -1)
    return members, factors[id_order[np.searchsorted(ids[id_order], members.ids)]]


def _accumulate_equations(
    gram: np.ndarray,
    fixed_factors: np.ndarray,
    factor_idx: np.ndarray,
    ratings: np.ndarray,
) -> None:
    """Accumulate normal equations into ``gram`` for ids with the same rating count, given one row of ratings per id."""
    n_ids, n_ratings = factor_idx.shape
    ids_per_chunk = max(1, RATINGS_AT_ONCE // n_ratings)
    for id_start in range(0, n_ids, ids_per_chunk):
        for rating_start in range(0, n_ratings, RATINGS_AT_ONCE):
            chunk = np.s_[
                id_start : id_start + ids_per_chunk,
                rating_start : rating_start + RATINGS_AT_ONCE,
            ]
            rows = np.concatenate(
                [
                    fixed_factors.take(factor_idx[chunk], axis=0),
                    ratings[chunk][..., None],
                ],
                axis=2,
                dtype=float,
            )
            gram[id_start : id_start + ids_per_chunk] += (
                rows.transpose(0, 2, 1) @ rows[..., :-1]
            )


def refit_block(
    block: tuple, received: Iterable[tuple[int, np.ndarray]], reg_param: float
) -> tuple[BlockMembers, np.ndarray]:
    """Return a block's members and non-negative factors, fitted against the factors received from opposite blocks."""
    members, factor_idx, ratings = block
    fixed_factors = np.concatenate(
        [factors for _, factors in sorted(received, key=itemgetter(0))]
    )
    rank, offset = fixed_factors.shape[1], 0
    factors = np.empty((len(members.ids), rank), np.float32)
    for id_start in range(0, len(factors), IDS_AT_ONCE):
        counts = members.sizes[id_start : id_start + IDS_AT_ONCE]
        gram = np.zeros((len(counts), rank + 1, rank))
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(counts)) + 1, len(counts)]
        ):
            span = slice(offset, offset + (end - start) * counts[start])
            shape = (end - start, counts[start])
            _accumulate_equations(
                gram[start:end],
                fixed_factors,
                factor_idx[span].reshape(shape),
                ratings[span].reshape(shape),
            )
            offset = span.stop
        factors[id_start : id_start + IDS_AT_ONCE] = solve_non_negative(
            gram, reg_param * counts
        )
    return members, factors


def send_factors(
    fitted: tuple[int, tuple[BlockMembers, np.ndarray]],
) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
    """Emit this block's id and the factors each opposite block needs, keyed by destination block."""
    block_id, (members, factors) = fitted
    return (
        (dest_block, (block_id, factors.take(route, axis=0)))
        for dest_block, route in members.routes.items()
    )


def pack_factors(
    fitted: tuple[BlockMembers, np.ndarray],
) -> Iterator[tuple[bytes, ...]]:
    """Serialize a fitted block into ``PACKED_SCHEMA`` rows of bounded size."""
    members, factors = fitted
    for start in range(0, len(factors), _PACKED_IDS):
        yield tuple(
            values[start : start + _PACKED_IDS].tobytes()
            for values in (members.ids, members.sizes, factors)
        )


def unpack_factors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize ``PACKED_SCHEMA`` rows into one row per id, with columns id, n_ratings and factors."""
    for batch in batches:
        for row in zip(*batch.columns):
            ids, counts, factors = map(
                np.frombuffer,
                (field.as_py() for field in row),
                (np.int64, np.int64, np.float32),
            )
            yield pa.record_batch(
                {
                    "id": ids,
                    "n_ratings": counts,
                    "factors": to_lists(factors.reshape(len(ids), -1)),
                }
            )
