"""SimHash fingerprinting and near-duplicate search by simultaneous traversal of two binary tries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from reelwise.kernels.graph import label_links

SEED = 42
_SHINGLES_AT_ONCE = 65_535
_PAIRS_AT_ONCE = 1 << 14
_LINKS_AT_ONCE = 1 << 18
_ROWS_AT_ONCE = 1 << 15


def fingerprint(text: bytes, width: int) -> int:
    """Return the unsigned 64-bit SimHash: the bits set in more than half of the text's shingle hashes."""
    words = text.lower().split()
    width = min(width, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


class TrieForest:
    """One path-compressed binary trie per cell. Keys must be distinct and sorted ascending within each cell.

    Node ``i`` is the leaf for key ``i``, and node ``n + i`` is the branch between keys ``i`` and ``i + 1``. Each node
    stores the ``key`` of one descendant leaf and, as ``depth``, the common prefix length of all its leaves.
    """

    def __init__(self, cells: np.ndarray, keys: np.ndarray):
        n_keys = len(keys)
        diff_mask = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_mask |= diff_mask >> np.uint64(shift)
        prefix_lengths = np.where(
            cells[:-1] == cells[1:],
            64 - np.bitwise_count(diff_mask).astype(np.int64),
            -1,
        )
        self.key = np.concatenate([keys, keys[:-1]])
        self.depth = np.concatenate([np.full(n_keys, 64), prefix_lengths])
        self.children = np.zeros((len(self.key), 2), np.int64)
        # Merge subtries bottom-up. Both ends of a subtrie's key range track its root and the opposite end.
        subtrie_root = np.arange(n_keys)
        other_end = np.arange(n_keys)
        for depth in np.unique(prefix_lengths[prefix_lengths >= 0])[::-1]:
            branches = np.flatnonzero(prefix_lengths == depth)
            self.children[n_keys + branches] = np.stack(
                [subtrie_root[branches], subtrie_root[branches + 1]], axis=1
            )
            first = other_end[branches]
            last = other_end[branches + 1]
            subtrie_root[first] = subtrie_root[last] = n_keys + branches
            other_end[first], other_end[last] = last, first
        self.cells, cell_starts = np.unique(cells, return_index=True)
        self.roots = subtrie_root[cell_starts]


def find_close_leaf_pairs(
    left: TrieForest, right: TrieForest, budgets: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse each cell's two tries together and yield the close leaf pairs with left key < right key.

    A node pair is pruned once the Hamming distance of its first ``d`` bits exceeds ``budgets[d]``. Otherwise the
    shallower node is expanded into its two children. Traversal is depth-first and chunked to bound memory usage.
    """
    budgets = np.asarray(budgets)
    _, left_idx, right_idx = np.intersect1d(
        left.cells, right.cells, assume_unique=True, return_indices=True
    )
    stack = [(left.roots[left_idx], right.roots[right_idx])]
    while stack:
        a, b = stack.pop()
        if len(a) > _PAIRS_AT_ONCE:
            stack.append((a[_PAIRS_AT_ONCE:], b[_PAIRS_AT_ONCE:]))
            a, b = a[:_PAIRS_AT_ONCE], b[:_PAIRS_AT_ONCE]
        a_depth, b_depth = left.depth[a], right.depth[b]
        depth = np.minimum(a_depth, b_depth)
        shift = (64 - depth).astype(np.uint64)
        a_prefix = left.key[a] >> shift
        b_prefix = right.key[b] >> shift
        is_candidate = (np.bitwise_count(a_prefix ^ b_prefix) <= budgets[depth]) & (
            a_prefix <= b_prefix
        )
        is_match = is_candidate & (depth == 64) & (a_prefix != b_prefix)
        if is_match.any():
            yield a[is_match], b[is_match]
        expand_a = is_candidate & (depth < 64) & (a_depth == depth)
        expand_b = is_candidate & (b_depth < a_depth)
        next_a = np.concatenate(
            [left.children[a[expand_a]].ravel(), np.repeat(a[expand_b], 2)]
        )
        next_b = np.concatenate(
            [np.repeat(b[expand_a], 2), right.children[b[expand_b]].ravel()]
        )
        if len(next_a):
            stack.append((next_a, next_b))


def _build_forest(rows: pa.RecordBatch) -> TrieForest:
    return TrieForest(rows["cell"].to_numpy(), rows["key"].to_numpy().view(np.uint64))


def _batch_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield bounded chunks of rows, each paired with all ``is_resident`` rows of its cells.

    Input must be sorted by cell, with resident rows first.
    """
    pending, resident_batches = [], []
    for batch in filter(len, batches):
        for start, stop in pairwise([*range(0, len(batch), _ROWS_AT_ONCE), len(batch)]):
            rows = batch.slice(start, stop - start)
            pending.append(rows)
            resident_batches.append(rows.filter(rows["is_resident"]))
            last_cell = rows["cell"][-1].as_py()
            is_incomplete = rows["is_resident"][-1].as_py()
            rows = pa.concat_batches(pending)
            residents = pa.concat_batches(resident_batches)
            defer = (rows["cell"].to_numpy() == last_cell) & is_incomplete
            yield rows.filter(~defer), residents
            pending = [rows.filter(defer)]
            resident_batches = [
                residents.filter(residents["cell"].to_numpy() == last_cell)
            ]
    if pending:
        yield pending[0], resident_batches[0]


def _find_links(
    batches: Iterable[pa.RecordBatch], budgets: Sequence[Sequence[int]]
) -> Iterator[pa.RecordBatch]:
    for rows, residents in _batch_by_cell(batches):
        for rotation, _ in groupby(np.sort(rows["rotation"].to_numpy()).tolist()):
            sides = [
                side.filter(side["rotation"].to_numpy() == rotation)
                for side in (rows, residents)
            ]
            sides = [
                side.take(
                    np.lexsort(
                        (
                            side["key"].to_numpy().view(np.uint64),
                            side["cell"].to_numpy(),
                        )
                    )
                )
                for side in sides
            ]
            left_fingerprints, right_fingerprints = (
                side["fingerprint"].to_numpy() for side in sides
            )
            for a, b in find_close_leaf_pairs(
                *map(_build_forest, sides), budgets[rotation]
            ):
                yield pa.record_batch(
                    {"a": left_fingerprints[a], "b": right_fingerprints[b]}
                )


def _to_star_links(links: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for labelled in label_links(links):
        yield labelled.filter(
            labelled["node"].to_numpy() != labelled["label"].to_numpy()
        ).rename_columns(["a", "b"])


def spanning_links(
    batches: Iterable[pa.RecordBatch], budgets: Sequence[Sequence[int]]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's near-duplicate pairs to far fewer links (a, b) with the same connected components."""
    buffer, n_buffered = [], 0
    for links in _find_links(batches, budgets):
        buffer.append(links)
        n_buffered += len(links)
        if n_buffered >= _LINKS_AT_ONCE:
            buffer = list(_to_star_links(buffer))
            n_buffered = sum(map(len, buffer))
            if n_buffered >= _LINKS_AT_ONCE // 2:
                yield from buffer
                buffer, n_buffered = [], 0
    yield from _to_star_links(buffer)
