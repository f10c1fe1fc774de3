"""Top-k similarity search over a block of dense vectors, with pruning by norm and by Voronoi cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelwise.kernels.batches import (
    SCORES_AT_ONCE,
    top_k_per_group,
    round_half_up,
    to_lists,
    to_matrix,
)

LIST_SCHEMA = "id bigint, other_ids array<bigint>, scores array<double>"
# Tolerance applied to bounds so that floating-point error never prunes a true match.
BOUND_SLACK = 1e-9
N_PILOTS = 512

# Blocks of more than CLUSTERED_ROWS unit vectors are split into clusters of about CLUSTER_ROWS each.
CLUSTERED_ROWS = 8192
CLUSTER_ROWS = 256
_N_REFINEMENTS = 3
_QUERIES_AT_ONCE = 4096


def _build_top_k_batch(
    ids: np.ndarray,
    query_idx: np.ndarray,
    other_ids: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Build a ``LIST_SCHEMA`` batch of the top ``k`` matches per id. ``query_idx`` is each match's index in ``ids``."""
    top_idx, _ = top_k_per_group(query_idx, scores, other_ids, k)
    offsets = np.searchsorted(query_idx[top_idx], np.arange(len(ids) + 1)).astype(
        np.int32
    )
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[top_idx])
        for values in (other_ids, scores)
    )
    return pa.record_batch([ids, *list_arrays], ["id", "other_ids", "scores"])


class DenseBlock:
    """Search index over a block of (id, vector) target rows, sorted by descending norm.

    If ``echo`` is set, each result row also includes its query vector.
    """

    def __init__(
        self,
        targets: pa.RecordBatch,
        k: int,
        decimals: int | None = None,
        max_cosine: float = 1.0,
        echo: bool = False,
    ):
        vectors = to_matrix(targets["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        norm_order = np.argsort(-norms)
        self.ids = targets["id"].to_numpy()[norm_order]
        self.norms = norms[norm_order]
        self.vectors, self.by_id = vectors[norm_order], np.argsort(self.ids)
        self.k = min(k, len(targets))
        self.decimals = decimals
        self.max_cosine = max_cosine
        self.echo = echo

    def _floors(self, products: np.ndarray) -> np.ndarray:
        """Return the minimum dot product a target needs to tie with each row's k-th best."""
        rounding_margin = 0 if self.decimals is None else 10.0**-self.decimals
        return np.partition(products, -self.k, axis=1)[:, -self.k] - rounding_margin

    def _rough_floors(self, products: np.ndarray) -> np.ndarray:
        """Return a close lower bound on ``_floors``: the k-th best among the maxima of interleaved column groups."""
        n_groups = 8 * self.k
        n_cols = products.shape[1] // n_groups * n_groups
        return self._floors(
            products[:, :n_cols].reshape(len(products), -1, n_groups).max(axis=1)
            if n_cols
            else products
        )

    def _products(
        self, vectors: np.ndarray, width: int, excluded_ids: pa.ListArray | None
    ) -> np.ndarray:
        """Compute dot products with the ``width`` highest-norm targets, masking each query's excluded ids with -inf."""
        products = vectors @ self.vectors[:width].T
        if excluded_ids is not None:
            rows = np.repeat(
                np.arange(len(vectors)), excluded_ids.value_lengths().fill_null(0)
            )
            columns = self.by_id[
                np.searchsorted(
                    self.ids, excluded_ids.flatten().to_numpy(), sorter=self.by_id
                )
            ]
            products[rows[columns < width], columns[columns < width]] = -np.inf
        return products

    def _reach(
        self,
        vectors: np.ndarray,
        excluded_ids: pa.ListArray | None,
        min_products: np.ndarray,
    ) -> np.ndarray:
        """Return how many highest-norm targets each query must scan, assuming no cosine exceeds ``max_cosine``."""
        thresholds = min_products
        if np.isinf(min_products).any():
            thresholds = np.maximum(
                min_products,
                self._floors(
                    self._products(vectors, max(N_PILOTS, self.k), excluded_ids)
                ),
            )
        norms = np.maximum(np.linalg.norm(vectors, axis=1), BOUND_SLACK)
        n_candidates = np.searchsorted(
            -self.norms * (self.max_cosine + BOUND_SLACK),
            -thresholds / norms,
            side="right",
        )
        return np.maximum(n_candidates, self.k)

    def search(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` targets by dot product, excluding those in ``barred`` or below its ``floor``."""
        ids = queries["id"].to_numpy()
        vectors = to_matrix(queries["vector"])
        excluded_ids = queries["barred"] if "barred" in queries.schema.names else None
        min_products = _min_dot_products(queries, self.decimals)
        n_candidates = self._reach(vectors, excluded_ids, min_products)
        pending = np.argsort(-n_candidates)
        while len(pending):
            width = n_candidates[pending[0]]
            chunk, pending = np.split(pending, [SCORES_AT_ONCE // width + 1])
            products = self._products(
                vectors[chunk],
                width,
                None if excluded_ids is None else excluded_ids.take(chunk),
            )
            thresholds = np.maximum(min_products[chunk], np.finfo(float).min)
            hits = (
                None
                if np.isinf(min_products[chunk]).any()
                else np.flatnonzero(products >= thresholds[:, None])
            )
            if hits is None or len(hits) > 2 * self.k * len(chunk):
                hits = np.flatnonzero(
                    products
                    >= np.maximum(thresholds, self._rough_floors(products))[:, None]
                )
            rows, columns = np.divmod(hits, width)
            raw_scores = products[rows, columns]
            scores = (
                raw_scores
                if self.decimals is None
                else round_half_up(raw_scores, self.decimals)
            )
            top_k_batch = _build_top_k_batch(
                ids[chunk], rows, self.ids[columns], scores, self.k
            )
            yield (
                top_k_batch.append_column("vector", to_lists(vectors[chunk]))
                if self.echo
                else top_k_batch
            )


def _min_dot_products(queries: pa.RecordBatch, decimals: int | None) -> np.ndarray:
    """Return the minimum dot product that could meet each query's ``floor``, or -inf if that column is absent."""
    if "floor" not in queries.schema.names:
        return np.full(len(queries), -np.inf)
    thresholds = queries["floor"].to_numpy()
    return (
        thresholds
        - np.abs(thresholds) * BOUND_SLACK
        - (0 if decimals is None else 10.0**-decimals)
    )


def _nearest_pivot_indices(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) * len(pivots) // SCORES_AT_ONCE + 1)
    return np.concatenate([(chunk @ pivots.T).argmax(axis=1) for chunk in chunks])


class ClusteredBlock:
    """Index over a large block of unit vectors, split into clusters of at least ``k`` by a few k-means iterations.

    Each query gets a score threshold from its nearest cluster, then prunes clusters as in ``find_candidate_cells``.
    """

    def __init__(self, targets: pa.RecordBatch, k: int, decimals: int):
        vectors = to_matrix(targets["vector"])
        self.k = min(k, len(targets))
        self.decimals = decimals
        pivots = vectors[:: max(CLUSTER_ROWS, 2 * self.k)]
        for _ in range(_N_REFINEMENTS):
            sums = np.zeros_like(pivots)
            np.add.at(sums, _nearest_pivot_indices(vectors[::4], pivots), vectors[::4])
            pivots = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), BOUND_SLACK
            )
        self.pivots = pivots[
            np.bincount(_nearest_pivot_indices(vectors, pivots), minlength=len(pivots))
            >= self.k
        ]
        self.gaps = np.sqrt(
            np.maximum(2 - 2 * self.pivots @ self.pivots.T, BOUND_SLACK)
        )
        clusters = _nearest_pivot_indices(vectors, self.pivots)
        order = np.argsort(clusters, kind="stable")
        boundaries = np.cumsum(np.bincount(clusters, minlength=len(self.pivots)))[:-1]
        self.ids = np.split(targets["id"].to_numpy()[order], boundaries)
        self.vectors = np.split(vectors[order], boundaries)

    def _products(
        self, vectors: np.ndarray, probe_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (cluster, query rows, dot products) for the pairs selected by a clusters-by-queries mask."""
        for cluster in np.flatnonzero(probe_mask.any(axis=1)):
            rows = np.flatnonzero(probe_mask[cluster])
            members = self.vectors[cluster]
            step = SCORES_AT_ONCE // max(len(members), 1) + 1
            for start in range(0, len(rows), step):
                yield cluster, rows[start : start + step], vectors[
                    rows[start : start + step]
                ] @ members.T

    def _search(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_matrix(queries["vector"])
        thresholds = _min_dot_products(queries, self.decimals)
        similarities = self.pivots @ vectors.T
        nearest_clusters = similarities.argmax(axis=0)
        for _, rows, products in self._products(
            vectors, nearest_clusters == np.arange(len(self.pivots))[:, None]
        ):
            if products.shape[1] >= self.k:
                kth_best = np.partition(products, -self.k, axis=1)[:, -self.k]
                thresholds[rows] = np.maximum(
                    thresholds[rows], kth_best - 10.0**-self.decimals - BOUND_SLACK
                )
        radii = np.sqrt(np.maximum(2 - 2 * thresholds, 0))
        probe_mask = (
            similarities.max(axis=0) - similarities
            <= radii * self.gaps[:, nearest_clusters] + BOUND_SLACK
        )
        candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        n_buffered = 0
        for cluster, rows, products in self._products(vectors, probe_mask):
            hit_rows, hit_cols = np.divmod(
                np.flatnonzero(products >= thresholds[rows, None]), products.shape[1]
            )
            scores = round_half_up(products[hit_rows, hit_cols], self.decimals)
            candidates.append((rows[hit_rows], self.ids[cluster][hit_cols], scores))
            n_buffered += len(scores)
            if n_buffered > 4 * SCORES_AT_ONCE:
                query_idx, other_ids, scores = map(np.concatenate, zip(*candidates))
                top_idx, _ = top_k_per_group(query_idx, scores, other_ids, self.k)
                candidates = [(query_idx[top_idx], other_ids[top_idx], scores[top_idx])]
                n_buffered = 0
        return _build_top_k_batch(
            queries["id"].to_numpy(), *map(np.concatenate, zip(*candidates)), self.k
        )

    def search(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` targets by rounded cosine similarity, excluding those below its ``floor``."""
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            yield self._search(queries.slice(start, _QUERIES_AT_ONCE))


def cosine_block(
    targets: pa.RecordBatch, k: int, decimals: int
) -> DenseBlock | ClusteredBlock:
    """Build a search index for a block of unit vectors, using a clustered index for large blocks."""
    return (ClusteredBlock if len(targets) > CLUSTERED_ROWS else DenseBlock)(
        targets, k, decimals
    )


def may_reach_top_k(
    vectors: pa.ListArray, sample_targets: np.ndarray, k: int, length: float
) -> pa.Array:
    """Check, per vector, whether a target with norm ``length`` could tie with the k-th best of ``sample_targets``."""
    queries = to_matrix(vectors)
    chunks = np.array_split(
        queries, len(queries) * len(sample_targets) // SCORES_AT_ONCE + 1
    )
    thresholds = np.concatenate(
        [
            np.partition(chunk @ sample_targets.T, -k, axis=1)[:, -k].copy()
            for chunk in chunks
        ]
    )
    return pa.array(np.linalg.norm(queries, axis=1) * length >= thresholds)


def nearest_pivot(vectors: pa.ListArray, pivots: np.ndarray) -> pa.Array:
    """Return each unit vector's cell id: the index of its nearest unit-norm pivot."""
    return pa.array((to_matrix(vectors) @ pivots.T).argmax(axis=1).astype(np.int32))


def find_candidate_cells(
    vectors: pa.ListArray, thresholds: pa.Array, pivots: np.ndarray
) -> pa.ListArray:
    """For each unit vector, find the cells that may contain a vector whose cosine similarity meets its threshold.

    Every point in a cell lies beyond the hyperplane bisecting that cell's pivot and the query's nearest pivot, so
    the distance to that hyperplane is a lower bound on the distance to the cell.
    """
    similarities = to_matrix(vectors) @ pivots.T
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * pivots[similarities.argmax(axis=1)] @ pivots.T, BOUND_SLACK)
    )
    radii = np.sqrt(np.maximum(2 - 2 * thresholds.to_numpy(), 0))
    rows, cells = np.nonzero(
        similarities.max(axis=1, keepdims=True) - similarities
        <= radii[:, None] * pivot_distances + BOUND_SLACK
    )
    offsets = np.searchsorted(rows, np.arange(len(vectors) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), cells.astype(np.int32))
