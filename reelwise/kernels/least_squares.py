"""Batched non-negative ridge regression using the normal equations.

Each regression's equations are the summed outer products (Gram matrix) of its rows ``[factors..., rating]``, so
partial equations from disjoint subsets of its ratings can be added together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.batches import to_lists, to_matrix

_TOLERANCE = 1e-10
# Minimum pivot as a fraction of its diagonal entry. With a tiny penalty, rounding error could push it lower.
_LEAST_PIVOT = 1e-15
_BLOCK_SWAPS = 8
_MAX_SWAPS = 1000
_SOLVED_AT_ONCE = 2048


def _solve_free(equations: np.ndarray, is_free: np.ndarray) -> np.ndarray:
    """Solve by Cholesky decomposition, fixing factors outside ``is_free`` at 0. The last axis indexes regressions."""
    lower = np.empty_like(equations)
    scales = np.empty(is_free.shape)
    factors = np.empty(is_free.shape)
    for j in range(len(is_free)):
        column = equations[j:, j] - np.einsum("ikn,kn->in", lower[j:, :j], lower[j, :j])
        scales[j] = is_free[j] / np.sqrt(
            np.maximum(column[0], _LEAST_PIVOT * equations[j, j])
        )
        np.multiply(column, scales[j], out=lower[j:, j])
    for j in reversed(range(len(is_free))):
        solved_sum = np.einsum("in,in->n", lower[j + 1 : -1, j], factors[j + 1 :])
        factors[j] = (lower[-1, j] - solved_sum) * scales[j]
    return factors


def solve_non_negative(gram: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the non-negative factors that minimize squared error plus a penalty times their squared L2 norm.

    Uses block principal pivoting (Kim and Park, 2011): choose a set of free factors, solve for them, and swap
    the infeasible ones. Later iterations swap one factor at a time, which guarantees termination.
    The rating column of ``gram`` is not read and may be omitted.
    """
    rank = gram.shape[1] - 1
    equations = gram[:, :, :rank].transpose(1, 2, 0).copy()
    equations[np.diag_indices(rank)] += penalties
    factors = np.zeros((len(gram), rank), dtype=np.float32)
    unsolved = np.arange(len(gram))
    is_free = np.ones((rank, len(gram)), dtype=bool)
    for iteration in range(_MAX_SWAPS):
        solution = _solve_free(equations, is_free)
        factors[unsolved] = np.where(solution <= 0, 0, solution).T
        infeasible = (
            np.where(
                is_free,
                solution,
                np.einsum("ijn,jn->in", equations[:-1], solution) - equations[-1],
            )
            < -_TOLERANCE
        )
        if iteration >= _BLOCK_SWAPS:
            infeasible &= np.cumsum(infeasible, axis=0) == 1
        pending = np.flatnonzero(infeasible.any(axis=0))
        if not len(pending):
            return factors
        unsolved = unsolved[pending]
        equations = equations.take(pending, axis=2)
        is_free = (is_free ^ infeasible).take(pending, axis=1)
    raise ArithmeticError(
        "Non-negative least squares did not settle; is the penalty positive?"
    )


def _normal_equations(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    gram = np.empty((len(counts), rows.shape[1], rows.shape[1]))
    for count in np.unique(counts):
        group_idx = np.flatnonzero(counts == count)
        stacked = rows[starts[group_idx, None] + np.arange(count)]
        gram[group_idx] = stacked.transpose(0, 2, 1) @ stacked
    return gram


def _solve_factors(
    ids: np.ndarray, gram: np.ndarray, counts: np.ndarray, reg_param: float
) -> pa.Table:
    """Solve for the factors and compute their squared error from the normal equations, without the raw ratings."""
    factors = solve_non_negative(gram, reg_param * counts)
    residual_coeffs = np.column_stack([factors, -np.ones(len(factors))])
    errors = np.maximum(
        np.einsum("ni,nij,nj->n", residual_coeffs, gram, residual_coeffs), 0
    )
    return pa.table(
        {
            "id": ids,
            "n_ratings": counts,
            "factors": to_lists(factors),
            "squared_error": errors,
        }
    )


def fit_block(block: pa.Table, fixed_factors: pa.Table, reg_param: float) -> pa.Table:
    """Fit factors for one block of ratings, returning id, n_ratings, factors, squared_error and equations.

    An id whose ratings span multiple blocks gets partial normal equations instead of factors.
    Ratings whose other_id is not in ``fixed_factors`` are ignored.
    """
    schema = pa.schema(
        {
            "id": pa.int64(),
            "n_ratings": pa.int64(),
            "factors": pa.list_(pa.float32()),
            "squared_error": pa.float64(),
            "equations": pa.list_(pa.float64()),
        }
    )
    results = [schema.empty_table()]
    if len(fixed_factors):
        ratings = pc.list_flatten(block["ratings"]).combine_chunks()
        factor_idx = pc.index_in(
            ratings.field("other_id"), fixed_factors["id"].combine_chunks()
        )
        ratings = ratings.filter(factor_idx.is_valid())
        vectors = to_matrix(fixed_factors["factors"].combine_chunks())
        rows = np.column_stack(
            [
                vectors[factor_idx.drop_null().to_numpy()],
                ratings.field("rating").to_numpy(),
            ]
        )
        ids, starts, counts = np.unique(
            ratings.field("id").to_numpy(), return_index=True, return_counts=True
        )
        is_partial = np.isin(ids, pc.list_flatten(block["spread"]).to_numpy())
        for chunk in np.array_split(
            np.flatnonzero(~is_partial), math.ceil(len(ids) / _SOLVED_AT_ONCE)
        ):
            gram = _normal_equations(rows, starts[chunk], counts[chunk])
            results.append(_solve_factors(ids[chunk], gram, counts[chunk], reg_param))
        partials = _normal_equations(
            rows, starts[is_partial], counts[is_partial]
        ).reshape(-1, rows.shape[1] ** 2)
        results.append(
            pa.table(
                {
                    "id": ids[is_partial],
                    "n_ratings": counts[is_partial],
                    "equations": to_lists(partials),
                }
            )
        )
    return pa.concat_tables(results, promote_options="default")


def fit_partial_equations(partials: pa.Table, reg_param: float) -> pa.Table:
    """Sum and solve one id's partial normal equations, returning id, n_ratings, factors and squared_error."""
    gram = to_matrix(partials["equations"].combine_chunks()).sum(axis=0)
    n_ratings = pc.sum(partials["n_ratings"]).as_py()
    gram = gram.reshape(1, math.isqrt(len(gram)), -1)
    return _solve_factors(
        partials["id"].to_numpy()[:1], gram, np.array([n_ratings]), reg_param
    )
