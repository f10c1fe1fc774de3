"""Column expressions for score rounding, vector arithmetic and error metrics."""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    rint,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def quantize(score: Column | str, decimals: int) -> Column:
    """Round ``score`` to a fixed precision so that ranks and thresholds don't depend on summation order."""
    scale = 10.0**decimals
    return rint(column(score) * scale) / scale


def dot(left: str, right: str, width: int | None = None) -> Column:
    """Compute the dot product of two array columns in double precision; 0 if either array is null.

    For unit vectors this is the cosine similarity. Passing ``width`` unrolls the sum, which keeps it inside
    whole-stage code generation.
    """
    if width is None:
        total = aggregate(
            zip_with(left, right, lambda a, b: a.cast("double") * b),
            lit(0.0),
            operator.add,
        )
    else:
        total = expr(
            " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(width))
        )
    return when(isnull(left) | isnull(right), 0.0).otherwise(total)


def unit_vector(vector: str) -> Column:
    """L2-normalize an array column in double precision; a zero vector stays zero."""

    def normalize(squared_norm: Column) -> Column:
        return transform(
            vector, lambda x: coalesce(try_divide(x, sqrt(squared_norm)), lit(0.0))
        )

    return aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x, normalize
    )


def rmse(prediction: Column | str, actual: Column | str = "rating") -> Column:
    """Compute the root mean squared error over rows with a prediction; null if there are none."""
    error = column(prediction) - column(actual)
    return sqrt(avg(error * error))


def mae(prediction: Column | str, actual: Column | str = "rating") -> Column:
    """Compute the mean absolute error over rows with a prediction; null if there are none."""
    return avg(F.abs(column(prediction) - column(actual)))
