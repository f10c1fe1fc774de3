"""Kernels that run inside Spark tasks on Arrow batches of bounded size.

These modules import nothing else from the package and are pickled by value with each task, so executors need
NumPy, PyArrow and pyahocorasick installed, but not this library.
"""

from pyspark import cloudpickle

from reelwise.kernels import (
    batches,
    dense,
    graph,
    least_squares,
    patterns,
    rating_blocks,
)

for _module in (
    batches,
    dense,
    graph,
    least_squares,
    patterns,
    rating_blocks,
):
    cloudpickle.register_pickle_by_value(_module)
