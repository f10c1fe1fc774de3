"""Tests that kernels are pickled by value, so executors do not need the library installed."""

import pkgutil

from pyspark import cloudpickle

from reelwise import kernels


def test_all_kernel_modules_are_pickled_by_value():
    modules = {
        module.name
        for module in pkgutil.iter_modules(kernels.__path__, f"{kernels.__name__}.")
    }
    assert modules and modules <= cloudpickle.list_registry_pickle_by_value()
