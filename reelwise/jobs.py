"""Registry of runnable jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelwise.plans import (
    collaborative,
    deliveries,
    evaluation,
    exchange,
    hybrid,
    lookups,
    neighbours,
    ratings,
    recommendations,
    reports,
    text,
)
from reelwise.streaming import catalogue, feed, model, requests

_MODULES = (
    hybrid,
    deliveries,
    ratings,
    text,
    neighbours,
    collaborative,
    recommendations,
    evaluation,
    exchange,
    lookups,
    reports,
    feed,
    catalogue,
    requests,
    model,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
