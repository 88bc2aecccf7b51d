"""Job registry used by the CLI to look up jobs by name."""

import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from cardsieve import plans

_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function that takes ``(spark, data_dir)`` as a job, keyed by its name."""
    _jobs[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        import_module(module.name)
    return dict(sorted(_jobs.items()))
