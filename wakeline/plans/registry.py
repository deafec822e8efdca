"""Registry for looking up built-in jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wakeline import plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs and return them keyed by function name."""
    packages = [
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{package}.jobs")
        for package in packages
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
