"""Discover queries: public DataFrame functions requiring only ``spark`` and a ``source`` path."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from adlogs import learning, plans, quality, reports, streaming


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in package order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, quality, reports, learning)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    sig = inspect.signature(function)
    required = [
        name for name, param in sig.parameters.items() if param.default is param.empty
    ]
    return (
        not function.__name__.startswith("_")
        and required == ["spark", "source"]
        and sig.return_annotation is DataFrame
    )
