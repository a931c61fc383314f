"""Discover the library's queries and streaming jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from tillstream import models, plans, streaming


def discover_queries() -> dict[str, Callable]:
    """Return all of the library's queries, keyed by name."""
    return {
        name: query
        for module in _iter_modules()
        for name, query in discover_module_queries(module).items()
    }


def discover_module_queries(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public ``(spark, data_dir, ...)`` functions, excluding ``read_*``."""
    return {
        name: function
        for name, function in _iter_public_functions(module)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("read_")
    }


def discover_jobs() -> dict[str, Callable]:
    """Return all ``run_<name>`` functions, keyed by ``<name>``."""
    return {
        name.removeprefix("run_"): function
        for module in _iter_modules()
        for name, function in _iter_public_functions(module)
        if name.startswith("run_")
    }


def _iter_modules() -> Iterator[ModuleType]:
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _iter_public_functions(module: ModuleType) -> Iterator[tuple[str, Callable]]:
    for name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ == module.__name__ and not name.startswith("_"):
            yield name, function
