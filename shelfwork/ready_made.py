"""Discovery of the predefined queries across subpackages."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

# Subpackages whose queries read the library's source tables.
QUERY_PACKAGES = (
    "catalogue",
    "checkins",
    "delivery",
    "demand",
    "expiry",
    "holdings",
    "new_items",
    "quality",
    "scheduled",
    "sources",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``QUERY_PACKAGES`` that take ``spark, data_dir`` first."""
    packages = [
        import_module(f"shelfwork.{package_name}") for package_name in QUERY_PACKAGES
    ]
    return {
        name: function
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
