"""Discovery of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epitally.plans import (
    cities,
    consumers,
    dashboard,
    drills,
    feeds,
    modelling,
    provinces,
    supplies,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    feeds,
    dashboard,
    provinces,
    cities,
    supplies,
    consumers,
    modelling,
    drills,
    upkeep,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions whose first parameters are `spark` and `data_dir`, by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
