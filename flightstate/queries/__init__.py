"""Ready-made queries. Each takes a session and the folder of the input tables, and returns a DataFrame.

A *report* is a row of `flight_states`, and a *position* is a report with an address. An aircraft's reports are
ordered by poll time, then by id. Repeats count and text is compared exactly, unless a query says otherwise.

Queries that run a job give it a fresh folder inside the cluster's shared one and return what it stored.
Where the result is exact, `sql/NAME.sql` states it independently, for the tests to compare.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All queries by name: the public functions of this package's modules."""
    names = (
        f"{__name__}.{module.name}"
        for module in pkgutil.iter_modules(__path__)
        if not module.ispkg
    )
    return {
        name: function
        for module in map(importlib.import_module, names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
