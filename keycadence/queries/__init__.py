"""Entry points for all reports and jobs, each taking a session and a folder of input tables.

The input folder is never modified. Jobs write to scratch space and return what they stored.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keycadence.queries import ingest, keys, lessons, live, reports, upkeep

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            reports,
            upkeep,
            lessons,
            keys,
            live,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
