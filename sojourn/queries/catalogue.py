"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sojourn.queries import (
    eligibility,
    evaluation,
    operations,
    population,
    quality,
    survival,
    topography,
    units,
)

_QUERY_MODULES = (
    eligibility,
    survival,
    topography,
    units,
    population,
    quality,
    evaluation,
    operations,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
