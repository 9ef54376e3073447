"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ebbtide.queries import (
    changes,
    identity,
    imports,
    lifecycle,
    marts,
    monthly,
    predictions,
    quality,
    segments,
    staging,
    streams,
)

QUERY_MODULES = (
    staging,
    monthly,
    segments,
    lifecycle,
    identity,
    quality,
    imports,
    marts,
    changes,
    streams,
    predictions,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
