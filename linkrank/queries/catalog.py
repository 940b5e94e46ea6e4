"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linkrank.queries import (
    estimates,
    feeds,
    intake,
    models,
    published,
    rankings,
    runs,
    sites,
    steps,
    structure,
    trust,
)

_QUERY_MODULES = (
    runs,
    steps,
    intake,
    rankings,
    sites,
    structure,
    trust,
    published,
    feeds,
    estimates,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
