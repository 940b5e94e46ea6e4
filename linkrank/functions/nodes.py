"""Column expressions for node ids."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, when

from linkrank.settings import NO_NODE_SENTINEL


def is_node(value: Column, sentinel: str | None = NO_NODE_SENTINEL) -> Column:
    """Check that ``value`` is neither null nor the sentinel. The result is never null."""
    if sentinel is None:
        return value.isNotNull()
    return value.isNotNull() & (value.cast("string") != sentinel)


def node_or_null(value: Column, sentinel: str | None = NO_NODE_SENTINEL) -> Column:
    """Cast ``value`` to a string id, mapping the sentinel to null."""
    return when(is_node(value, sentinel), value.cast("string"))


def number_or_null(value: Column, sentinel: str | None = NO_NODE_SENTINEL) -> Column:
    """Like ``node_or_null``, but cast an integer column to long instead of string."""
    numeric_id = value.cast("long")
    is_int_sentinel = sentinel is not None and re.fullmatch(
        r"0|-?[1-9][0-9]*", sentinel
    )
    return (
        nullif(numeric_id, lit(sentinel).try_cast("long"))
        if is_int_sentinel
        else numeric_id
    )
