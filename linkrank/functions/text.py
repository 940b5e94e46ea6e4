"""Column expressions for parsing and formatting edge list, state and ranking lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

# Only space, tab, LF, CR and form feed separate tokens. A vertical tab or a no-break space
# is part of an id, which is why the pattern cannot be \S+.
SEPARATOR = r"[ \t\n\r\f]"
TOKEN = r"[^ \t\n\r\f]++"
DECIMAL_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def split_tokens(line: Column | str) -> Column:
    """Split a line into an ordered array of tokens. A blank line yields an empty array."""
    return regexp_extract_all(line, lit(TOKEN), 0)


def token_at(line: Column | str, index: int) -> Column:
    """Return the token at zero-based ``index``, or an empty string. Later tokens are not parsed."""
    pattern = rf"\A{SEPARATOR}*+(?:{TOKEN}{SEPARATOR}++){{{index}}}({TOKEN})"
    return regexp_extract(line, pattern, 1)


def has_one_token(line: Column) -> Column:
    """Check whether a line has exactly one token, ignoring padding. Much cheaper than splitting."""
    return line.rlike(rf"\A{SEPARATOR}*+{TOKEN}{SEPARATOR}*+\z")


def is_token(text: Column) -> Column:
    """Check whether ``text`` is a single token: non-empty and free of separators."""
    return text.rlike(rf"\A{TOKEN}\z")


def require_token(text: Column) -> Column:
    """Return ``text`` unchanged, or raise an error if it would corrupt an output line."""
    message = format_string("A line of text cannot carry the id '%s'", text)
    return when(is_token(text), text).otherwise(raise_error(message))


def parse_finite_number(token: Column) -> Column:
    """Parse a finite decimal number as a double, returning null for any other token.

    A plain cast is too lenient: it accepts ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    """
    value = token.try_cast("double")
    return when(
        token.rlike(rf"\A{DECIMAL_NUMBER}\z") & (F.abs(value) < float("inf")), value
    )


def join_ids(ids: Column | str) -> Column:
    """Concatenate an array of ids into a space-separated string."""
    return concat_ws(" ", ids)


def format_edge_line(src: Column, dst: Column) -> Column:
    """Format an edge as ``src dst``."""
    return concat_ws(" ", src.cast("string"), dst.cast("string"))


def format_state_line(node: Column, rank: Column, links: Column) -> Column:
    """Format ``id<TAB>rank`` followed by space-separated link ids. The rank round-trips exactly."""
    values = concat_ws(" ", rank.cast("string"), transform(links, require_token))
    return concat_ws("\t", require_token(node), values)


def format_ranking_line(rank: Column, node: Column) -> Column:
    """Format a ranking row as ``rank<TAB>id``."""
    return concat_ws("\t", rank.cast("string"), require_token(node))
