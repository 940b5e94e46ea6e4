"""Operators for the link change feed: ``change_id``, ``src``, ``dst``, ``op`` and ``changed_at``.

The latest valid change per pair wins, ordered by ``changed_at`` and then ``change_id``. Results
are therefore independent of duplicate deliveries, arrival order and batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    size,
    struct,
)

from linkrank.functions.nodes import is_node
from linkrank.functions.text import is_token
from linkrank.operators.adjacency import build_adjacency_lists, with_ranks
from linkrank.plans.lineage import checkpoint
from linkrank.plans.skew import HotKeys
from linkrank.settings import RankSettings

ADD = "add"
REMOVE = "remove"


def is_valid_change() -> Column:
    """Return whether a row adds or removes a link between two nodes. Never null."""
    is_known_op = coalesce(col("op").isin(ADD, REMOVE), lit(False))
    return is_known_op & is_node(col("src")) & is_node(col("dst"))


def has_serialisable_endpoints() -> Column:
    """Return whether both endpoints of a link can be serialised in the text format."""
    return is_token(col("src")) & is_token(col("dst"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return ``changed_at``, ``change_id`` and ``is_live`` of each pair's latest valid change."""
    change = struct("changed_at", "change_id", (col("op") == ADD).alias("is_live"))
    latest = (
        changes.filter(is_valid_change())
        .groupBy("src", "dst")
        .agg(F.max(change).alias("last"))
    )
    return latest.select("src", "dst", "last.*")


def filter_newer_changes(latest_changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``latest_changes`` that are newer than the ``stored`` row for their pair.

    Each result includes the existing row, if there is one, in the ``stored`` struct column.
    """
    existing = stored.select("src", "dst", struct(*stored.columns).alias("stored"))
    is_newer = col("stored.change_id").isNull() | (
        struct("changed_at", "change_id")
        > struct("stored.changed_at", "stored.change_id")
    )
    return latest_changes.join(existing, ["src", "dst"], "left").filter(is_newer)


def patch_state(
    state: DataFrame,
    latest_changes: DataFrame,
    new_rank: float = RankSettings().teleport(0),
) -> DataFrame:
    """Apply a materialised ``get_latest_changes`` result to a state's links, preserving ranks.

    Rows with the same id are merged. A removal deletes every copy of a link. An addition inserts
    the link if it is absent, and a row with ``new_rank`` for each missing endpoint; the default
    is the rank of a vertex with no incoming links. An id that cannot be serialised as text gets
    neither a row nor a link, but the other endpoint still gets its row.
    """
    latest_changes = latest_changes.select("src", "dst", "is_live")
    added_endpoints = latest_changes.filter("is_live").unpivot(
        [], ["src", "dst"], "end", "id"
    )
    added_endpoints = added_endpoints.filter(is_token(col("id")))
    vertices = checkpoint(
        state.select("id", "rank", size("links").alias("size"))
        .unionByName(
            added_endpoints.select(
                "id", (col("end") == "src").cast("int").alias("size")
            ),
            allowMissingColumns=True,
        )
        .groupBy("id")
        .agg(
            coalesce(F.sum("rank"), lit(new_rank)).alias("rank"),
            F.sum("size").alias("size"),
        )
    )
    hot_sources = HotKeys.from_sizes(vertices, ["id"], col("size"))

    existing_links = state.select(col("id").alias("src"), explode("links").alias("dst"))
    links = (
        existing_links.unionByName(
            latest_changes.filter(has_serialisable_endpoints()),
            allowMissingColumns=True,
        )
        .groupBy("src", "dst")
        .agg(
            count_if(col("is_live").isNull()).alias("saved"),
            F.max("is_live").alias("is_live"),
        )
        .filter(coalesce("is_live", lit(True)))
        .select("src", "dst", greatest("saved", lit(1)).alias("copies"))
        .unionByName(vertices.select(col("id").alias("src")), allowMissingColumns=True)
    )
    return with_ranks(build_adjacency_lists(links, hot_sources), vertices)
