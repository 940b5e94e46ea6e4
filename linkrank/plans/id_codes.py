"""64-bit surrogate keys for string ids, which make each iteration at least a third cheaper.

A code is a hash of the id, so links are encoded during the scan, without a join. Hashes are
checked for collisions first: among a hundred billion ids a few hundred collide and are rehashed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, when, xxhash64
from pyspark.sql.types import StringType

IdEncoder = Callable[[str], Column]

MAX_CLASHES = 10_000


class IdCodes:
    """A one-to-one mapping between a set of ids and codes.

    Ids are left unencoded if they are already numeric, or if collisions remain after rehashing,
    as with adversarial input.
    """

    def __init__(self, ids: DataFrame) -> None:
        self._ids = ids.select("id")
        is_string = isinstance(ids.schema["id"].dataType, StringType)
        self._code = _find_collision_free_encoder(self._ids) if is_string else None

    def encode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns``, by default ``id``, with their codes."""
        if self._code is None:
            return rows
        return rows.withColumns({name: self._code(name) for name in columns or ["id"]})

    def decode(self, rows: DataFrame, column: str = "id") -> DataFrame:
        """Replace the codes in ``column`` with their ids. Assumes the column is not skewed."""
        if self._code is None:
            return rows
        lookup = self._ids.select(
            self._code("id").alias(column), col("id").alias("_id")
        )
        decoded = rows.join(lookup, column).withColumn(column, col("_id"))
        return decoded.select(*rows.columns)


def _first_hash(name: str) -> Column:
    return xxhash64(name)


def _find_collision_free_encoder(ids: DataFrame) -> IdEncoder | None:
    collisions = _find_collisions(ids, _first_hash)
    if not collisions:
        return _first_hash

    def encode_with_rehash(name: str) -> Column:
        primary_hash = _first_hash(name)
        return when(primary_hash.isin(collisions), xxhash64(sha2(name, 256))).otherwise(
            primary_hash
        )

    return None if _find_collisions(ids, encode_with_rehash) else encode_with_rehash


def _find_collisions(ids: DataFrame, encoder: IdEncoder) -> list[int]:
    """Return up to ``MAX_CLASHES`` codes that are shared by multiple ids."""
    collisions = (
        ids.groupBy(encoder("id").alias("code")).count().filter(col("count") > 1)
    )
    return [row["code"] for row in collisions.orderBy("code").take(MAX_CLASHES)]
