"""Hash-based pseudorandom numbers that are deterministic across task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_RANDOM_BITS = 32


def deterministic_uniform(seed: int, *key: Column | str) -> Column:
    """Return a uniform value in ``[0, 1)`` determined only by ``seed`` and the ``key`` values."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key), 64 - _RANDOM_BITS)
    return bits / float(2**_RANDOM_BITS)
