"""Deterministic random numbers, generated by hashing a seed and a row key.

Unlike ``rand()``, the values do not depend on partitioning or row order, so task retries, stream
restarts and duplicate rows all produce the same value. Use a different ``salt`` to get independent
values for the same seed and key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(salt, seed, *keys), 11) * 2.0**-53


def normal(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a standard normal double, using the Box-Muller transform (1958)."""
    radius = F.sqrt(-2 * F.log(1 - uniform(f"{salt}:radius", seed, *keys)))
    return radius * F.cos(math.tau * uniform(f"{salt}:angle", seed, *keys))
