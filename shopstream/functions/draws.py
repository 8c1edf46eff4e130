"""Reproducible pseudo-random draws computed from a hash of (seed, salt, key).

A draw depends only on its inputs, never on partitioning or execution order,
so the same seed gives the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import PROPS_TYPE

_MANTISSA = (1 << 53) - 1


def _hash(seed: int, salt: str, key: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), key)


def uniform_int(seed: int, salt: str, key: Column, n: int | Column) -> Column:
    """Integer drawn uniformly from [0, n)."""
    bound = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(_hash(seed, salt, key), bound.cast("long"))


def uniform_unit(seed: int, salt: str, key: Column) -> Column:
    """Double drawn uniformly from [0, 1) with 53 random bits."""
    return _hash(seed, salt, key).bitwiseAND(F.lit(_MANTISSA)) / F.lit(float(1 << 53))


def empty_props() -> Column:
    """The empty string-to-string property map carried by every parsed record."""
    return F.create_map().cast(PROPS_TYPE)
