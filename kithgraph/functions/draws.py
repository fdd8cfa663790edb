"""Hash-based pseudorandom values that stay deterministic across task retries and reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import log, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 52


def uniform_draw(*keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1) that depends only on ``keys``."""
    return (
        shiftrightunsigned(xxhash64(*keys), 64 - _MANTISSA_BITS) + 0.5
    ) / 2.0**_MANTISSA_BITS


def weighted_draw(weight: Column, *keys: Column | str) -> Column:
    """Return a weighted sampling key: a row has its group's minimum with probability proportional to ``weight``."""
    return -log(uniform_draw(*keys)) / weight
