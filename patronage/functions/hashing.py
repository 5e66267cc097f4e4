"""Deterministic pseudo-random numbers derived from row values, independent of partitioning and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def uniform_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash `keys` to a uniform value strictly between 0 and 1. Different salts or seeds give independent values."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), 64 - _FRACTION_BITS
    )
    return (bits + 0.5) / float(2**_FRACTION_BITS)
