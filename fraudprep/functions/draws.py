"""Deterministic pseudorandom values derived only from a seed, a salt and the row key.

``rand(seed)`` depends on partitioning, so its output changes with the file layout and can change
when a task is retried. These hash-based values are stable in both cases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_bits(key: Column | str, seed: int, salt: str) -> Column:
    """Return 64 random bits. The hash is a bijection on ``bigint``, so such keys never collide."""
    return xxhash64(lit(f"{seed}:{salt}"), key)


def random_index(key: Column | str, seed: int, salt: str, num_choices: int) -> Column:
    """Return a uniform random integer from ``0`` to ``num_choices - 1``."""
    return pmod(random_bits(key, seed, salt), lit(num_choices))


def random_fraction(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform random double in ``[0, 1)``, using the full 53 bits of precision."""
    return shiftrightunsigned(random_bits(key, seed, salt), 11) / float(2**53)
