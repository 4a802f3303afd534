"""Deterministic pseudo-random values generated by hashing row keys.

Unlike ``rand(seed)``, they do not depend on partitioning, so they are stable across task retries and file
layouts. ``salt`` keeps values generated from the same seed and key independent of each other.
"""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import double_array

# CDF of Poisson(1), which models the number of times a row appears in a bootstrap sample.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))


def random_long(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_int_below(
    upper_bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return F.pmod(random_long(seed, salt, *keys), F.lit(upper_bound))


def random_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_long(seed, salt, *keys), 11) / float(1 << 53)


def random_bootstrap_count(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return the row's count in a Poisson bootstrap sample (with replacement, roughly the size of the table)."""
    uniform = random_uniform(seed, salt, *keys)
    return F.array_size(
        F.filter(double_array(_POISSON_CDF), lambda cdf_value: cdf_value < uniform)
    )


def random_uint64_array(*keys: np.ndarray | int) -> np.ndarray:
    """NumPy counterpart of ``random_long`` for use inside tasks: hash broadcastable integer arrays to uint64."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        # The constants and shifts come from the SplitMix64 generator.
        state = (state ^ np.asarray(key).astype(np.uint64)) + np.uint64(
            0x9E3779B97F4A7C15
        )
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state


def random_uniform_array(*keys: np.ndarray | int) -> np.ndarray:
    """NumPy counterpart of ``random_uniform`` for use inside tasks."""
    return (random_uint64_array(*keys) >> 11) / float(1 << 53)


def scrambled_copies(*keys: np.ndarray | int) -> np.ndarray:
    """NumPy counterpart of ``random_bootstrap_count`` for use inside tasks."""
    return np.searchsorted(_POISSON_CDF, random_uniform_array(*keys))
