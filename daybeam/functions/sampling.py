"""Deterministic sampling based on a hash of each row's key.

Unlike `rand`, the results are stable across repartitioning and task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53

# CDF of Poisson(1), truncated where it becomes indistinguishable from 1 in double precision.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))

# Expected fraction of rows left out of a bootstrap sample.
OUT_OF_BAG_PROBABILITY = _POISSON_CDF[0]


def keyed_uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1), independent across keys, seeds and salts."""
    key_hash = F.xxhash64(F.lit(f"{salt}/{seed}"), *keys)
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def bootstrap_count(uniform: Column) -> Column:
    """Return the number of times a row occurs in a bootstrap sample, given its uniform draw.

    In a large sample drawn with replacement the counts are Poisson with mean 1, so each row
    can be sampled independently (Oza and Russell, 2001).
    """
    count = F.when(uniform < _POISSON_CDF[0], 0)
    for k, threshold in enumerate(_POISSON_CDF[1:], start=1):
        count = count.when(uniform < threshold, k)
    return count.otherwise(len(_POISSON_CDF))
