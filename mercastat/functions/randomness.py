"""Deterministic, hash-based random values.

Each value is derived from a hash of the seed and the row key, so it is stable across runs, row orders, partitionings
and task retries. Different seeds produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ColumnOrName


def random_key(seed: str, *keys: ColumnOrName) -> Column:
    """Return a uniform 64-bit integer that can be used as a sort key to randomize row order."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(seed: str, *keys: ColumnOrName) -> Column:
    """Return a uniform random value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_key(seed, *keys), 12) + 0.5) / 2.0**52


def random_index(size: Column | int, seed: str, *keys: ColumnOrName) -> Column:
    """Return a uniform random integer in ``[0, size)``."""
    return F.pmod(random_key(seed, *keys), F.lit(size))


def keyed_laplace_noise(secret: str, *keys: ColumnOrName) -> Column:
    """Return standard Laplace noise derived from a cryptographic hash, unpredictable without ``secret``."""
    digest = F.sha2(F.concat(F.lit(secret), F.to_json(F.struct(*keys))), 256)
    centered = (
        F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") + 0.5
    ) / 2.0**52 - 0.5
    return -F.signum(centered) * F.log1p(-2 * F.abs(centered))
