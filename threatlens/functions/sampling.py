"""Deterministic hash-based sampling.

Each random value is a hash of the row's key and a seed. Unlike ``rand`` or ``randomSplit``, it does not
depend on row order or partitioning, so task retries and reruns produce the same result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.defaults import HOLDOUT_FRACTION, SEED

_DOUBLE_BITS = 53


def uniform_draw(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1). Different salts produce independent values."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), key), 64 - _DOUBLE_BITS
    )
    return bits / float(2**_DOUBLE_BITS)


def is_held_out(
    key: Column | str, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> Column:
    """Return whether the row belongs to the unstratified holdout set."""
    return uniform_draw(key, "holdout", seed) < fraction


def assign_fold(key: Column | str, n_folds: int, seed: int = SEED) -> Column:
    """Assign the row to a zero-based cross-validation fold."""
    return (uniform_draw(key, "fold", seed) * n_folds).cast("int")
