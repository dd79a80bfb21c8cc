"""Deterministic pseudo-random numbers derived from row keys.

Row-key hashes give the same draw for a row however the data is partitioned
or re-run, unlike ``rand()``, whose stream depends on partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def uniform(seed: int | Column, *keys: Column | str, salt: str = "") -> Column:
    """A uniform draw in the open interval (0, 1) from a seed and key columns."""
    seed_col = seed.cast("long") if isinstance(seed, Column) else F.lit(int(seed))
    h = F.xxhash64(seed_col, F.lit(salt), *[F.col(k) if isinstance(k, str) else k for k in keys])
    bits = F.shiftright(h, 11).bitwiseAND(F.lit(_MASK53))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def bucket(n: int, *keys: Column | str, seed: int = 0) -> Column:
    """A bucket number in 0..n-1 from key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(int(n)))
