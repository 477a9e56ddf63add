"""Keyed, repeatable sampling by hashing a key with a seed.

A key is in the sample when the first 8 hex digits of the lower-case MD5
digest of the UTF-8 text ``"<seed>:<key>"`` (both in decimal), read as an
unsigned 32-bit number, are below ``fraction * 2**32``. The decision depends
only on the seed, the fraction and the key, never on row order or layout,
so every row sharing a key is in or out together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def key_hash32(key: Column, seed: int) -> Column:
    text = F.concat(F.lit(f"{int(seed)}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def in_keyed_sample(key: Column, seed: int, fraction: float) -> Column:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return key_hash32(key, seed).cast("double") < F.lit(float(fraction) * HASH_RANGE)
