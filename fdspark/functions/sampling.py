"""Repeatable row sampling by a hash of a key.

A row is sampled at fraction f when the first 8 hex digits of
MD5('<seed>:<key>'), read as an unsigned 32-bit integer, are below f * 2^32.
The test depends only on the key, so samples nest (a smaller fraction is a
subset of a larger one) and do not change with partitioning, retries or
executor loss, unlike a seeded Bernoulli sampler.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed of the screening samples.
SAMPLE_SEED = 420

# Sample fractions of the progressive screen, smallest first.
SCREEN_FRACTIONS = (0.0001, 0.001, 0.01, 0.05, 0.10)


def sample_bucket(key: Column, seed: int = SAMPLE_SEED) -> Column:
    """Unsigned 32-bit integer taken from the MD5 digest of 'seed:key'."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def in_sample(key: Column, fraction: float, seed: int = SAMPLE_SEED) -> Column:
    """True when the row with this key belongs to the sample at `fraction`."""
    return sample_bucket(key, seed).cast("double") < F.lit(float(fraction) * 4294967296.0)
