"""Row sampling: independent Bernoulli draws, or a repeatable draw decided by a key hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bernoulli_sample(df: DataFrame, fraction: float = 0.8, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability `fraction`, without replacement.

    The draw depends only on a per-task random stream, never on a row's content
    or position, and runs inside the scan stage (no shuffle).
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def key_hash_fraction(key: Column, seed: int) -> Column:
    """The first 8 hex digits of md5('<seed>:<key>') as an unsigned 32-bit number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_sample(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Keep a row iff its key hash is below floor(fraction * 2^32).

    All rows of a key are kept or dropped together and the result does not
    depend on partitioning, order or run.
    """
    threshold = int(fraction * 2**32)
    return df.where(key_hash_fraction(F.col(key), seed) < F.lit(threshold))
