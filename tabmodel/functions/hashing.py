"""Seeded hash buckets for reproducible row splits."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tabmodel.functions.columns import col

# Number of buckets a split cuts into; fractions are applied to bucket ranks.
SPLIT_BUCKETS = 10_000


def split_bucket(key_col: str, seed: int) -> Column:
    """Bucket 0..9999 of a row: md5 of ``'<seed>:<key>'``, first 8 hex digits.

    The bucket depends only on the key and the seed, never on partitioning,
    so repeats of a row land in the same split and a rerun reproduces it.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key_col).cast("string"))
    first_32_bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (first_32_bits % F.lit(SPLIT_BUCKETS)).cast("int")
