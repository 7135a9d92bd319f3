"""Repeatable per-row randomness.

``rand(seed)`` depends on how rows fall into partitions, so a retried or
repartitioned job would draw differently. Instead every random choice orders rows
by a hash of ``"<seed>:<key>"``: the first 15 hex digits of its MD5, read as a
60-bit integer. The value depends only on the seed and the key, so retries, lost
executors and different partition counts give identical results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int | str, *keys: str | Column) -> Column:
    """BIGINT in [0, 2**60): first 15 hex digits of md5('<seed>:<key>[:<key>...]')."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_bucket(h: Column, bits: int) -> Column:
    """Top ``bits`` bits of a 60-bit seeded hash; ordering by bucket respects ordering by h."""
    return F.shiftright(h, HASH_BITS - bits)
