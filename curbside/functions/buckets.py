"""Keyed buckets: a reproducible pseudo-random number per key.

The bucket of a key is the first eight hex digits of
``md5('<purpose>:<seed>:' || key)`` read as an integer, modulo 10000. It
depends only on the key, so samples and splits built from it stay the same
under any partitioning, rerun or cluster size, and rows sharing a key fall
on the same side. The purpose keeps samples and splits independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions._util import as_column

BUCKETS = 10000
NULL_KEY = "NULL"


def key_text(c: Column | str) -> Column:
    """Key as text: numbers in decimal digits, null as ``'NULL'``."""
    return F.coalesce(as_column(c).cast("string"), F.lit(NULL_KEY))


def key_bucket(c: Column | str, purpose: str, seed: int = 42) -> Column:
    """Bucket 0 to 9999 of a key for one purpose and seed."""
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), key_text(c)))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (prefix % BUCKETS).cast("int")
