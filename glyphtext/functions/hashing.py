"""Deterministic per-key uniform draws.

``uniform(key)`` is the first 8 hex digits of md5(UTF-8 key) read as an
unsigned integer and divided by 2^32. It is the same on every engine, so it is
stable under task retries and reproducible in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(key: Column) -> Column:
    """First 8 hex digits of md5(key) as a bigint in [0, 2^32)."""
    return F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("bigint")


def uniform(key: Column) -> Column:
    """Uniform draw in [0, 1) keyed by ``key``."""
    return hash32(key) / F.lit(4294967296.0)


def key(*parts) -> Column:
    """Concatenate literal strings and columns into one hashing key."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat(*[c.cast("string") for c in cols])
