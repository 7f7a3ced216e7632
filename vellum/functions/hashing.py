"""Repeatable hash buckets for sampling, splitting and traffic assignment.

The first 8 hex digits of an MD5 read as an unsigned 32-bit integer: the same value in
Spark, in SQL engines and in plain Python, so a split can be reproduced anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(col: Column) -> Column:
    """First 8 hex digits of md5(UTF-8 text) as a non-negative bigint."""
    return F.conv(F.substring(F.md5(col.cast("string")), 1, 8), 16, 10).cast("bigint")


def hash_bucket(col: Column, buckets: int) -> Column:
    """``md5_prefix_int(col) mod buckets``."""
    return F.pmod(md5_prefix_int(col), F.lit(buckets)).cast("int")
