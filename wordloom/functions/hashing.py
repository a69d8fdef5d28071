"""Repeatable uniform draws from a hash of a row key.

``rand(seed)`` depends on how rows fall into partitions, so a recomputed task
or a different file layout gives different draws.  Hashing the key instead
makes every draw a pure function of ``(seed, name, key)``: a row's sample or
split membership never changes with row order, partitioning or retries, and
all copies of a key land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_TO_32 = 4294967296.0


def uniform(key: Column | str, seed: int = 654, name: str = "split") -> Column:
    """``u`` in ``[0, 1)`` from the first 8 hex digits of ``md5("seed:name:key")``.

    The key is rendered as a string (a BIGINT in decimal, no padding), and the
    leading 32 bits of the lower-case hex digest are read as an unsigned
    integer and divided by 2^32.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{name}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_TO_32)
