"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) shipped whole to every executor. A catalog of a
# million entries is a few tens of MB; beyond that a shuffle join is used.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    Only ``limit + 1`` rows are ever counted, so the check itself stays
    cheap on a large input.
    """
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its size is checked to be within ``limit``;
    otherwise ``df`` itself, leaving Spark to shuffle (and adaptive
    execution to split skewed partitions)."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df
