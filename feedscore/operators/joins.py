"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may hold and still be broadcast. Word lists and subscription lists stay far
# below this; beyond it the join is left to a shuffle join (with adaptive skew handling).
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting once past the limit."""
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it is provably small, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Joins ``big`` to ``small``, broadcasting ``small`` only when its size is checked."""
    return big.join(maybe_broadcast(small, limit), on, how)
