"""Broadcast hints for dimension-sized join sides, each behind a check of its size.

The sides hinted here are built from fixed dimensions: the ZIP alignment (one row per postal code), the
area lists derived from it, products, the calendar, mail templates and roster lines.  None grows
with the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size, by Spark's own estimate, of a side that gets a broadcast hint.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def dimension(df: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if it is small; otherwise unchanged, so that Spark plans the join by size."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(df) if size <= limit else df
