"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorica.session import materialise

# Largest number of rows a data-derived side may have to be broadcast.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``small`` holds at most ``max_rows`` rows; the count stops at ``max_rows + 1``."""
    return small.limit(max_rows + 1).count() <= max_rows


def small_side(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` materialised in the checkpoint folder, marked for broadcast if its size allows."""
    materialised = materialise(small)
    return F.broadcast(materialised) if fits_broadcast(materialised, max_rows) else materialised


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``large`` with a side expected to be small, broadcasting it only when checked small.

    The small side is first checkpointed to the session's checkpoint folder, so computing
    it, counting it and joining it read the same materialised rows once.  Beyond the bound
    the join stays a shuffle join, where adaptive execution can still split skewed
    partitions of ``large`` (a hot key).
    """
    return large.join(small_side(small, max_rows), on=on, how=how)
