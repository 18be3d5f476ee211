"""Size-checked broadcast for the small side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension-like sides (sites, per-location rows, top-k ids) are broadcast only up to this many rows.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``max_rows`` rows; otherwise the join shuffles.

    The count runs one job over ``df`` (cache it first when it is expensive to build), so the broadcast is
    sized by the data actually present rather than by an assumption about it.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
