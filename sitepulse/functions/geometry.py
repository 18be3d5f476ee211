"""Rectangle overlap as an equi-join on grid cells.

Both sides are exploded onto the grid cells their rectangles touch and joined on the cell. A pair is kept only in
the cell that holds the lower-left corner of its intersection, so each overlapping pair appears exactly once without
a de-duplicating shuffle. The smaller side is broadcast only after its exploded size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_DEGREES = 1.0
BROADCAST_ROWS = 500_000


def _cell(c, size: float):
    return F.floor(c / F.lit(size)).cast("bigint")


def _cells(df: DataFrame, prefix: str, size: float) -> DataFrame:
    return df.withColumn(
        "_cx", F.explode(F.sequence(_cell(F.col(f"{prefix}min_lon"), size), _cell(F.col(f"{prefix}max_lon"), size)))
    ).withColumn(
        "_cy", F.explode(F.sequence(_cell(F.col(f"{prefix}min_lat"), size), _cell(F.col(f"{prefix}max_lat"), size)))
    )


def overlap_join(
    left: DataFrame, right: DataFrame, left_prefix: str, right_prefix: str, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Pairs of rows whose rectangles meet (touching edges count).

    Rectangles are given by ``{prefix}min_lon``, ``{prefix}min_lat``, ``{prefix}max_lon``, ``{prefix}max_lat``.
    """
    lc = _cells(left, left_prefix, cell_degrees)
    rc = _cells(right, right_prefix, cell_degrees)
    n_right = rc.count()
    rc = F.broadcast(rc) if n_right <= BROADCAST_ROWS else rc
    lp, rp = left_prefix, right_prefix
    meets = (
        (F.col(f"{lp}min_lon") <= F.col(f"{rp}max_lon"))
        & (F.col(f"{rp}min_lon") <= F.col(f"{lp}max_lon"))
        & (F.col(f"{lp}min_lat") <= F.col(f"{rp}max_lat"))
        & (F.col(f"{rp}min_lat") <= F.col(f"{lp}max_lat"))
    )
    corner_x = _cell(F.greatest(F.col(f"{lp}min_lon"), F.col(f"{rp}min_lon")), cell_degrees)
    corner_y = _cell(F.greatest(F.col(f"{lp}min_lat"), F.col(f"{rp}min_lat")), cell_degrees)
    j = lc.join(rc, ["_cx", "_cy"]).where(meets & (F.col("_cx") == corner_x) & (F.col("_cy") == corner_y))
    return j.drop("_cx", "_cy")
