"""Quantiles by position, as SQL's NTILE assigns them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tile_from_position(position: Column, size: Column, tiles: int = 5) -> Column:
    """Tile 1..tiles of the row at zero-based `position` among `size` ordered rows.

    With q = size div tiles and e = size mod tiles, the first e tiles take
    q + 1 rows and the rest q rows, filled in order from tile 1: seven rows
    score 1,1,2,2,3,4,5 and three rows score 1,2,3.
    """
    q = F.floor(size / tiles).cast("long")
    e = (size % tiles).cast("long")
    big = e * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)) + 1)
        .otherwise(e + F.floor((position - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )
