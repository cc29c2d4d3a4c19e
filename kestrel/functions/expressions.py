"""Reusable column expressions.

All of these stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a whole-number column by a positive constant, in long arithmetic.

    Subtracting the non-negative remainder first makes Spark's truncating ``div`` a floor, also
    for negative values, with no double rounding and no decimal arithmetic.
    """
    d = F.lit(int(divisor))
    return F.call_function("div", value - F.pmod(value, d), d)


def hash_rank_text(seed: int | Column, key: Column) -> Column:
    """Lowercase hex MD5 of the text '<seed>:<key>'; sorting by it gives a repeatable shuffle."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    return F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key.cast("string")))


def md5_prefix_number(seed: int, key: Column) -> Column:
    """The first 8 hex digits of ``hash_rank_text`` read as an unsigned number (0 .. 2^32 - 1)."""
    return F.conv(F.substring(hash_rank_text(seed, key), 1, 8), 16, 10).cast("long")


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    dx = x1 - x2
    dy = y1 - y2
    return dx * dx + dy * dy


def valid_xy(x: Column, y: Column) -> Column:
    """True when both coordinates are present and neither is NaN."""
    return x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)


def grid_cell(value: Column, cell_size: float) -> Column:
    """Grid cell index of a coordinate: floor, not truncation, so negative values work too."""
    return F.floor(value / F.lit(float(cell_size))).cast("long")
