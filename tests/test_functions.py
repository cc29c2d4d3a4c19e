"""Column helpers: exact integer arithmetic and grid cells."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.functions import floor_div, grid_cell


def test_floor_div_is_exact_for_negative_and_large_values(spark):
    values = [-7, -6, -1, 0, 1, 5, 6, 7, 2**62 + 1, -(2**62) - 3, 9_007_199_254_740_993]
    df = spark.createDataFrame([(v,) for v in values], "v BIGINT")
    for d in (1, 3, 1 << 20, 997):
        got = {r.v: r.q for r in df.select("v", floor_div(F.col("v"), d).alias("q")).collect()}
        assert got == {v: v // d for v in values}


def test_grid_cell_floors_negative_coordinates(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (5.99,), (6.0,), (-6.0,), (-6.01,)], "x DOUBLE")
    got = [r.c for r in df.select(grid_cell(F.col("x"), 6).alias("c")).collect()]
    assert got == [-1, 0, 0, 1, -1, -2]
