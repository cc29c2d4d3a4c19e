"""Column expressions shared by the operators; all are built-in Spark functions (JVM side)."""

from kestrel.functions.expressions import (floor_div, grid_cell, hash_rank_text, md5_prefix_number,
                                           squared_distance, valid_xy)

__all__ = ["floor_div", "grid_cell", "hash_rank_text", "md5_prefix_number", "squared_distance",
           "valid_xy"]
