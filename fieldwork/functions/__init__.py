"""Column expressions shared by the operators."""

from fieldwork.functions.numeric import (
    NUMBER,
    euclidean_distance,
    number_list_pattern,
    trunc_toward_zero,
    uniform_draw,
)

__all__ = [
    "NUMBER",
    "euclidean_distance",
    "number_list_pattern",
    "trunc_toward_zero",
    "uniform_draw",
]
