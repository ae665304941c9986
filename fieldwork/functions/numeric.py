"""Number validation, seeded draws and vector arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction. No exponent, no NaN or infinity words.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def number_list_pattern(n: int) -> str:
    """Regex for a whole line of exactly ``n`` comma-separated numbers.

    Spaces around each field are allowed (they are trimmed before use). One
    regex over the raw line keeps validation inside whole-stage codegen
    instead of looping over an array per row.
    """
    field = f" *{NUMBER} *"
    return "^" + field + f"(?:,{field}){{{n - 1}}}$"


def trunc_toward_zero(col: Column) -> Column:
    """Integer part of a double, rounding toward zero (0.9 and -0.9 give 0)."""
    return F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).cast("long")


def uniform_draw(seed: int, key: Column, salt: str = "") -> Column:
    """A uniform number in [0, 1) that depends only on ``seed``, ``salt`` and ``key``.

    Unlike ``DataFrame.randomSplit`` or ``sample`` the draw does not change with
    partitioning or row order, so a row and its exact copies always land
    together and reruns are repeatable. The 64-bit xxhash is shifted to 53 bits
    so the quotient is exact in a double.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def euclidean_distance(a: Column, b: Column) -> Column:
    """L2 distance of two equal-length double arrays.

    Arrays of different length raise an error instead of being truncated or
    padded, because that is always bad input.
    """
    checked = F.when(
        F.size(a) == F.size(b), F.lit(True)
    ).otherwise(F.raise_error(F.lit("vectors of different length")))
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(squares, F.lit(0.0), lambda acc, d: acc + d)
    return F.when(checked, F.sqrt(total))
