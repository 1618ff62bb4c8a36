"""Float to whole-number conversion with a named rounding rule."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# half_even: halves go to the even integer (186.5 -> 186, 187.5 -> 188);
# half_up: halves go away from zero; truncate: toward zero.
ROUNDINGS = ("half_even", "half_up", "truncate")


def whole_seconds(col: Column | str, rounding: str = "half_even") -> Column:
    """A duration in seconds as an INT, rounded by ``rounding``."""
    c = F.col(col) if isinstance(col, str) else col
    if rounding == "half_even":
        return F.bround(c, 0).cast("int")
    if rounding == "half_up":
        return F.round(c, 0).cast("int")
    if rounding == "truncate":
        return c.cast("int")
    raise ValueError(f"unknown rounding {rounding!r}; expected one of {ROUNDINGS}")
