"""Samples that are the same at every run, whatever the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_BITS = 53  # as many as a double tells apart: the smallest share keeps its size


def drawn(column: str | Column, share: float | Column) -> Column:
    """True for about ``share`` of the column's distinct values, chosen by hash."""
    return F.shiftrightunsigned(F.xxhash64(column), 64 - _BITS) < share * float(1 << _BITS)
