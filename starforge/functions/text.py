"""Text width checks in UTF-8 bytes, as the warehouse counts VARCHAR widths."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def utf8_bytes(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c)


def over_width(col: Column | str, width: int) -> Column:
    """True when a non-NULL value is wider than ``width`` bytes; NULL never is."""
    return F.coalesce(utf8_bytes(col) > F.lit(width), F.lit(False))
